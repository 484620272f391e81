"""SQL access to a store, for analysts and dashboards."""

from collections.abc import Iterable

from viewledger.schemas import Table
from viewledger.sources.store import Store


def register_tables(store: Store) -> None:
    """Register the current version of each table in the store as a temporary view of the same name."""
    for table in store.tables():
        store.read(table).createOrReplaceTempView(table.name)


def publish_view(
    store: Store, table: Table, database: str, columns: Iterable[str]
) -> None:
    """Publish and pin the current version of an unpartitioned table as the persistent view `<database>.<table>`.

    Unlike replacing a view, altering it is atomic in Spark's catalog, so readers always see either the old version
    or the new one.
    """
    (path,), spark, view_name = (
        store.live_paths(table),
        store.spark,
        f"{database}.{table.name}",
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
        {"folder": f"{store.location}/_views"},
    )
    ddl_command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {view_name} AS SELECT {', '.join(columns)} FROM {table.format}.`{path}`"
    )
    store.pin(view_name, table)


def get_published_databases(store: Store) -> set[str]:
    """Return the databases that contain published views of the store's tables."""
    return {view_name.rpartition(".")[0] for view_name in store.pins()}
