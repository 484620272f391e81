"""Import existing tables into a warehouse and profile its contents."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from viewledger.schemas import Table
from viewledger.session import run_concurrently
from viewledger.sources.folder import TableSource
from viewledger.sources.store import Draft, Store


def import_tables(
    warehouse: Store, dfs_by_table: Mapping[Table, DataFrame], run_time: datetime
) -> None:
    """Atomically overwrite warehouse tables with the given DataFrames. Missing columns get their default values."""

    def write_draft(table: Table) -> Draft:
        return warehouse.draft(
            table, table.conform(dfs_by_table[table], run_time), all_dates=True
        )

    warehouse.commit(
        *run_concurrently(
            warehouse.spark, (partial(write_draft, table) for table in dfs_by_table)
        ),
        reset=True,
    )


def describe_tables(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return one row per column with its position, data type, required flag, table row count and null count."""

    def describe_table(table: Table) -> DataFrame:
        df = source.read(table)
        column_structs = ", ".join(
            f"""struct('{table.name}' AS table_name, '{name}' AS column_name, {position} AS column_no,
                '{data_type}' AS data_type, {name in table.required} AS required,
                count(*) AS row_count, count_if({name} IS NULL) AS null_count)"""
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(f"array({column_structs}) AS columns").selectExpr(
            "inline(columns)"
        )

    return reduce(DataFrame.union, map(describe_table, tables))
