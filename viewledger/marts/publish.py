"""Publish marts by atomic swap: write a complete new version alongside the live one, then switch readers to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from viewledger.marts.definitions import MARTS, Mart
from viewledger.marts.star import StarDay
from viewledger.schemas import Table
from viewledger.session import run_concurrently
from viewledger.sources.folder import TableSource
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Draft, Store
from viewledger.sources.views import publish_view, get_published_databases


def stage_mart(warehouse: Store, mart: Mart, snapshot: StarDay) -> Draft:
    """Stage a new version of a mart. Readers see the live version until the draft is committed."""
    return warehouse.draft(
        mart.table, mart.build(snapshot).selectExpr(*mart.table.columns)
    )


def publish_marts(
    warehouse: Store,
    run_date: date,
    marts: Sequence[Mart] = MARTS,
    on_published: Callable[[str], None] = lambda mart_name: None,
    *,
    database: str | None = None,
    core: TableSource | None = None,
) -> dict[str, int]:
    """Rebuild marts concurrently from one snapshot of the core layer, publish them, and return their row counts.

    Each mart is exposed to dashboards as the view `<database>.<mart>`. The warehouse tracks these databases so that
    later builds refresh the same views. Marts are built from the warehouse's core tables unless `core` is provided.

    A failed mart keeps its previous version and doesn't block the others; its error is raised at the end.
    """

    def try_stage_mart(mart: Mart, snapshot: StarDay) -> Draft | Exception:
        try:
            return stage_mart(warehouse, mart, snapshot)
        except Exception as error:
            error.add_note(f"while building {mart.name}")
            return error

    with ScratchSpace(warehouse.spark) as scratch:
        snapshot = StarDay(core or warehouse, run_date).shared(scratch)
        results = run_concurrently(
            warehouse.spark, (partial(try_stage_mart, mart, snapshot) for mart in marts)
        )
    drafts = {
        mart: result
        for mart, result in zip(marts, results)
        if isinstance(result, Draft)
    }
    databases = get_published_databases(warehouse) | ({database} if database else set())
    for mart, draft in drafts.items():
        warehouse.commit(draft)
        _refresh_views(warehouse, mart, databases)
        on_published(mart.name)
    if errors := [result for result in results if isinstance(result, Exception)]:
        raise ExceptionGroup("some marts could not be built", errors)
    return {mart.name: draft.row_count for mart, draft in drafts.items()}


def read_mart(warehouse: Store, mart: Mart) -> DataFrame:
    """Read the live version of a mart, applying its sort order and dropping hidden columns."""
    df = warehouse.read(mart.table)
    return (df.orderBy(mart.order()) if mart.order else df).drop(*mart.hidden)


def register_mart_views(warehouse: Store, database: str) -> None:
    """Register views for already published marts in a Spark catalog database, without rebuilding them."""
    for mart in MARTS:
        if warehouse.versions(mart.table):
            _refresh_views(warehouse, mart, [database])


def _refresh_views(warehouse: Store, mart: Mart, databases: Iterable[str]) -> None:
    for database in databases:
        publish_view(
            warehouse,
            mart.table,
            database,
            [name for name in mart.table.columns if name not in mart.hidden],
        )


def compute_control_totals(
    read_table: Callable[[Table], DataFrame], marts: Sequence[Mart] = MARTS
) -> DataFrame:
    """Return the row count, view sum and score sum of each mart read with `read_table`, for reconciling builds."""

    def compute_mart_totals(mart: Mart) -> DataFrame:
        def first_existing_column(*names: str) -> str:
            return next((name for name in names if name in mart.table.columns), "NULL")

        views_col = first_existing_column("total_views", "video_views", "avg_views")
        score_col = first_existing_column(
            "engagement_score", "avg_engagement_score", "likes_rate"
        )
        return read_table(mart.table).selectExpr(
            f"'{mart.name}' AS mart",
            "count(*) AS row_count",
            f"sum(bigint({views_col})) AS views_sum",
            f"double(sum(CAST({score_col} AS decimal(25, 3)))) AS score_sum",
        )

    return reduce(DataFrame.union, map(compute_mart_totals, marts))
