"""Utilities for verifying crash recovery and idempotency of pipeline runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from viewledger.marts.definitions import MARTS
from viewledger.operators.upsert import count_differences
from viewledger.plans.daily import ProgressCallback, failed_step, run_daily
from viewledger.quality.checks import row_count
from viewledger.schemas import DIM_CHANNEL, DIM_VIDEO, FACTS, STAGING, Table
from viewledger.session import create_small_dataframe
from viewledger.sources.folder import TableSource
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.store import Store

# The audit column that a rerun is expected to update in each core table.
_AUDIT_COLUMN_BY_TABLE = {
    DIM_CHANNEL: "dwh_updated_at",
    DIM_VIDEO: "dwh_updated_at",
    FACTS: "dwh_loaded_at",
}


class SimulatedCrash(Exception):
    """Raised to abort a run mid-step, simulating a machine failure."""


def crash_after(table: Table) -> ProgressCallback:
    """Return a progress callback that raises `SimulatedCrash` as soon as a step finishes processing `table`."""

    def on_progress(step: str, table_name: str) -> None:
        if table_name == table.name:
            raise SimulatedCrash(f"in {step}, after {table_name}")

    return on_progress


def summarise_warehouse(warehouse: Store, run_date: date) -> Row:
    """Return `staged_rows`, the date's `fact_rows` and `total_views`, `active_videos` and `mart_rows` after a run."""
    labelled_dfs = [
        ("staged", warehouse.read(STAGING)),
        ("active", warehouse.read(DIM_VIDEO).filter("is_active")),
    ]
    labelled_dfs += [("mart", warehouse.read(mart.table)) for mart in MARTS]
    facts = warehouse.read(FACTS, [run_date]).selectExpr(
        "'fact' AS kind", "video_views"
    )
    combined_df = reduce(
        DataFrame.union,
        (df.selectExpr(f"'{kind}'", "NULL") for kind, df in labelled_dfs),
        facts,
    )
    return combined_df.selectExpr(
        "count_if(kind = 'staged') AS staged_rows",
        "count_if(kind = 'fact') AS fact_rows",
        "sum(video_views) AS total_views",
        "count_if(kind = 'active') AS active_videos",
        "count_if(kind = 'mart') AS mart_rows",
    ).first()


def run_per_extraction(
    spark: SparkSession,
    run_date: date,
    extractions: Iterable[TableSource],
    raw: str,
    warehouse: str,
) -> DataFrame:
    """Run a date once per extraction, like retries after an outage, and report the stored state after each attempt."""
    attempts = []
    for attempt, pages in enumerate(extractions, 1):
        failure = failed_step(
            run_daily(spark, run_date, pages=pages, raw=raw, warehouse=warehouse)
        )
        archive = RawArchive(spark, raw)
        raw_count = (
            archive.read(run_date).count() if run_date in archive.versions() else 0
        )
        attempts.append(
            (
                attempt,
                failure and failure.step,
                raw_count,
                *summarise_warehouse(Store(spark, warehouse), run_date),
            )
        )
    return create_small_dataframe(
        spark,
        attempts,
        "attempt int, failed_step string, raw_records bigint, staged_rows bigint, fact_rows bigint, "
        "total_views bigint, active_videos bigint, mart_rows bigint",
    )


def compare_states(
    first: Store, second: Store, tables: Iterable[Table], rerun_time: datetime
) -> DataFrame:
    """Compare two states of one warehouse, table by table and row by row.

    `rows_differing` ignores the audit timestamp a rerun updates; `rows_restamped` counts rows where it is `rerun_time`.
    """

    def compare_table(table: Table) -> DataFrame:
        dates = _find_rewritten_dates(first, second, table)
        before = first.read(table, dates)
        after = second.read(table, dates)
        has_rerun_time = F.lit(False)
        if audit_col := _AUDIT_COLUMN_BY_TABLE.get(table):
            before = before.drop(audit_col)
            after = after.drop(audit_col)
            has_rerun_time = F.col(audit_col) == rerun_time
        return second.read(table).agg(
            F.lit(table.name).alias("table_name"),
            row_count(first.read(table)).alias("rows_first"),
            F.count("*").alias("rows_second"),
            count_differences(before, after).scalar().alias("rows_differing"),
            F.count_if(has_rerun_time).alias("rows_restamped"),
        )

    return reduce(DataFrame.union, map(compare_table, tables))


def _find_rewritten_dates(
    first: Store, second: Store, table: Table
) -> set[date] | None:
    """Return the date partitions whose versions differ (the rest share files), or None if any row may differ."""
    if not table.dated or first.attached_path(table) != second.attached_path(table):
        return None
    return {
        date.fromisoformat(day)
        for day, _ in first.versions(table).items() ^ second.versions(table).items()
    }
