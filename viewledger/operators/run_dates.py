"""Helpers for listing the snapshot dates present in a table."""

from datetime import date

from pyspark.sql import DataFrame


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates in ascending order."""
    return sorted(
        row.snapshot_date for row in df.select("snapshot_date").distinct().collect()
    )


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates with their zero-based `run_no`, `previous_date` and `next_date`.

    The result has at most one row per calendar day regardless of table size, so it is always safe to broadcast.
    """
    dates = (
        df.select("snapshot_date")
        .distinct()
        .selectExpr("sort_array(collect_list(snapshot_date)) AS dates")
    )
    return dates.selectExpr(
        "dates", "posexplode(dates) AS (run_no, snapshot_date)"
    ).selectExpr(
        "snapshot_date",
        "run_no",
        "get(dates, run_no - 1) AS previous_date",
        "get(dates, run_no + 1) AS next_date",
    )
