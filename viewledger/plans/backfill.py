"""Backfill the core layer from archived raw files."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import SparkSession

from viewledger.plans.daily import CORE_STEPS, DateRun, failed_step, get_last_run_date
from viewledger.quality.settings import DEFAULT_QUALITY_CONFIG, QualityConfig
from viewledger.schemas import DIM_CHANNEL, DIM_VIDEO, FACTS
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.store import Store


@dataclass(frozen=True)
class DateResult:
    """The outcome of one date's run and the core table metrics immediately after it."""

    failed_step: str | None
    staged_rows: int | None
    fact_rows: int
    total_views: int | None
    channels: int
    active_videos: int
    inactive_videos: int


def backfill(
    spark: SparkSession,
    first_date: date,
    last_date: date,
    *,
    raw: str,
    warehouse: str,
    checks: QualityConfig = DEFAULT_QUALITY_CONFIG,
) -> dict[date, DateResult]:
    """Run the staging load, quality gates, core merge and soft delete for each archived date in range, oldest first.

    Dates can't run in parallel, as each is validated against the core state left by earlier ones. A failed date doesn't
    block later ones. A rerun resumes at the first date that is incomplete or whose raw file has changed.
    """
    archive = RawArchive(spark, raw)
    store = Store(spark, warehouse)
    # A run reverts the dimensions to its own date, which invalidates the checkpoints of all later dates.
    last_run_date = str(get_last_run_date(store) or date.min)
    completed = {
        day: entry
        for day, entry in store.note("backfill", {}).items()
        if day <= last_run_date
    }
    results = {}
    for day, version in archive.versions().items():
        if not first_date <= day <= last_date:
            continue
        key = day.isoformat()
        if completed.get(key, {}).get("raw") != version:
            completed = {
                entry_date: entry
                for entry_date, entry in completed.items()
                if entry_date < key
            }
            store.commit(notes={"backfill": completed})
            completed[key] = {
                "raw": version,
                "result": asdict(
                    _execute_run(DateRun(archive, store, day, checks=checks))
                ),
            }
            store.commit(notes={"backfill": completed})
        results[day] = DateResult(**completed[key]["result"])
    return results


def _execute_run(run: DateRun) -> DateResult:
    step_results = run.perform(CORE_STEPS)
    warehouse = run.warehouse
    failure = failed_step(step_results)
    combined_df = (
        warehouse.read(FACTS, [run.run_date])
        .selectExpr("'fact' AS kind", "video_views")
        .union(warehouse.read(DIM_CHANNEL).selectExpr("'channel'", "NULL"))
        .union(
            warehouse.read(DIM_VIDEO).selectExpr(
                "IF(is_active, 'active', 'inactive')", "NULL"
            )
        )
    )
    (metrics,) = combined_df.selectExpr(
        "count_if(kind = 'fact') AS fact_rows",
        "sum(video_views) AS total_views",
        "count_if(kind = 'channel') AS channels",
        "count_if(kind = 'active') AS active_videos",
        "count_if(kind = 'inactive') AS inactive_videos",
    ).collect()
    return DateResult(
        failure and failure.step, step_results[0].row_count, **metrics.asDict()
    )
