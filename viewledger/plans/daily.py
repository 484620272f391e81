"""The daily pipeline: API pages, raw file, staging, core, marts, with a blocking gate after each of the last three.

Every step is idempotent and commits atomically, and the warehouse checkpoints the completed steps of the latest run.
An interrupted run therefore resumes when called again with the same arguments. Changing the pages, raw file, checks
or run time reruns every step for the date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession

from viewledger.core.jobs import merge_staging, soft_delete
from viewledger.errors import DataError, QualityGateFailed
from viewledger.extract.snapshot import extract_snapshot
from viewledger.functions.dates import scheduled_time
from viewledger.marts.definitions import MARTS
from viewledger.marts.publish import publish_marts
from viewledger.quality.gates import fact_profile_by_date
from viewledger.quality.settings import DEFAULT_QUALITY_CONFIG, QualityConfig
from viewledger.schemas import (
    CHANNEL_SCOPE,
    PAGE_TABLES,
    QUALITY_RULES,
    WAREHOUSE_TABLES,
)
from viewledger.sources.folder import TableSource
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.store import Store
from viewledger.staging.load import refresh_staging

logger = logging.getLogger(__name__)

EXTRACT_STEPS = ("extract_raw_snapshot",)
CORE_STEPS = (
    "load_staging",
    "staging_quality_gate",
    "transform_core",
    "core_quality_gate",
    "soft_delete_videos",
)
MART_STEPS = ("build_all_marts", "marts_quality_gate")

# Called with the step name and table name each time a step finishes processing a table.
ProgressCallback = Callable[[str, str], None]


@dataclass(frozen=True)
class StepResult:
    """The result of a pipeline step. `status` is 'ok', 'failed' (see `message`) or 'skipped'.

    A quality gate reports its check values in `measured` and, if it passed, the number of checks in `row_count`.
    """

    step: str
    status: str
    row_count: int | None = None
    total_views: int | None = None
    message: str | None = None
    measured: dict[str, float | None] = field(default_factory=dict)


def run_daily(
    spark: SparkSession,
    run_date: date,
    *,
    pages: TableSource,
    raw: str,
    warehouse: str,
    run_time: datetime | None = None,
    checks: QualityConfig = DEFAULT_QUALITY_CONFIG,
    database: str | None = None,
    on_progress: ProgressCallback | None = None,
) -> list[StepResult]:
    """Process a date from its logged API `pages` to the marts, writing raw files to `raw` and tables to `warehouse`.

    Mart views are created in `database` and in any database passed to an earlier build of this warehouse.
    A `DataError` fails its step: earlier writes stay committed and later steps are skipped. Other errors propagate.
    """
    archive = RawArchive(spark, raw)
    store = Store(spark, warehouse)
    run = DateRun(
        archive, store, run_date, run_time, pages, checks, database, on_progress
    )
    return run.perform(EXTRACT_STEPS + CORE_STEPS + MART_STEPS)


def replay_date(
    spark: SparkSession,
    run_date: date,
    *,
    raw: str,
    warehouse: str,
    run_time: datetime | None = None,
    checks: QualityConfig = DEFAULT_QUALITY_CONFIG,
    database: str | None = None,
) -> list[StepResult]:
    """Reprocess a date like `run_daily`, but starting from its archived raw file."""
    run = DateRun(
        RawArchive(spark, raw),
        Store(spark, warehouse),
        run_date,
        run_time,
        checks=checks,
        database=database,
    )
    return run.perform(CORE_STEPS + MART_STEPS)


def failed_step(results: Sequence[StepResult]) -> StepResult | None:
    """Return the result of the first failed step, if any."""
    return next((result for result in results if result.status == "failed"), None)


def get_last_run_date(warehouse: Store) -> date | None:
    """Return the run date of the most recent run, which is not necessarily the maximum date loaded."""
    checkpoint = warehouse.note("run")
    return date.fromisoformat(checkpoint["identity"]["date"]) if checkpoint else None


class DateRun:
    """A pipeline run for one date. Each method named after a step executes it and returns its `StepResult` metrics."""

    def __init__(
        self,
        archive: RawArchive,
        warehouse: Store,
        run_date: date,
        run_time: datetime | None = None,
        pages: TableSource | None = None,
        checks: QualityConfig = DEFAULT_QUALITY_CONFIG,
        database: str | None = None,
        on_progress: ProgressCallback | None = None,
    ):
        self.archive = archive
        self.warehouse = warehouse
        self.run_date = run_date
        self.run_time = run_time or scheduled_time(run_date)
        self.pages = pages
        self.checks = checks
        self.database = database
        self.on_progress = on_progress or (lambda step, table_name: None)
        self._inputs = {
            "pages": pages
            and [pages.stamp(table) for table in (CHANNEL_SCOPE, *PAGE_TABLES)],
            "checks": checks.stamp(),
        }

    def perform(self, steps: Sequence[str]) -> list[StepResult]:
        """Execute the steps that have not yet completed, in order, stopping at the first failure."""
        self._prepare_warehouse()
        checkpoint = self.warehouse.note("run", {})
        completed = (
            checkpoint["done"] if checkpoint.get("identity") == self._identity() else {}
        )
        results = []
        for step in steps:
            if failed_step(results):
                results.append(StepResult(step, "skipped"))
                continue
            try:
                if step not in completed:
                    completed[step] = getattr(self, step)()
                    self.warehouse.commit(
                        notes={"run": {"identity": self._identity(), "done": completed}}
                    )
                results.append(StepResult(step, "ok", **completed[step]))
                logger.info(
                    "%s %s: ok, %s", self.run_date, step, completed[step]["row_count"]
                )
            except DataError as error:
                metrics = error.values if isinstance(error, QualityGateFailed) else {}
                results.append(
                    StepResult(step, "failed", message=str(error), measured=metrics)
                )
                logger.error("%s %s: %s", self.run_date, step, error)
        return results

    def extract_raw_snapshot(self) -> dict:
        self.warehouse.write(CHANNEL_SCOPE, self.pages.read(CHANNEL_SCOPE))
        return {"row_count": extract_snapshot(self.pages, self.archive, self.run_date)}

    def load_staging(self) -> dict:
        return {
            "row_count": refresh_staging(self.archive, self.warehouse, self.run_date)
        }

    def staging_quality_gate(self) -> dict:
        return _passed_gate_result(
            self.checks.enforce_on_staging(self.warehouse, self.run_date)
        )

    def transform_core(self) -> dict:
        facts = merge_staging(
            self.warehouse,
            self.run_date,
            self.run_time,
            strict=True,
            on_merged=lambda name: self.on_progress("transform_core", name),
            fact_summaries=fact_profile_by_date,
        )
        return {
            "row_count": facts.row_count,
            "total_views": facts.measures["total_views"],
        }

    def core_quality_gate(self) -> dict:
        return _passed_gate_result(
            self.checks.enforce_on_core(self.warehouse, self.run_date)
        )

    def soft_delete_videos(self) -> dict:
        return {"row_count": soft_delete(self.warehouse, self.run_date, self.run_time)}

    def build_all_marts(self) -> dict:
        row_counts = publish_marts(
            self.warehouse,
            self.run_date,
            on_published=lambda name: self.on_progress("build_all_marts", name),
            database=self.database,
        )
        return {"row_count": sum(row_counts.values())}

    def marts_quality_gate(self) -> dict:
        return _passed_gate_result(
            self.checks.enforce_on_marts(self.warehouse, self.run_date)
        )

    def _prepare_warehouse(self) -> None:
        """Create the tables and store the archive link and quality rules needed to diagnose a failed run."""
        self.warehouse.create(
            [
                *WAREHOUSE_TABLES,
                CHANNEL_SCOPE,
                QUALITY_RULES,
                *(mart.table for mart in MARTS),
            ]
        )
        self.archive.link(self.warehouse)
        if self.checks.rules is not None:
            self.warehouse.write(QUALITY_RULES, self.checks.rules)

    def _identity(self) -> dict:
        """Return the inputs that must match to reuse a checkpoint: date, run time, raw file, pages and checks."""
        raw_version = self.archive.versions().get(self.run_date)
        return {
            "date": self.run_date.isoformat(),
            "time": self.run_time.isoformat(),
            "raw": raw_version,
            **self._inputs,
        }


def _passed_gate_result(metrics: dict) -> dict:
    return {"row_count": len(metrics), "measured": metrics}
