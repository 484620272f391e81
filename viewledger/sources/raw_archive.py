"""Raw layer: each date's unmodified records as UTF-8 JSON Lines. All downstream tables can be rebuilt from it."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.errors import EmptyExtract, RawDateNotFound
from viewledger.schemas import EXTRACTS, FILE_COLUMNS, RAW_RECORDS, Table
from viewledger.session import create_small_dataframe
from viewledger.sources.folder import TableSource, build_date_predicate
from viewledger.sources.store import Draft, Store


def filter_latest_extractions(
    extracts_df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Filter to the latest extraction per snapshot date, as determined from `among` (default: `extracts_df`)."""
    latest_df = (
        (extracts_df if among is None else among)
        .groupBy("snapshot_date")
        .agg(F.max("extracted_at").alias("extracted_at"))
    )
    # One row per date is always small enough to broadcast. Shuffling by date would send a whole day to one task.
    return extracts_df.join(F.broadcast(latest_df), list(FILE_COLUMNS), "left_semi")


class RawArchive:
    """Archive of raw files under `root`. Writing a date atomically overwrites only that date's partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def versions(self) -> dict[date, str]:
        """Map each archived date, in order, to a version ID that changes whenever the date is rewritten."""
        return {
            date.fromisoformat(day): version
            for day, version in sorted(self.store.versions(RAW_RECORDS).items())
        }

    def write(self, records_df: DataFrame, run_date: date) -> int:
        """Write a date's records and return the row count. Empty input raises `EmptyExtract` and commits nothing."""
        draft = self.store.draft(RAW_RECORDS, records_df, on=run_date)
        if not draft.row_count:
            self.store.discard(draft)
            raise EmptyExtract(f"no channel gave a record for {run_date}")
        return self._commit(draft)

    def write_dates(self, records_df: DataFrame) -> int:
        """Write records for multiple dates, partitioned by `snapshot_date`, and return the row count."""
        return self._commit(self.store.draft(RAW_RECORDS, records_df))

    def write_extracts(self, extracts_df: DataFrame) -> list[date]:
        """Archive the latest extraction for each date and return the dates that changed.

        An extraction is written only if it is newer than the archived one, so files can arrive out of order.
        """
        archived_times = self.store.note("extracted_at", {})
        latest_times = (
            extracts_df.groupBy("snapshot_date")
            .agg(F.unix_micros(F.max("extracted_at")))
            .collect()
        )
        newer_times = {
            day: micros
            for day, micros in sorted(latest_times)
            if micros > archived_times.get(str(day), -math.inf)
        }
        records_df = filter_latest_extractions(
            extracts_df.filter(build_date_predicate(newer_times)),
            among=self._file_times(newer_times),
        )
        self._commit(
            self.store.draft(RAW_RECORDS, records_df),
            {str(day): micros for day, micros in newer_times.items()},
        )
        return list(newer_times)

    def read(self, run_date: date) -> DataFrame:
        """Read the records for one date."""
        if run_date not in self.versions():
            raise RawDateNotFound(f"{self.store.root} has no raw file for {run_date}")
        return self.store.read(RAW_RECORDS, [run_date]).drop("snapshot_date")

    def read_all(self) -> DataFrame:
        """Read all archived records with their `snapshot_date`."""
        return self.store.read(RAW_RECORDS)

    def read_extracts(self) -> DataFrame:
        """Read all archived records with their `snapshot_date` and their file's `extracted_at` timestamp."""
        extraction_times = self.store.note("extracted_at", {})
        file_times_df = self._file_times(
            {day: extraction_times.get(str(day), 0) for day in self.versions()}
        )
        return EXTRACTS.conform(
            self.read_all().join(F.broadcast(file_times_df), "snapshot_date")
        )

    def link(self, warehouse: Store) -> None:
        """Record this archive as the source in the warehouse's metadata so reports can locate the raw records."""
        if warehouse.note("raw_archive") != self.store.location:
            warehouse.commit(notes={"raw_archive": self.store.location})

    def _commit(self, draft: Draft, extracted_at: dict[str, int] | None = None) -> int:
        """Commit a draft and return its row count. `extracted_at` maps dates to epoch microseconds (default: now)."""
        extraction_times = extracted_at or dict.fromkeys(
            draft.parts, time.time_ns() // 1000
        )
        self.store.commit(
            draft,
            notes={
                "extracted_at": self.store.note("extracted_at", {}) | extraction_times
            },
        )
        return draft.row_count

    def _file_times(self, micros_by_date: Mapping[date, int]) -> DataFrame:
        return create_small_dataframe(
            self.store.spark,
            micros_by_date.items(),
            "snapshot_date date, extracted_at timestamp",
        )


def read_extracts(source: TableSource, table: Table = EXTRACTS) -> DataFrame:
    """Read raw records with file metadata from `table`, falling back to a store's own or linked archive."""
    if isinstance(source, Store) and not source.has(table):
        return RawArchive(
            source.spark, source.note("raw_archive", source.root)
        ).read_extracts()
    return source.read(table)
