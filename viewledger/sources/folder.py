"""Read tables from one directory, each stored as a Parquet file or subdirectory named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from viewledger.schemas import Table
from viewledger.sources.files import HadoopFileSystem


class TableSource(Protocol):
    """Interface for reading tables, implemented by `FolderSource` and `Store`."""

    spark: SparkSession

    def read(self, table: Table, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given snapshot dates."""

    def stamp(self, table: Table) -> str:
        """Return a fingerprint that is unique to this copy of the table and changes on write. Reads no rows."""


def build_date_predicate(dates: Iterable[date | str]) -> str:
    """Build a SQL predicate on `snapshot_date` that supports partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"snapshot_date IN ({literals})" if literals else "false"


@dataclass(frozen=True)
class FolderSource:
    """Read-only source for the tables under `root`."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{str(self.root).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given snapshot dates."""
        df = self.spark.read.schema(table.ddl).parquet(self.path(table))
        return df if dates is None else df.filter(build_date_predicate(dates))

    def stamp(self, table: Table) -> str:
        return HadoopFileSystem(self.spark, str(self.root)).stamp(self.path(table))
