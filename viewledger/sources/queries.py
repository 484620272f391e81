"""Raw-layer jobs over a directory of tables. They write to the shared scratch directory and never modify the input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.functions.dates import days_between
from viewledger.schemas import EXTRACTS, RECORD_COLUMNS
from viewledger.sources.array_files import get_array_file_inventory, write_array_files
from viewledger.sources.folder import FolderSource
from viewledger.sources.raw_archive import RawArchive, filter_latest_extractions
from viewledger.sources.scratch import new_scratch_path


def raw_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest extraction for each date as JSON and read the archive back."""
    archive = RawArchive(spark, new_scratch_path(spark, "raw"))
    archive.write_extracts(FolderSource(spark, data_dir).read(EXTRACTS))
    return archive.read_all().select("snapshot_date", *RECORD_COLUMNS)


def raw_array_files_read(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2026, 2, 27),
    last_date: date = date(2026, 3, 9),
) -> DataFrame:
    """Export the archive as indented JSON arrays and return the inventory for a date range, including missing dates."""
    pattern = write_array_files(
        filter_latest_extractions(FolderSource(spark, data_dir).read(EXTRACTS)),
        new_scratch_path(spark, "arrays"),
    )
    return get_array_file_inventory(spark, pattern, days_between(first_date, last_date))
