"""Staging jobs over a directory of tables. They write to the shared scratch directory and never modify the input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import STAGED_DATE
from viewledger.schemas import EXTRACTS, QUARANTINE, STAGING
from viewledger.sources.folder import FolderSource
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.scratch import ScratchSpace, new_scratch_path
from viewledger.staging.load import refresh_staging
from viewledger.staging.screening import get_rejected_rows
from viewledger.staging.values import to_typed_records


def staging_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with typed values and the names of any columns that failed to parse."""
    return to_typed_records(FolderSource(spark, data_dir).read(STAGING))
