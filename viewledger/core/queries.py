"""Core jobs that run on a folder of tables. Each uses its own warehouse in the shared scratch folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.core import setup
from viewledger.core.constraints import (
    staging_rules,
    star_schema_rules,
    violation_report,
)
from viewledger.defaults import LATEST_LOADED_DATE, STAGED_DATE
from viewledger.functions.dates import scheduled_time
from viewledger.operators.lookup import lookup_join
from viewledger.schemas import (
    CORE_TABLES,
    DIM_CHANNEL,
    DIM_VIDEO,
    EXTRACTS,
    FACTS,
    STAGING,
    WAREHOUSE_TABLES,
)
from viewledger.sources.folder import FolderSource


def core_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in core and staging. Use `quality.checks.enforce_checks` to fail on them."""
    source = FolderSource(spark, data_dir)
    return violation_report(
        star_schema_rules(*map(source.read, CORE_TABLES))
        | staging_rules(source.read(STAGING))
    )
