"""Quality reports for a folder of tables. Pass any check report to `checks.enforce_checks` to block on failures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import LATEST_LOADED_DATE, STAGED_DATE
from viewledger.marts.definitions import MARTS
from viewledger.marts.publish import publish_marts
from viewledger.quality import diagnostics, gates
from viewledger.quality.checks import Check
from viewledger.quality.custom import LOAD_CHECKS, run_query_checks
from viewledger.quality.declared import evaluate_rules
from viewledger.quality.reconciliation import reconcile
from viewledger.schemas import (
    CHANNEL_SCOPE,
    CORE_TABLES,
    DIM_CHANNEL,
    DIM_VIDEO,
    FACTS,
    LOADED_EXTRACTS,
    QUALITY_RULES,
    STAGING,
)
from viewledger.sources.raw_archive import read_extracts
from viewledger.sources.scratch import ScratchSpace

# Deliberately invalid canary check: if it stops reporting an error, invalid checks are going undetected.
BROKEN_QUERY = Check(
    "broken_query", "SELECT max(no_such_column) FROM dim_channel", "=", 0
)
