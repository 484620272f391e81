"""End-to-end pipeline runs and recovery drills on a folder of tables.

Each starts from the folder's core tables without modifying them, and writes to the shared scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import astuple
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import FETCHED_DATE, STAGED_DATE
from viewledger.functions.dates import scheduled_time, utc_date
from viewledger.marts.definitions import MARTS, channel_latest_videos, channel_top_views
from viewledger.operators.lookup import lookup_join
from viewledger.plans.backfill import backfill
from viewledger.plans.daily import failed_step, replay_date, run_daily
from viewledger.plans.drills import (
    SimulatedCrash,
    compare_states,
    crash_after,
    summarise_warehouse,
)
from viewledger.plans.rebuild import rebuild_core
from viewledger.quality.checks import Check
from viewledger.quality.custom import MISSING_VIDEO_RATIO_SQL
from viewledger.quality.settings import QualityConfig, GateSettings
from viewledger.schemas import (
    CORE_TABLES,
    DIM_CHANNEL,
    DIM_VIDEO,
    EXTRACTS,
    FACTS,
    NAMED_RULES,
)
from viewledger.session import create_small_dataframe
from viewledger.sources.folder import FolderSource
from viewledger.sources.raw_archive import RawArchive, filter_latest_extractions
from viewledger.sources.scratch import new_scratch_path


def _archive_extracts(extracts: DataFrame) -> str:
    root = new_scratch_path(extracts.sparkSession, "raw")
    RawArchive(extracts.sparkSession, root).write_extracts(extracts)
    return root
