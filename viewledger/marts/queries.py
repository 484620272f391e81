"""Mart queries over a folder of tables. Each mart is published to the shared scratch folder and read back."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import LATEST_LOADED_DATE
from viewledger.marts import definitions
from viewledger.marts.publish import (
    compute_control_totals,
    stage_mart,
    publish_marts,
    read_mart,
)
from viewledger.marts.star import StarDay
from viewledger.schemas import CORE_TABLES
from viewledger.sources.folder import FolderSource, TableSource
from viewledger.sources.scratch import keep
