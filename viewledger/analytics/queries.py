"""Analytics queries over a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import (
    archive,
    channel_history,
    channels,
    formats,
    sketches,
    video_history,
)
from viewledger.defaults import LATEST_LOADED_DATE
from viewledger.extract.pages import parse_video_pages
from viewledger.marts.star import StarDay
from viewledger.schemas import DIM_CHANNEL, DIM_VIDEO, FACTS, VIDEO_PAGES
from viewledger.sources.raw_archive import filter_latest_extractions, read_extracts
