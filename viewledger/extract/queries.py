"""Extraction jobs and reports over a directory of tables. Jobs write to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import FETCHED_DATE
from viewledger.extract import drift, listings, pages, snapshot
from viewledger.schemas import CHANNEL_PAGES, CHANNEL_SCOPE, PLAYLIST_PAGES, VIDEO_PAGES
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.scratch import keep, new_scratch_path
