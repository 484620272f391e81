"""Queries that replay a streaming job over a folder of tables and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.schemas import CHANNEL_PAGES, EXTRACTS, PLAYLIST_PAGES, VIDEO_PAGES
from viewledger.sources.folder import FolderSource
from viewledger.streaming import activity, channels, facts, file_quality, pages
from viewledger.streaming.runner import replay
