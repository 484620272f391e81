"""The star schema for one snapshot date, with the joins and aggregates shared by several reports."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.scores import fact_totals
from viewledger.schemas import DIM_CHANNEL, DIM_VIDEO, FACTS
from viewledger.session import run_concurrently
from viewledger.sources.folder import TableSource
from viewledger.sources.scratch import ScratchSpace


class StarDay:
    """Facts and dimensions for one date. Facts are aggregated before the channel join to avoid data skew."""

    def __init__(
        self, tables: TableSource, run_date: date, scratch: ScratchSpace | None = None
    ):
        self.run_date = run_date
        self.scratch = scratch or ScratchSpace(tables.spark)
        self._tables = tables

    @cached_property
    def channels(self) -> DataFrame:
        return self._tables.read(DIM_CHANNEL).drop("dwh_loaded_at", "dwh_updated_at")

    @cached_property
    def videos(self) -> DataFrame:
        return self._tables.read(DIM_VIDEO)

    @cached_property
    def facts(self) -> DataFrame:
        return self._tables.read(FACTS, [self.run_date]).drop(
            "snapshot_date", "dwh_loaded_at"
        )

    @cached_property
    def video_facts(self) -> DataFrame:
        """Facts inner-joined to all videos, including inactive ones, to add `published_at` and `duration_seconds`."""
        return self.facts.join(
            self.videos.select("video_key", "published_at", "duration_seconds"),
            "video_key",
        )

    @cached_property
    def channel_totals(self) -> DataFrame:
        """Fact totals per channel, inner-joined to the channel dimension."""
        return (
            self.facts.groupBy("channel_key")
            .agg(*fact_totals())
            .join(self.channels, "channel_key")
        )

    @cached_property
    def catalogue_totals(self) -> DataFrame:
        """Like `channel_totals`, but only for videos in `dim_video`, with the latest upload time (`last_published`)."""
        latest = F.max("published_at").alias("last_published")
        return (
            self.video_facts.groupBy("channel_key")
            .agg(*fact_totals(), latest)
            .join(self.channels, "channel_key")
        )

    def shared(self, scratch: ScratchSpace) -> StarDay:
        """Return a copy with the video join and both channel aggregates materialised for reuse across reports."""
        snapshot = StarDay(self._tables, self.run_date, scratch)
        snapshot.channel_totals, snapshot.video_facts = run_concurrently(
            self._tables.spark,
            [
                lambda: scratch.keep(snapshot.channel_totals),
                lambda: scratch.keep(snapshot.video_facts),
            ],
        )
        snapshot.catalogue_totals = scratch.keep(snapshot.catalogue_totals)
        return snapshot
