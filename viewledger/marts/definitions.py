"""Mart definitions. A channel is recently active if it published a video in the 30 days before the run date."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.buckets import DURATION_BUCKETS, SIZE_BUCKETS
from viewledger.functions.dates import completed_years, is_recent, utc_date
from viewledger.functions.scores import (
    COUNTERS,
    INTERACTIONS,
    counter_totals,
    engagement_score,
    fact_totals,
    ratio,
    retention_score,
    rounded_quotient,
    rounded_mean,
)
from viewledger.marts.star import StarDay
from viewledger.operators.lookup import lookup_join
from viewledger.operators.ordered import top_candidates
from viewledger.schemas import Table

# Rates are unreliable for channels with fewer views than this.
MIN_VIEWS_FOR_RATES = 10_000
TOP_VIEW_COUNTS = 10


@dataclass(frozen=True)
class Mart:
    """A mart's stored table and build function. Reads are sorted by `order` and exclude the `hidden` columns."""

    table: Table
    build: Callable[[StarDay], DataFrame]
    order: Callable[[], Column] | None
    hidden: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.table.name


def _mart(
    order: Callable[[], Column] | None, hidden: tuple[str, ...] = (), **columns: str
):
    """Declare the decorated function as the mart `mart_<function name>` with the given columns."""
    return lambda build: Mart(
        Table(f"mart_{build.__name__}", columns), build, order, hidden
    )


def _descending(column: str) -> Callable[[], Column]:
    return lambda: F.desc_nulls_first(column)


@_mart(
    _descending("total_views"),
    channel_key="bigint",
    channel_name="string",
    total_videos="bigint",
    total_views="bigint",
    total_likes="bigint",
    total_comments="bigint",
)
def channel_top_views(day: StarDay) -> DataFrame:
    """Video, view, like and comment totals for every channel."""
    return day.channel_totals


@_mart(
    _descending("subscribers_count"),
    channel_name="string",
    subscribers_count="bigint",
    total_views="bigint",
    total_videos="bigint",
)
def channel_top_subscribers(day: StarDay) -> DataFrame:
    """Channels by subscriber count. Channels with the same name and subscriber count are aggregated into one row."""
    return day.channel_totals.groupBy("channel_name", "subscribers_count").agg(
        F.sum("total_views").alias("total_views"),
        F.sum("total_videos").alias("total_videos"),
    )


@_mart(
    _descending("likes_rate"),
    channel_name="string",
    total_views="bigint",
    total_likes="bigint",
    likes_rate="double",
)
def channel_top_likes_rate(day: StarDay) -> DataFrame:
    """Likes per view for channels with at least `MIN_VIEWS_FOR_RATES` views."""
    return day.channel_totals.filter(
        f"total_views >= {MIN_VIEWS_FOR_RATES}"
    ).withColumn("likes_rate", ratio("total_likes", "total_views"))


@_mart(
    SIZE_BUCKETS.order,
    size_bucket="string",
    avg_subscribers_count="bigint",
    channel_count="bigint",
    avg_engagement_score="double",
)
def channel_size_distribution(day: StarDay) -> DataFrame:
    """Channel metrics per size bucket. The score is the unweighted mean of the channels' rounded scores."""
    return (
        day.channel_totals.withColumn(
            "score", rounded_quotient(INTERACTIONS, "total_views")
        )
        .groupBy(SIZE_BUCKETS.of("total_views"))
        .agg(
            rounded_mean("subscribers_count").alias("avg_subscribers_count"),
            F.count("*").alias("channel_count"),
            ratio("sum(score)", "count(score)").alias("avg_engagement_score"),
        )
    )


@_mart(
    _descending("engagement_per_subscriber"),
    channel_name="string",
    subscribers_count="bigint",
    total_views="bigint",
    engagement_score="double",
    engagement_per_subscriber="double",
)
def channel_subscribers_vs_engagement(day: StarDay) -> DataFrame:
    """Interactions per view and per subscriber for recently active channels, grouped by name and subscriber count."""
    return (
        day.catalogue_totals.groupBy("channel_name", "subscribers_count")
        .agg(*counter_totals("total_"), F.max("last_published").alias("last_published"))
        .filter(is_recent("last_published", day.run_date))
        .select(
            "*",
            engagement_score(),
            ratio(INTERACTIONS, "subscribers_count").alias("engagement_per_subscriber"),
        )
    )


@_mart(
    lambda: F.asc("channel_key"),
    hidden=("channel_key",),
    channel_key="bigint",
    channel_name="string",
    latest_title="string",
    latest_published_at="timestamp",
    days_since_last_video="int",
)
def channel_latest_videos(day: StarDay) -> DataFrame:
    """Each channel's latest active video. Ties are broken by the highest `video_key` to keep reruns deterministic."""
    return (
        day.videos.filter("is_active")
        .groupBy("channel_key")
        .agg(F.max(F.struct("published_at", "video_key", "title")).alias("latest"))
        .selectExpr(
            "channel_key",
            "latest.title AS latest_title",
            "latest.published_at AS latest_published_at",
        )
        .withColumn(
            "days_since_last_video",
            F.datediff(F.lit(day.run_date), utc_date("latest_published_at")),
        )
        .join(day.channels, "channel_key")
    )


@_mart(
    _descending("engagement_score"),
    channel_name="string",
    channel_age_years="int",
    last_published="timestamp",
    total_videos="bigint",
    total_views="bigint",
    total_likes="bigint",
    total_comments="bigint",
    engagement_score="double",
)
def channel_engagement_active(day: StarDay) -> DataFrame:
    """Interactions per view for recently active channels, over their whole catalogue."""
    return day.catalogue_totals.filter(
        is_recent("last_published", day.run_date)
    ).select(
        "*",
        completed_years("channel_start_date", day.run_date).alias("channel_age_years"),
        engagement_score(),
    )


@_mart(
    _descending("retention_score"),
    channel_name="string",
    total_videos="bigint",
    total_views="bigint",
    total_comments="bigint",
    retention_score="double",
    engagement_score="double",
)
def channel_retention(day: StarDay) -> DataFrame:
    """Comments per view for recently active channels."""
    return day.catalogue_totals.filter(
        is_recent("last_published", day.run_date)
    ).select("*", retention_score(), engagement_score())


@_mart(
    order=None,
    channel_name="string",
    title="string",
    published_at="timestamp",
    video_views="bigint",
    video_likes="bigint",
)
def video_top_views(day: StarDay) -> DataFrame:
    """Videos with the ten highest view counts, including ties. Hidden (null) counts rank first, as a single value."""
    channel_names = day.channels.select("channel_key", "channel_name")
    order = F.desc_nulls_first("video_views")
    enriched_facts = lookup_join(
        day.facts.drop("video_comments"),
        channel_names,
        "channel_key",
        spread_by=["video_key"],
    )
    videos = enriched_facts.join(
        day.videos.select("video_key", "title", "published_at"), "video_key"
    )
    # Keep the top ranks per partition, then pick the ten highest counts among them to avoid globally ranking all ties.
    candidates = day.scratch.keep(top_candidates(videos, [], order, TOP_VIEW_COUNTS))
    top_counts = (
        candidates.select("video_views")
        .distinct()
        .orderBy(order)
        .limit(TOP_VIEW_COUNTS)
        .toDF("top")
    )
    return candidates.join(
        F.broadcast(top_counts), F.expr("video_views <=> top"), "left_semi"
    )


@_mart(
    _descending("avg_engagement_score"),
    duration_bucket="string",
    total_videos="bigint",
    avg_views="bigint",
    avg_engagement_score="double",
)
def video_format_engagement(day: StarDay) -> DataFrame:
    """Video metrics per duration bucket. The score is computed from bucket totals, so it is weighted by views."""
    # Widen to decimal so the totals can exceed the bigint range; only their ratios are published.
    decimal_counters = {
        f"video_{counter}": F.col(f"video_{counter}").cast("decimal(20, 0)")
        for counter in COUNTERS
    }
    return (
        day.video_facts.withColumns(decimal_counters)
        .groupBy(DURATION_BUCKETS.of("duration_seconds"))
        .agg(*fact_totals(), rounded_mean("video_views").alias("avg_views"))
        .withColumn("avg_engagement_score", engagement_score())
    )


MARTS = (
    channel_top_views,
    channel_top_subscribers,
    channel_top_likes_rate,
    channel_size_distribution,
    channel_subscribers_vs_engagement,
    channel_latest_videos,
    channel_engagement_active,
    channel_retention,
    video_top_views,
    video_format_engagement,
)
