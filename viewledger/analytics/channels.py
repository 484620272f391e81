"""Channel profiles for partner selection. Data may be skewed: one channel can own a large share of all videos."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.buckets import SIZE_BUCKETS
from viewledger.functions.dates import is_recent
from viewledger.functions.scores import engagement_score, retention_score
from viewledger.marts.definitions import MIN_VIEWS_FOR_RATES
from viewledger.marts.star import StarDay
from viewledger.operators.lookup import lookup_join
from viewledger.operators.ordered import (
    weighted_median,
    top_candidates,
    top_values,
    with_dense_rank,
    with_previous_value,
    with_running_totals,
)
from viewledger.quality.gates import MIN_SUBSCRIBERS
from viewledger.sources.scratch import keep

_MICROSECONDS_PER_DAY = 86_400_000_000


def partnership_scorecard(day: StarDay) -> DataFrame:
    """Rank eligible channels by engagement within each size bucket.

    A channel is eligible if it has published recently and meets the subscriber and view thresholds.
    """
    eligible = (
        day.catalogue_totals.filter(F.col("subscribers_count") >= MIN_SUBSCRIBERS)
        .filter(F.col("total_views") >= MIN_VIEWS_FOR_RATES)
        .filter(is_recent("last_published", day.run_date))
        .select(
            "channel_key",
            "channel_name",
            "subscribers_count",
            "total_views",
            "last_published",
            engagement_score(),
            retention_score(),
            SIZE_BUCKETS.of("total_views"),
        )
    )
    scored = keep(
        eligible.withColumn(
            "thousandths", F.round(F.col("engagement_score") * 1000).cast("bigint")
        )
    )
    ranked = with_dense_rank(
        scored, ["size_bucket"], "thousandths", "bucket_rank", row_id="channel_key"
    )
    return ranked.select(*eligible.columns, "bucket_rank")


def top_videos(day: StarDay, places: int = 3) -> DataFrame:
    """Return each channel's most-viewed videos, including ties, with their share of the channel's views."""
    facts = day.facts.filter("video_views IS NOT NULL").select(
        "video_key", "channel_key", "video_views"
    )
    video_facts = keep(
        facts.join(day.videos.select("video_key", "video_id", "title"), "video_key")
    )
    candidates = keep(
        top_candidates(video_facts, ["channel_key"], F.desc("video_views"), places)
    )
    totals = video_facts.groupBy("channel_key").agg(
        F.sum("video_views").alias("total_views")
    )
    top_view_counts = top_values(
        candidates, ["channel_key"], "video_views", places, "view_rank"
    ).join(totals, "channel_key")
    return (
        lookup_join(
            candidates,
            top_view_counts,
            ["channel_key", "video_views"],
            spread_by=["video_key"],
        )
        .withColumn("views_share", F.try_divide("video_views", "total_views"))
        .select(
            "channel_key",
            "video_id",
            "title",
            "video_views",
            "view_rank",
            "views_share",
        )
    )


def publishing_cadence(dim_video: DataFrame, run_date: date) -> DataFrame:
    """Compute each channel's active video count and the exact median and maximum gap between publications."""
    histogram = (
        _publication_gaps(dim_video.filter("is_active"))
        .groupBy("channel_key", "gap")
        .agg(
            F.sum("videos").alias("videos"),
            F.sum(
                F.when(is_recent("published_at", run_date), F.col("videos")).otherwise(
                    0
                )
            ).alias("recent_videos"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .withColumn("gaps", F.nvl2("gap", "videos", F.lit(0)))
    )
    return (
        with_running_totals(histogram, ["channel_key"], "gap", ["gaps"])
        .groupBy("channel_key")
        .agg(
            F.sum("videos").alias("videos"),
            F.sum("recent_videos").alias("recent_videos"),
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
            (weighted_median("gap", "gaps") / _MICROSECONDS_PER_DAY).alias(
                "median_gap_days"
            ),
            (F.max("gap") / _MICROSECONDS_PER_DAY).alias("longest_gap_days"),
        )
    )


def _publication_gaps(videos: DataFrame) -> DataFrame:
    """Count videos by channel, publication time and `gap` since the previous video.

    `gap` is in microseconds and is null for a channel's first video.
    """
    publish_counts = videos.groupBy(
        "channel_key", F.unix_micros("published_at").alias("moment")
    ).count()
    return (
        # Block sizes are about 0.25 seconds (2^18 microseconds) and 19 hours (2^36).
        with_previous_value(
            publish_counts, ["channel_key"], "moment", block_bits=(18, 36)
        )
        .selectExpr(
            "channel_key",
            "timestamp_micros(moment) AS published_at",
            # The first video at a timestamp gets the gap since the previous timestamp; the rest get a gap of zero.
            "stack(2, moment - previous_moment, 1L, 0L, count - 1) AS (gap, videos)",
        )
        .filter("videos > 0")
    )


def view_concentration(day: StarDay) -> DataFrame:
    """Compute each channel's top-video view share, videos needed to reach 80% of views, and Gini coefficient."""
    histogram = (
        day.facts.filter("video_views >= 0")
        .groupBy("channel_key", "video_views")
        .agg(F.count("*").alias("ties"), F.sum("video_views").alias("views"))
    )
    # Across all pairs, a video's views are added once per less-viewed video and subtracted once per more-viewed video.
    pairwise_diffs = F.expr(
        "CAST(views AS decimal(19, 0)) * (2 * ties_before + ties - ties_total)"
    )
    # To find the fewest videos that reach 80% of views, exclude as many of the least-viewed as fit in the other 20%.
    tail_video_count = F.expr(
        "IF(views = 0, ties, least(ties, greatest(views_total div 5 - views_before, 0) div video_views))"
    )
    return (
        with_running_totals(
            histogram, ["channel_key"], "video_views", ["ties", "views"]
        )
        .filter("views_total > 0")
        .groupBy("channel_key")
        .agg(
            F.sum("ties").alias("videos"),
            F.sum("views").alias("total_views"),
            (F.max("video_views") / F.sum("views")).alias("top_share"),
            F.sum(F.col("ties") - tail_video_count).alias("videos_for_80"),
            (
                F.sum(pairwise_diffs).cast("double") / F.sum("ties") / F.sum("views")
            ).alias("gini"),
        )
    )
