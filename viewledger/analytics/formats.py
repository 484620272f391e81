"""Engagement metrics by video duration, publication time and tag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.extract.pages import explode_video_items
from viewledger.functions.buckets import DURATION_BUCKETS, SIZE_BUCKETS
from viewledger.functions.dates import utc_date, utc_hour
from viewledger.functions.scores import (
    counter_totals,
    engagement_score,
    fact_totals,
    rounded_mean,
)
from viewledger.marts.star import StarDay
from viewledger.staging.values import COUNTER_COLUMNS, with_parsed_values


def best_format(snapshot: StarDay) -> DataFrame:
    """Compute engagement per channel and duration bucket, flagging each channel's best bucket, including ties."""
    max_score = F.max("engagement_score").over(Window.partitionBy("channel_key"))
    return (
        _channel_formats(snapshot)
        .select(
            "channel_key",
            "duration_bucket",
            "total_videos",
            "total_views",
            engagement_score(),
        )
        .withColumn(
            "is_best", F.coalesce(F.col("engagement_score") == max_score, F.lit(False))
        )
    )


def size_format_totals(snapshot: StarDay) -> DataFrame:
    """Aggregate by channel size and video duration bucket, with subtotals and a grand total labeled 'all'."""
    return (
        _channel_formats(snapshot)
        .withColumn(
            "channel_views",
            F.sum("total_views").over(Window.partitionBy("channel_key")),
        )
        .select("*", SIZE_BUCKETS.of("channel_views"))
        .cube("size_bucket", "duration_bucket")
        .agg(
            F.count_distinct("channel_key").alias("channels"),
            F.sum("total_videos").alias("total_videos"),
            *counter_totals("total_"),
        )
        .fillna("all", ["size_bucket", "duration_bucket"])
        .select(
            "size_bucket",
            "duration_bucket",
            "channels",
            "total_videos",
            "total_views",
            engagement_score(),
        )
    )


def slot_engagement(snapshot: StarDay) -> DataFrame:
    """Aggregate views and engagement by UTC weekday (1 is Monday) and hour of publication."""
    weekday = (F.weekday(utc_date("published_at")) + 1).alias("publish_weekday")
    return (
        snapshot.video_facts.groupBy(
            weekday, utc_hour("published_at").alias("publish_hour")
        )
        .agg(
            *fact_totals(),
            F.count_distinct("channel_key").alias("channels"),
            rounded_mean("video_views").alias("avg_views"),
        )
        .select(
            "publish_weekday",
            "publish_hour",
            "total_videos",
            "channels",
            "avg_views",
            engagement_score(),
        )
    )


def tag_totals(video_pages: DataFrame) -> DataFrame:
    """Aggregate views and engagement per trimmed, lowercased tag. `video_pages` must be parsed with tags included."""
    latest_videos = (
        explode_video_items(video_pages)
        .groupBy("video_id")
        .agg(
            F.max_by(
                F.struct("tags", *COUNTER_COLUMNS), F.struct("request_id", "item_no")
            ).alias("video")
        )
        .select("video.*")
    )
    return (
        with_parsed_values(latest_videos, *COUNTER_COLUMNS)
        .withColumn(
            "tag",
            F.explode(
                F.array_distinct(F.transform("tags", lambda tag: F.lower(F.trim(tag))))
            ),
        )
        .filter("tag <> ''")
        .groupBy("tag")
        .agg(F.count("*").alias("videos"), *counter_totals(prefix=""))
        .select("tag", "videos", "total_views", engagement_score())
    )


def _channel_formats(snapshot: StarDay) -> DataFrame:
    """Aggregate facts by channel and duration bucket, limiting downstream per-channel windows to five rows."""
    return snapshot.video_facts.groupBy(
        "channel_key", DURATION_BUCKETS.of("duration_seconds")
    ).agg(*fact_totals())
