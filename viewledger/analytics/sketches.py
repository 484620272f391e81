"""Cardinality and quantile estimates from compact sketches that can be merged across tasks and dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.buckets import DURATION_BUCKETS
from viewledger.schemas import Table

# 2^14 registers give a standard error of 0.8% in about 8 kB per sketch.
SKETCH_BITS = 14
# A quantile's rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000

DAILY_SKETCHES = Table(
    "daily_sketches",
    {
        "snapshot_date": "date",
        "records": "bigint",
        "video_sketch": "binary",
        "channel_sketch": "binary",
    },
)


def daily_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of video and channel IDs for each date."""
    return records.groupBy("snapshot_date").agg(
        F.count("*").alias("records"),
        F.expr(f"hll_sketch_agg(video_id, {SKETCH_BITS}) AS video_sketch"),
        F.expr(f"hll_sketch_agg(channel_id, {SKETCH_BITS}) AS channel_sketch"),
    )


def distinct_by_date(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels per date, and cumulative distinct videos, from daily sketches."""

    def merge_sketch(acc: Column, daily_row: Column) -> Column:
        merged = F.hll_union(acc.union, daily_row.video_sketch)
        return F.struct(
            merged.alias("union"),
            F.array_append(acc.sizes, F.hll_sketch_estimate(merged)).alias("sizes"),
        )

    # There is only one small sketch per day, so they all fit in a single row regardless of archive size.
    channel_count = F.hll_sketch_estimate("channel_sketch").alias("channels")
    daily_rows = F.sort_array(
        F.collect_list(
            F.struct("snapshot_date", "records", channel_count, "video_sketch")
        )
    )
    initial_acc = F.expr(
        "struct(get(days, 0).video_sketch AS union, CAST(array() AS array<bigint>) AS sizes)"
    )
    return (
        sketches.agg(daily_rows.alias("days"))
        .withColumn("sizes", F.aggregate("days", initial_acc, merge_sketch).sizes)
        .select(F.inline(F.arrays_zip("days", "sizes")).alias("day", "videos_to_date"))
        .withColumn("videos", F.hll_sketch_estimate("day.video_sketch"))
        .select(
            "day.snapshot_date",
            "day.records",
            "videos",
            "day.channels",
            "videos_to_date",
        )
    )


def distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into one row of distinct video and channel estimates for an inclusive date range."""
    return sketches.filter(
        f"snapshot_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    ).selectExpr(
        "hll_sketch_estimate(hll_union_agg(video_sketch)) AS videos",
        "hll_sketch_estimate(hll_union_agg(channel_sketch)) AS channels",
    )


def view_quantiles(facts: DataFrame, dim_video: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 views per date and duration bucket, since mean views can be misleading."""
    return (
        facts.filter("video_views IS NOT NULL")
        .join(dim_video.select("video_key", "duration_seconds"), "video_key")
        .groupBy("snapshot_date", DURATION_BUCKETS.of("duration_seconds"))
        .agg(
            F.count("*").alias("videos"),
            F.expr(
                f"percentile_approx(video_views, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def heavy_hitter_channels(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the channels that account for at least `min_share` of all records.

    Counts are exact: map-side partial aggregation by channel costs no more than a sketch would.
    """
    return (
        records.groupBy("channel_id")
        .agg(F.count("*").alias("estimated_records"))
        .withColumn("total_records", records.selectExpr("count(*)").scalar())
        .filter(f"estimated_records >= {min_share} * total_records")
    )
