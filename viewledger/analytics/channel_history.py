"""Channel metrics over time. Facts are pre-aggregated by channel and date, so windows process one row per day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.analytics.video_history import view_gains
from viewledger.functions.buckets import SIZE_BUCKETS
from viewledger.functions.scores import (
    INTERACTIONS,
    fact_totals,
    growth,
    rounded_quotient,
)
from viewledger.operators.graphs import connected_components
from viewledger.operators.lookup import lookup_join
from viewledger.operators.ordered import with_dense_rank
from viewledger.sources.scratch import keep


def engagement_history(facts: DataFrame) -> DataFrame:
    """Compute totals and engagement score per channel and date, with the score change since its previous snapshot."""
    date_window = Window.partitionBy("channel_key").orderBy("snapshot_date")
    score = F.col("score")
    totals = facts.groupBy("channel_key", "snapshot_date").agg(*fact_totals())
    return totals.withColumn(
        "score", rounded_quotient(INTERACTIONS, "total_views")
    ).select(
        *totals.columns,
        score.cast("double").alias("engagement_score"),
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        (score - F.lag(score).over(date_window)).cast("double").alias("score_change"),
    )


def weekly_growth(facts: DataFrame) -> DataFrame:
    """Compute views gained per channel and calendar week (starting Monday), with week-over-week growth."""
    week_window = Window.partitionBy("channel_key").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    return (
        view_gains(facts)
        # The gains are still partitioned by video, so this step counts distinct videos without a shuffle.
        .groupBy(
            "video_key",
            "channel_key",
            F.trunc("snapshot_date", "week").alias("week_start"),
        )
        .agg(F.sum("views_gained").alias("views_gained"))
        .groupBy("channel_key", "week_start")
        .agg(F.count("*").alias("videos"), F.sum("views_gained").alias("views_gained"))
        .withColumn(
            "previous_gained",
            F.when(is_consecutive_week, F.lag("views_gained").over(week_window)),
        )
        .withColumn("growth", growth("previous_gained", "views_gained"))
    )


def rolling_views(facts: DataFrame) -> DataFrame:
    """Compute views gained per channel and date, with rolling sums over the trailing 7 and 28 calendar days."""
    date_window = Window.partitionBy("channel_key").orderBy(
        F.unix_date("snapshot_date")
    )
    window_7d = date_window.rangeBetween(-6, 0)
    window_28d = date_window.rangeBetween(-27, 0)
    return (
        view_gains(facts)
        .groupBy("channel_key", "snapshot_date")
        .agg(F.sum("views_gained").alias("views_gained"))
        .select(
            "*",
            F.sum("views_gained").over(window_7d).alias("views_7d"),
            F.sum("views_gained").over(window_28d).alias("views_28d"),
            F.count("*").over(window_7d).alias("days_7d"),
        )
    )


def rank_movement(
    facts: DataFrame, dim_channel: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each channel's total views, dense rank and size bucket on two dates, with its change in rank."""
    totals = keep(
        facts.filter(F.col("snapshot_date").isin(start_date, end_date))
        .groupBy("snapshot_date", "channel_key")
        .agg(F.sum("video_views").alias("views"))
        .join(dim_channel.select("channel_key", "channel_name"), "channel_key")
    )

    def get_value_on(snapshot_date: date, column: str) -> Column:
        return F.max(F.when(F.col("snapshot_date") == snapshot_date, F.col(column)))

    return (
        with_dense_rank(
            totals, ["snapshot_date"], "views", "rank", row_id="channel_key"
        )
        .withColumn("bucket", SIZE_BUCKETS.of("views"))
        .groupBy("channel_key", "channel_name")
        .agg(
            get_value_on(start_date, "views").alias("views_then"),
            get_value_on(end_date, "views").alias("views_now"),
            get_value_on(start_date, "rank").alias("rank_then"),
            get_value_on(end_date, "rank").alias("rank_now"),
            (get_value_on(start_date, "rank") - get_value_on(end_date, "rank")).alias(
                "places_gained"
            ),
            get_value_on(start_date, "bucket").alias("bucket_then"),
            get_value_on(end_date, "bucket").alias("bucket_now"),
        )
    )


def transfer_groups(facts: DataFrame) -> DataFrame:
    """Find connected components of channels linked by video transfers, each identified by its minimum channel key."""
    # Link each of a video's channels (at most one per day) to the one with the minimum key.
    video_window = Window.partitionBy("video_key")
    edges = keep(
        facts.select("video_key", "channel_key")
        .distinct()
        .withColumns(
            {
                "linked_key": F.min("channel_key").over(video_window),
                "shared": F.count("*").over(video_window) > 1,
            }
        )
        .groupBy("channel_key", "linked_key")
        .agg(F.count_if("shared").alias("shared_videos"))
    )
    components = connected_components(
        edges.selectExpr("channel_key AS source", "linked_key AS target")
    )
    components_with_size = lookup_join(
        components,
        components.groupBy("component").count(),
        "component",
        spread_by=["node"],
    )
    return (
        edges.groupBy("channel_key")
        .agg(F.sum("shared_videos").alias("shared_videos"))
        .join(
            components_with_size.withColumnRenamed("node", "channel_key"),
            "channel_key",
            "left",
        )
        .select(
            "channel_key",
            F.coalesce("component", "channel_key").alias("group_key"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
            "shared_videos",
        )
    )
