"""Time-series analytics on per-video counters.

A video has at most one fact row per day, so each per-video window is bounded by the number of days. Facts are
repartitioned by video into partitions of bounded size, which also bounds the sort that precedes each window.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.functions.buckets import DURATION_BUCKETS
from viewledger.functions.dates import utc_date
from viewledger.functions.scores import COUNTERS
from viewledger.operators.ordered import (
    CUMULATIVE_FRAME,
    weighted_median,
    top_candidates,
    top_values,
    with_running_totals,
)
from viewledger.operators.partitions import repartition_by_key, compute_partition_count
from viewledger.operators.run_dates import build_run_calendar
from viewledger.sources.scratch import keep


def snapshot_gains(facts: DataFrame) -> DataFrame:
    """Compute each counter's change since the video's previous snapshot, regardless of the gap in days."""
    return (
        repartition_by_key(facts, "video_key")
        .select(
            "video_key",
            "snapshot_date",
            "channel_key",
            _previous_value("snapshot_date").alias("previous_date"),
            _days_since_previous(),
            *map(_gained, COUNTERS),
        )
        .filter("previous_date IS NOT NULL")
        .withColumn("views_per_day", F.col("views_gained") / F.col("days_between"))
    )


def view_gains(facts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Compute views gained since each video's previous non-null count. First and missing snapshots yield no row."""
    return (
        repartition_by_key(facts, "video_key", num_partitions)
        .filter("video_views IS NOT NULL")
        .select(
            "video_key",
            "snapshot_date",
            "channel_key",
            "video_views",
            _gained("views"),
            _days_since_previous(),
        )
        .filter("views_gained IS NOT NULL")
    )


def trending(facts: DataFrame, dim_video: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the videos with the largest day-over-day view gains for each date. Ties share a dense rank."""
    num_partitions = compute_partition_count(facts)
    # Use an inner join: Spark would push a semi join below the repartition and sort all facts in unbounded partitions.
    video_keys = repartition_by_key(
        dim_video.select("video_key"), "video_key", num_partitions
    ).distinct()
    gains = (
        view_gains(facts, num_partitions)
        .filter("days_between = 1 AND views_gained > 0")
        .join(video_keys, "video_key")
    )
    candidates = keep(
        top_candidates(gains, ["snapshot_date"], F.desc("views_gained"), top_n)
    )
    # Safe to broadcast: at most `top_n` rows per date.
    top_gains = F.broadcast(
        top_values(candidates, ["snapshot_date"], "views_gained", top_n, "gain_rank")
    )
    return (
        candidates.join(top_gains, ["snapshot_date", "views_gained"])
        .join(dim_video.select("video_key", "video_id", "title"), "video_key")
        .select(
            "snapshot_date",
            "video_id",
            "title",
            "channel_key",
            "video_views",
            "views_gained",
            "gain_rank",
        )
    )


def view_spikes(
    facts: DataFrame, min_days: int = 7, min_gain: int = 100, factor: float = 5
) -> DataFrame:
    """Find days when a video gained at least `min_gain` views and more than `factor` times its median daily gain."""
    video_window = Window.partitionBy("video_key")
    gain = F.col("views_gained")
    return (
        view_gains(facts)
        .filter("days_between = 1")
        .withColumns(
            {
                "median_gain": F.median(gain).over(video_window),
                "days": F.count("*").over(video_window),
            }
        )
        .filter(
            (F.col("days") >= min_days)
            & (gain >= min_gain)
            & (gain > factor * F.col("median_gain"))
        )
        .select(
            "video_key", "snapshot_date", "channel_key", "views_gained", "median_gain"
        )
    )


def presence_spells(facts: DataFrame) -> DataFrame:
    """Find each video's spells of consecutive run dates (gaps and islands). Dates with no data loaded are not gaps."""
    spell_window = Window.partitionBy("video_key").orderBy("first_date")
    return (
        repartition_by_key(facts, "video_key")
        .join(F.broadcast(build_run_calendar(facts)), "snapshot_date")
        # A video's cumulative count of missed runs is constant within a spell, so it serves as the grouping key.
        .withColumn("missed", F.col("run_no") - F.row_number().over(_history_window()))
        .groupBy("video_key", "missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.max_by("next_date", "snapshot_date").alias("vanished_on"),
        )
        .select(
            "video_key",
            F.row_number().over(spell_window).alias("spell_no"),
            "first_date",
            "last_date",
            "snapshots",
            "vanished_on",
            F.lead("first_date").over(spell_window).alias("returned_on"),
        )
    )


def fill_gaps(facts: DataFrame) -> DataFrame:
    """Return one row per video and calendar day from its first to its last snapshot, forward-filling the counters."""
    counter_cols = [f"video_{name}" for name in COUNTERS]
    fill_exprs = {
        name: F.last(name, ignorenulls=True).over(
            _history_window().rowsBetween(*CUMULATIVE_FRAME)
        )
        for name in counter_cols
    }
    days_missing = F.coalesce(
        F.datediff(F.lead("snapshot_date").over(_history_window()), "snapshot_date")
        - 1,
        F.lit(0),
    )
    return (
        repartition_by_key(facts, "video_key")
        .withColumns({**fill_exprs, "days_missing": days_missing})
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "days_missing")))
        .select(
            "video_key",
            F.date_add("snapshot_date", "days_on").alias("snapshot_date"),
            "channel_key",
            *counter_cols,
            (F.col("days_on") > 0).alias("is_filled"),
        )
    )


def launch_curves(
    facts: DataFrame, dim_video: DataFrame, max_age_days: int = 30
) -> DataFrame:
    """Compute mean, exact median and maximum views by duration bucket and video age, from 0 to `max_age_days`."""
    group_cols = ["duration_bucket", "age_days"]
    videos = dim_video.select(
        "video_key", "published_at", DURATION_BUCKETS.of("duration_seconds")
    )
    histogram = (
        facts.filter("video_views IS NOT NULL")
        .join(videos, "video_key")
        .withColumn("age_days", F.datediff("snapshot_date", utc_date("published_at")))
        .filter(F.col("age_days").between(0, max_age_days))
        .groupBy(*group_cols, "video_views")
        .agg(F.count("*").alias("ties"))
    )
    total_views = F.sum(F.col("video_views").cast("decimal(19, 0)") * F.col("ties"))
    return (
        with_running_totals(histogram, group_cols, "video_views", ["ties"])
        .groupBy(*group_cols)
        .agg(
            F.sum("ties").alias("videos"),
            (total_views.cast("double") / F.sum("ties")).alias("avg_views"),
            weighted_median("video_views", "ties").alias("median_views"),
            F.max("video_views").alias("max_views"),
        )
    )


def _history_window() -> WindowSpec:
    return Window.partitionBy("video_key").orderBy("snapshot_date")


def _previous_value(column: str) -> Column:
    return F.lag(column).over(_history_window())


def _gained(counter: str) -> Column:
    return (F.col(f"video_{counter}") - _previous_value(f"video_{counter}")).alias(
        f"{counter}_gained"
    )


def _days_since_previous() -> Column:
    return F.datediff("snapshot_date", _previous_value("snapshot_date")).alias(
        "days_between"
    )
