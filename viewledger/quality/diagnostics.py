"""Diagnostic reports for investigating failed checks and previewing the changes a run would make."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.dates import utc_date
from viewledger.functions.parsing import parse_duration
from viewledger.functions.scores import COUNTERS
from viewledger.operators.lookup import lookup_join
from viewledger.operators.partitions import repartition_by_key
from viewledger.quality.gates import MIN_VOLUME_RATIO
from viewledger.sources.scratch import ScratchSpace
from viewledger.staging.screening import (
    validate_channels,
    validate_videos,
    get_staged_channels,
)
from viewledger.staging.values import (
    COUNTER_COLUMNS,
    TRUNCATED_CHANNEL_ID,
    TRUNCATED_VIDEO_ID,
    with_parsed_values,
)

COUNTER_RULES = {
    "negative_views": "views < 0",
    "negative_likes": "likes < 0",
    "negative_comments": "comments < 0",
    "likes_exceed_views": "views > 0 AND likes > views",
    "comments_exceed_views": "views > 0 AND comments > views",
}


def build_volume_history(facts: DataFrame) -> DataFrame:
    """Return the load volume and status ('ok', 'short' or 'missing') for every day in the facts' date range."""
    count_columns = ("fact_rows", "channels", "late_rows")
    daily_loads = (
        facts.groupBy("snapshot_date", "channel_key")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(utc_date("dwh_loaded_at") > F.col("snapshot_date")).alias(
                "late_rows"
            ),
        )
        .groupBy("snapshot_date")
        .agg(
            F.expr(
                "struct(sum(fact_rows) AS fact_rows, count(*) AS channels, sum(late_rows) AS late_rows) AS load"
            )
        )
    )
    # A map with one entry per day always fits in a single row, and avoids two more scans of the facts.
    return (
        daily_loads.selectExpr(
            "map_from_entries(collect_list(struct(snapshot_date, load))) AS loads",
            "sequence(min(snapshot_date), max(snapshot_date)) AS calendar",
        )
        .selectExpr("loads", "explode(calendar) AS snapshot_date")
        .selectExpr(
            "snapshot_date",
            *(
                f"coalesce(loads[snapshot_date].{name}, 0) AS {name}"
                for name in count_columns
            ),
            "loads[date_sub(snapshot_date, 1)].fact_rows AS rows_before",
        )
        .selectExpr(
            "snapshot_date",
            *count_columns,
            "coalesce(fact_rows / rows_before, 1) AS volume_ratio",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN fact_rows = 0 THEN 'missing'
                     WHEN volume_ratio <= {MIN_VOLUME_RATIO} THEN 'short'
                     ELSE 'ok' END AS status""",
        )
    )


def find_rule_violations(extracts: DataFrame) -> DataFrame:
    """Return one row per archived record and violated counter rule."""
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in COUNTER_RULES.items()
    )
    return (
        with_parsed_values(extracts, *COUNTER_COLUMNS)
        .filter(" OR ".join(COUNTER_RULES.values()))
        .selectExpr(
            "snapshot_date",
            "extracted_at",
            "video_id",
            "channel_id",
            f"explode(array_compact(array({violations_sql}))) AS rule",
            "views",
            "likes",
            "comments",
        )
    )


def find_counter_regressions(facts: DataFrame) -> DataFrame:
    """Return one row each time a video's cumulative counter drops below its previous non-null value."""
    preceding_window = (
        Window.partitionBy("video_key")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_counter_struct(counter: str) -> Column:
        value = F.col(f"video_{counter}")
        return F.struct(
            F.lit(counter).alias("counter"),
            "channel_key",
            F.max(F.when(value.isNotNull(), F.col("snapshot_date")))
            .over(preceding_window)
            .alias("previous_date"),
            F.last(value, ignorenulls=True)
            .over(preceding_window)
            .alias("previous_value"),
            value.alias("value"),
        )

    return (
        repartition_by_key(facts, "video_key")
        .withColumn("readings", F.array(*map(build_counter_struct, COUNTERS)))
        .select("video_key", "snapshot_date", F.inline("readings"))
        .filter("value < previous_value")
        .withColumn("decrease", F.col("previous_value") - F.col("value"))
    )


def absent_videos_by_channel(
    staged: DataFrame, dim_channel: DataFrame, dim_video: DataFrame
) -> DataFrame:
    """Count the videos that would be soft-deleted per channel. `channel_missing` flags a likely extraction failure."""
    staged_video_ids = (
        staged.filter(parse_duration("duration_iso") > 0)
        .selectExpr("video_id", "true AS present")
        .distinct()
    )
    staged_channel_ids = staged.selectExpr("channel_id", "true AS extracted").distinct()
    return (
        dim_video.filter("is_active")
        .join(staged_video_ids, "video_id", "left")
        .groupBy("channel_key")
        .agg(
            F.count("*").alias("active_videos"),
            F.expr("count_if(present IS NULL) AS absent_videos"),
        )
        .filter("absent_videos > 0")
        .join(dim_channel, "channel_key", "left")
        .join(staged_channel_ids, "channel_id", "left")
        .selectExpr(
            "channel_key",
            "channel_id",
            "active_videos",
            "absent_videos",
            "absent_videos / active_videos AS absent_share",
            "extracted IS NULL AS channel_missing",
        )
    )


def detect_video_changes(
    staged: DataFrame,
    dim_channel: DataFrame,
    dim_video: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare valid staged videos with the dimension and return one row per change, with the stored and staged values.

    As in a merge, staged channels are added first and videos are matched on their truncated id. A merge applies every
    change except 'moved': the dimension keeps the original channel, and only the facts reference the new one.
    """
    validated_channels = validate_channels(get_staged_channels(staged, scratch))
    valid_channel_ids = validated_channels.filter("reason IS NULL").selectExpr(
        f"{TRUNCATED_CHANNEL_ID} AS channel_id"
    )
    # Validation only checks that a channel has a key, so a placeholder avoids assigning surrogate keys here.
    channels = scratch.keep(
        valid_channel_ids.union(dim_channel.select("channel_id"))
        .distinct()
        .selectExpr("*", "0 AS channel_key")
    )
    channel_lookup = dim_channel.select("channel_key", "channel_id")
    stored_videos = lookup_join(
        dim_video, channel_lookup, "channel_key", "left", spread_by=["video_key"]
    )

    def build_change(
        change_type: str, condition: Column, column: str = "title"
    ) -> Column:
        values = (
            F.col(f"old.{column}").cast("string").alias("stored"),
            F.col(column).cast("string").alias("staged"),
        )
        return F.when(condition, F.struct(F.lit(change_type).alias("change"), *values))

    def detect_column_change(change_type: str, column: str) -> Column:
        return build_change(
            change_type,
            F.isnotnull("old") & ~F.col(column).eqNullSafe(F.col(f"old.{column}")),
            column,
        )

    changes = F.array(
        build_change("new", F.isnull("old")),
        build_change("returning", ~F.col("old.is_active")),
        detect_column_change("retitled", "title"),
        detect_column_change("recut", "duration_seconds"),
        detect_column_change("moved", "channel_id"),
    )
    return (
        validate_videos(staged, channels, scratch)
        .filter("reason IS NULL")
        .withColumn("video_id", F.expr(TRUNCATED_VIDEO_ID))
        .join(
            stored_videos.select("video_id", F.struct("*").alias("old")),
            "video_id",
            "left",
        )
        .select("video_id", "channel_id", F.inline(F.array_compact(changes)))
    )


def find_missing_channels(
    scope: DataFrame, staged: DataFrame, dim_channel: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return tracked channels that have no staged rows, with their last known name, snapshot date and video count."""
    last_loads = (
        facts.groupBy("channel_key", "snapshot_date")
        .count()
        .groupBy("channel_key")
        .agg(
            F.max("snapshot_date").alias("last_snapshot_date"),
            F.max_by("count", "snapshot_date").alias("videos"),
        )
    )
    return (
        scope.select("channel_id")
        .distinct()
        .join(staged.select("channel_id").distinct(), "channel_id", "left_anti")
        .join(dim_channel.join(last_loads, "channel_key", "left"), "channel_id", "left")
        .selectExpr(
            "channel_id",
            "channel_key IS NOT NULL AS known",
            "channel_name",
            "last_snapshot_date",
            "coalesce(videos, 0) AS last_videos",
        )
    )


def detect_attribution_drift(dim_video: DataFrame, facts: DataFrame) -> DataFrame:
    """Find videos whose channel differs between facts and dimension, causing inconsistent attribution across marts."""
    return (
        facts.withColumnRenamed("channel_key", "fact_channel_key")
        .join(
            dim_video.selectExpr(
                "video_key", "video_id", "channel_key AS dim_channel_key"
            ),
            "video_key",
        )
        .filter("fact_channel_key <> dim_channel_key")
        .groupBy("video_key", "fact_channel_key", "video_id", "dim_channel_key")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.max_by("video_views", "snapshot_date").alias("last_views"),
        )
    )
