"""Reconstruct overwritten dimension history from raw records. All functions expect one extract per date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.scores import growth
from viewledger.operators.run_dates import build_run_calendar
from viewledger.staging.values import with_parsed_values

# Maps each tracked column to its `change_kind` label.
TRACKED_COLUMNS = {
    "title": "title",
    "duration_iso": "duration",
    "channel_id": "channel",
}

# Sets of archived dates are encoded as bitmaps. Each covers this many dates, plus bit 0 for the preceding date.
_DATES_PER_BITMAP = 62


def detect_daily_changes(records: DataFrame) -> DataFrame:
    """Detect added and removed videos, and title, duration or channel changes, between consecutive archived dates.

    A video can have several rows per date, so its sets of values are compared. Two sets differ if and only if some
    value appears on just one of the two dates, so tracking each value's dates avoids materializing the sets.
    """
    date_bits = F.broadcast(_assign_date_bits(records))
    value_bitmaps = (
        records.join(date_bits, "snapshot_date")
        # Aggregate before unpivoting: most videos never change, so their history reduces to one row per span.
        .groupBy("video_id", "span", *TRACKED_COLUMNS)
        .agg(F.bit_or("bit").alias("dates"))
        .unpivot(
            ["video_id", "span", "dates"], list(TRACKED_COLUMNS), "watched", "value"
        )
        .groupBy("video_id", "span", "watched", "value")
        .agg(F.bit_or("dates").alias("dates"))
    )
    # Shifting a bitmap by one bit aligns each date with the previous date.
    changed_bits = F.col("dates").bitwiseXOR(F.shiftleft("dates", 1))
    present = F.bit_or("dates")
    was_present = F.shiftleft(F.bit_or("dates"), 1)
    changes = value_bitmaps.groupBy("video_id", "span").agg(
        present.bitwiseAND(F.bitwise_not(was_present)).alias("added"),
        was_present.bitwiseAND(F.bitwise_not(present)).alias("removed"),
        *(
            F.bit_or(F.when(F.col("watched") == column, changed_bits))
            .bitwiseAND(present)
            .bitwiseAND(was_present)
            .alias(kind)
            for column, kind in TRACKED_COLUMNS.items()
        ),
    )
    return (
        changes.unpivot(["video_id", "span"], None, "change_kind", "dates")
        .join(date_bits, "span")
        .filter("bit > 1 AND dates & bit <> 0")
        .select("snapshot_date", "video_id", "change_kind", "previous_date")
    )


def _assign_date_bits(records: DataFrame) -> DataFrame:
    """Assign each date a `span` and `bit`. A span's last date is also bit 0 of the next span, so it has two rows."""
    spans = F.expr(
        f"array_distinct(array(run_no div {_DATES_PER_BITMAP}, (run_no - 1) div {_DATES_PER_BITMAP}))"
    )
    bit = F.expr(f"shiftleft(1L, int(run_no - span * {_DATES_PER_BITMAP}))")
    return (
        build_run_calendar(records)
        .withColumn("span", F.explode(spans))
        .withColumn("bit", bit)
    )


def title_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title. Reverting to an earlier title creates a new version."""
    date_window = Window.partitionBy("video_id").orderBy("snapshot_date")
    version_window = Window.partitionBy("video_id").orderBy("version_no")
    return (
        records.filter("title IS NOT NULL")
        .groupBy("video_id", "snapshot_date")
        .agg(F.max("title").alias("title"))
        .withColumn(
            "changed", ~F.col("title").eqNullSafe(F.lag("title").over(date_window))
        )
        .withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("video_id", "version_no", "title")
        .agg(
            F.min("snapshot_date").alias("valid_from"), F.count("*").alias("snapshots")
        )
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "video_id", "version_no", "title", "valid_from", "valid_to", "snapshots"
        )
    )


def subscriber_growth(records: DataFrame) -> DataFrame:
    """Compute subscriber count and growth per channel and date, using the maximum when records conflict."""
    date_window = Window.partitionBy("channel_id").orderBy("snapshot_date")
    min_subscribers = F.min("subscribers")
    max_subscribers = F.max("subscribers")
    return (
        with_parsed_values(records, "subscribers_count")
        .filter("subscribers IS NOT NULL")
        .groupBy("channel_id", "snapshot_date")
        .agg(
            max_subscribers.alias("subscribers"),
            (min_subscribers < max_subscribers).alias("is_ambiguous"),
        )
        .withColumns(
            {
                "previous_date": F.lag("snapshot_date").over(date_window),
                "earlier": F.lag("subscribers").over(date_window),
            }
        )
        .withColumn("subscribers_gained", F.col("subscribers") - F.col("earlier"))
        .withColumn("growth", growth("earlier", "subscribers"))
        .drop("earlier")
    )
