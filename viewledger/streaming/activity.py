"""Streaming job that tracks active, inactive and reactivated videos from the raw records.

Daily observations are partitioned by date, and each video has a fixed-size summary. Whether an observation starts an
activity streak depends only on the previous run date, so even a late batch only needs history from adjacent run dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.schemas import EXTRACTS, Table
from viewledger.session import run_concurrently
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Draft, Store
from viewledger.staging.values import with_parsed_values
from viewledger.streaming.ledger import ChangeLog
from viewledger.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    materialize_with_dates,
    merge_batches,
    read_landing,
)


def _get_max_daily_views(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("video_id", "snapshot_date").agg(
        F.max("views").alias("views")
    )


def _merge_activity_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries per video. `latest` holds the two most recent dates, each with its maximum view count."""
    return (
        summaries.groupBy("video_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("spells").alias("spells"),
            F.sort_array(F.flatten(F.collect_list("latest")), asc=False).alias(
                "latest"
            ),
        )
        .withColumn(
            "latest",
            F.expr(
                "slice(filter(latest, (one, i) -> NOT one.day <=> get(latest, i - 1).day), 1, 2)"
            ),
        )
    )


def _build_activity_report(summaries: DataFrame, store: Store) -> DataFrame:
    return summaries.selectExpr(
        "video_id",
        "first_seen",
        "latest[0].day AS last_seen",
        f"latest[0].day = DATE '{max(_get_run_dates(store), default=date.min)}' AS is_active",
        "int(spells - 1) AS reactivations",
        "latest[0].views AS last_views",
        "latest[0].views - get(latest, 1).views AS last_gain",
    )


SIGHTINGS = ChangeLog(
    Table(
        "sightings",
        {"video_id": "string", "views": "bigint", "snapshot_date": "date"},
        dated=True,
    ),
    _get_max_daily_views,
)
VIDEO_ACTIVITY = ChangeLog(
    Table(
        "video_activity",
        {
            "video_id": "string",
            "first_seen": "date",
            "spells": "bigint",
            "latest": "array<struct<day: date, views: bigint>>",
        },
    ),
    _merge_activity_summaries,
    _build_activity_report,
)


def track_videos(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `video_activity`: each video's first and last seen dates, reactivation count and latest view gain."""
    columns = ("video_id", "snapshot_date", "duration_iso", "view_count")
    stream = read_landing(spark, landing, EXTRACTS, pace).select(*columns)
    return merge_batches(stream, root, pace, _merge, SIGHTINGS, VIDEO_ACTIVITY)


def _get_run_dates(store: Store) -> list[date]:
    return sorted(map(date.fromisoformat, store.versions(SIGHTINGS.table)))


def _merge(store: Store, batch: DataFrame, scratch: ScratchSpace) -> list[Draft]:
    parsed_df = with_parsed_values(batch, "duration_iso", "view_count")
    records_df, batch_dates = materialize_with_dates(
        scratch, parsed_df.select(*SIGHTINGS.table.columns, "duration_seconds")
    )
    incoming_df = records_df.filter("duration_seconds > 0").drop("duration_seconds")
    stored_dates = _get_run_dates(store)
    run_dates = sorted({*stored_dates, *batch_dates})
    nearby_dates = [
        day
        for i, day in enumerate(run_dates)
        if {*run_dates[max(i - 1, 0) : i + 2]} & {*batch_dates}
    ]
    # A new date between two stored dates breaks the streak of every video missing from it. Otherwise, only the videos
    # in the batch are affected.
    if any(
        stored_dates[0] < day < stored_dates[-1]
        for day in batch_dates
        if stored_dates and day not in stored_dates
    ):
        stored_df = store.read(SIGHTINGS.table, nearby_dates)
    else:
        stored_df = SIGHTINGS.about(store, incoming_df, ["video_id"], nearby_dates)
    date_col = F.col("snapshot_date")
    changes_df = (
        stored_df.withColumn("was_stored", F.lit(True))
        .unionByName(incoming_df.withColumn("was_stored", F.lit(False)))
        .groupBy("video_id", date_col)
        .agg(F.max("views").alias("views"), F.max("was_stored").alias("was_stored"))
        .groupBy("video_id")
        .agg(
            F.min(date_col).alias("first_seen"),
            (
                _count_streaks(date_col, run_dates, nearby_dates)
                - _count_streaks(
                    F.when(F.col("was_stored"), date_col), stored_dates, nearby_dates
                )
            ).alias("spells"),
            F.collect_list(
                F.when(
                    F.col("snapshot_date").isin(batch_dates),
                    F.struct(date_col.alias("day"), "views"),
                )
            ).alias("latest"),
        )
        .filter("spells <> 0 OR size(latest) > 0")
    )
    return run_concurrently(
        store.spark,
        [
            lambda: SIGHTINGS.add(store, incoming_df, batch_dates),
            lambda: VIDEO_ACTIVITY.add(store, changes_df),
        ],
    )


def _count_streaks(
    date_col: Column, run_dates: Sequence[date], candidate_dates: Sequence[date]
) -> Column:
    """Return an aggregate expression that counts streaks of consecutive `run_dates` in `date_col`.

    Every date in `date_col` must be in `candidate_dates`.
    """
    map_entries = [
        F.lit(value)
        for i, day in enumerate(run_dates)
        if day in candidate_dates
        for value in (day, i)
    ]
    run_indices = F.collect_set(
        F.create_map(*map_entries).cast("map<date, int>")[date_col]
    )
    return F.size(
        F.array_except(F.transform(run_indices, lambda index: index - 1), run_indices)
    )
