"""Streaming jobs that maintain channel attributes and totals from the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.scores import COUNTERS, engagement_score
from viewledger.schemas import (
    CHANNEL_COLUMNS,
    EXTRACTS,
    FILE_COLUMNS,
    RECORD_COLUMNS,
    Table,
)
from viewledger.session import run_concurrently
from viewledger.sources.raw_archive import filter_latest_extractions
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Draft, Store
from viewledger.staging.values import COUNTER_COLUMNS, with_parsed_values
from viewledger.streaming.ledger import ChangeLog
from viewledger.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    materialize_with_dates,
    merge_batches,
    read_landing,
)

_FILE_KEY_SCHEMA = {"snapshot_date": "date", "extracted_at": "timestamp"}
_TOTAL_COLUMNS = ("records", *(f"total_{counter}" for counter in COUNTERS))


def _aggregate_channel_attributes(channels: DataFrame) -> DataFrame:
    return (
        channels.groupBy("channel_id")
        .agg(
            F.min(
                F.struct(
                    "first_seen", F.isnull("channel_start_date"), "channel_start_date"
                )
            ).alias("first"),
            F.max(
                F.struct(
                    "last_seen", "extracted_at", "subscribers_count", "channel_name"
                )
            ).alias("last"),
        )
        .select("channel_id", "first.*", "last.*")
        .select(channels.columns)
    )


def _sum_channel_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    return (
        filter_latest_extractions(totals)
        .groupBy(*FILE_COLUMNS, "channel_id")
        .agg(*sum_exprs)
    )


LIVE_CHANNELS = ChangeLog(
    Table(
        "live_channels",
        {
            "channel_id": "string",
            "channel_name": "string",
            "subscribers_count": "bigint",
            "channel_start_date": "date",
            "first_seen": "date",
            "last_seen": "date",
            "extracted_at": "timestamp",
        },
    ),
    _aggregate_channel_attributes,
    lambda channels, store: channels.drop("extracted_at"),
)
# Records that have already been counted. A SHA-256 digest detects duplicates without storing the full record.
COUNTED_RECORDS = ChangeLog(
    Table("counted_records", {**_FILE_KEY_SCHEMA, "digest": "binary"}, dated=True)
)
CHANNEL_TOTALS = ChangeLog(
    Table(
        "channel_totals",
        {
            **_FILE_KEY_SCHEMA,
            "channel_id": "string",
            **dict.fromkeys(_TOTAL_COLUMNS, "bigint"),
        },
        dated=True,
    ),
    _sum_channel_totals,
    lambda totals, store: totals.filter("records > 0")
    .drop("extracted_at")
    .select("*", engagement_score()),
)


def track_channels(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `live_channels`: each channel's latest name and subscriber count.

    Late-arriving files never overwrite newer values.
    """
    stream = read_landing(spark, landing, EXTRACTS, pace).select(
        *CHANNEL_COLUMNS, *FILE_COLUMNS
    )
    return merge_batches(stream, root, pace, _merge_attributes, LIVE_CHANNELS)


def _merge_attributes(
    store: Store, batch: DataFrame, scratch: ScratchSpace
) -> list[Draft]:
    incoming_df = (
        with_parsed_values(batch.distinct(), "subscribers_count", "channel_start_date")
        .filter("malformed_columns IS NULL")
        .selectExpr(
            "channel_id",
            "channel_name",
            "subscribers AS subscribers_count",
            "start_date AS channel_start_date",
            "snapshot_date AS first_seen",
            "snapshot_date AS last_seen",
            "extracted_at",
        )
    )
    return [LIVE_CHANNELS.add(store, incoming_df)]


def total_channels(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `channel_totals` per date. Re-extracting a date replaces the totals from its previous file."""
    stream = read_landing(spark, landing, EXTRACTS, pace)
    return merge_batches(
        stream, root, pace, _merge_totals, COUNTED_RECORDS, CHANNEL_TOTALS
    )


def _merge_totals(store: Store, batch: DataFrame, scratch: ScratchSpace) -> list[Draft]:
    # A record without a duration adds nothing to the totals, but still shows that its file supersedes the previous one.
    has_duration = F.col("duration_seconds") > 0
    join_keys = list(COUNTED_RECORDS.table.columns)
    records_df = with_parsed_values(batch, "duration_iso", *COUNTER_COLUMNS).select(
        *FILE_COLUMNS,
        F.unhex(F.sha2(F.to_json(F.array(*RECORD_COLUMNS)), 256)).alias("digest"),
        "channel_id",
        F.when(has_duration, 1).otherwise(0).alias("records"),
        *(
            F.when(has_duration, F.col(counter)).alias(f"total_{counter}")
            for counter in COUNTERS
        ),
    )
    incoming_df, batch_dates = materialize_with_dates(scratch, records_df.distinct())
    new_df = scratch.keep(
        incoming_df.join(
            COUNTED_RECORDS.about(store, incoming_df, join_keys, batch_dates),
            join_keys,
            "left_anti",
        )
    )
    return run_concurrently(
        store.spark,
        [
            lambda: COUNTED_RECORDS.add(store, new_df),
            lambda: CHANNEL_TOTALS.add(store, new_df),
        ],
    )
