"""Streaming job that maintains a daily snapshot fact table from the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.scores import COUNTERS
from viewledger.schemas import EXTRACTS, Table
from viewledger.session import run_concurrently
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Draft, Store
from viewledger.staging.values import with_parsed_values
from viewledger.streaming.ledger import ChangeLog
from viewledger.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    merge_batches,
    read_landing,
)


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    # Break ties within an extraction by the highest counters, so the result does not depend on row order.
    precedence = F.struct(
        "extracted_at", "video_views", "video_likes", "video_comments", "channel_id"
    )
    latest_df = facts.groupBy("video_id", "snapshot_date").agg(
        F.max(precedence).alias("winner")
    )
    return latest_df.select("video_id", "snapshot_date", "winner.*").select(
        facts.columns
    )


LIVE_FACTS = ChangeLog(
    Table(
        "live_facts",
        {
            "video_id": "string",
            "snapshot_date": "date",
            "channel_id": "string",
            "video_views": "bigint",
            "video_likes": "bigint",
            "video_comments": "bigint",
            "extracted_at": "timestamp",
        },
        dated=True,
    ),
    _deduplicate_facts,
)
MALFORMED_RECORDS = ChangeLog(
    Table(
        "malformed_records",
        {**EXTRACTS.columns, "malformed_columns": "string"},
        dated=True,
    )
)


def upsert_facts(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest extraction per video and date into `live_facts`. Malformed rows go to `malformed_records`."""
    stream = read_landing(spark, landing, EXTRACTS, pace)
    return merge_batches(stream, root, pace, _merge, LIVE_FACTS, MALFORMED_RECORDS)


def _merge(store: Store, batch: DataFrame, scratch: ScratchSpace) -> list[Draft]:
    parsed_df = scratch.keep(with_parsed_values(batch)).withColumnsRenamed(
        {name: f"video_{name}" for name in COUNTERS}
    )
    valid_df = parsed_df.filter("malformed_columns IS NULL AND duration_seconds > 0")
    malformed_df = parsed_df.filter("malformed_columns IS NOT NULL")
    return run_concurrently(
        store.spark,
        [
            lambda: LIVE_FACTS.add(store, valid_df),
            lambda: MALFORMED_RECORDS.add(store, malformed_df),
        ],
    )
