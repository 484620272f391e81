"""Streaming completeness and duplicate checks, applied to each raw file as its records arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.quality.gates import REQUIRED_COLUMNS
from viewledger.schemas import EXTRACTS, FILE_COLUMNS, Table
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

_FILE_KEY_SCHEMA = {"snapshot_date": "date", "extracted_at": "timestamp"}
_VIDEO_KEY_COLUMNS = [*FILE_COLUMNS, "video_id"]
_ERROR_COUNT_COLUMNS = ("incomplete_records", "malformed_records", "duplicate_videos")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


# Record counts per file and video, used to detect duplicates no matter how far apart they arrive.
FILE_VIDEOS = ChangeLog(
    Table(
        "file_videos",
        {**_FILE_KEY_SCHEMA, "video_id": "string", "records": "bigint"},
        dated=True,
    ),
    lambda df: df.groupBy(_VIDEO_KEY_COLUMNS).agg(*_sum_columns("records")),
)
FILE_VERDICTS = ChangeLog(
    Table(
        "file_verdicts",
        _FILE_KEY_SCHEMA | dict.fromkeys(("records", *_ERROR_COUNT_COLUMNS), "bigint"),
        dated=True,
    ),
    lambda df: df.groupBy(*FILE_COLUMNS).agg(
        *_sum_columns("records", *_ERROR_COUNT_COLUMNS)
    ),
    lambda df, store: df.withColumn("passed", F.greatest(*_ERROR_COUNT_COLUMNS) == 0),
)


def check_files(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `file_verdicts`: whether each raw file is complete, well formed and free of duplicate videos so far."""
    stream = read_landing(spark, landing, EXTRACTS, pace)
    return merge_batches(stream, root, pace, _merge, FILE_VIDEOS, FILE_VERDICTS)


def _merge(store: Store, batch: DataFrame, scratch: ScratchSpace) -> list[Draft]:
    video_counts_df = (
        with_parsed_values(batch)
        .groupBy(_VIDEO_KEY_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.greatest(*map(F.isnull, REQUIRED_COLUMNS))).alias(
                "incomplete_records"
            ),
            F.count("malformed_columns").alias("malformed_records"),
        )
    )
    incoming_df, batch_dates = materialize_with_dates(scratch, video_counts_df)
    stored_counts_df = (
        FILE_VIDEOS.about(store, incoming_df, _VIDEO_KEY_COLUMNS, batch_dates)
        .groupBy(_VIDEO_KEY_COLUMNS)
        .agg(F.sum("records").alias("earlier"))
    )
    # Count a video as a duplicate only in the batch that contains its second record.
    changes_df = incoming_df.join(
        stored_counts_df, _VIDEO_KEY_COLUMNS, "left"
    ).selectExpr("*", "int(coalesce(earlier = 1, records > 1)) AS duplicate_videos")
    return run_concurrently(
        store.spark,
        [
            lambda: FILE_VIDEOS.add(store, incoming_df),
            lambda: FILE_VERDICTS.add(store, changes_df),
        ],
    )
