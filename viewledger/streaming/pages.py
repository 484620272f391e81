"""Streaming jobs over logged API pages.

There is no watermark, so every request stays in state. These jobs are meant to process a single
day's extraction: give each day its own landing folder and root to keep the state bounded.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.extract.api import TRANSIENT_STATUSES
from viewledger.extract.pages import (
    parse_channel_pages,
    parse_video_pages,
    explode_video_items,
)
from viewledger.operators.lookup import lookup_join
from viewledger.schemas import CHANNEL_PAGES, ENDPOINTS, VIDEO_PAGES, Table
from viewledger.session import run_concurrently
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Draft, Store
from viewledger.streaming.ledger import ChangeLog
from viewledger.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    merge_batches,
    read_landing,
    state_on_disk,
)

# Maximum delay between a fetch's channel page and its video pages.
FETCH_MINUTES = 20

_ITEM_KEY_SCHEMA = {"request_id": "bigint", "item_no": "int"}
_VIDEO_SCHEMA = _ITEM_KEY_SCHEMA | dict.fromkeys(
    ("video_id", "title", "duration_iso", "view_count"), "string"
)
_CHANNEL_SCHEMA = dict.fromkeys(
    ("channel_id", "channel_name", "subscribers_count"), "string"
)

ENRICHED_VIDEOS = ChangeLog(Table("enriched_videos", _VIDEO_SCHEMA | _CHANNEL_SCHEMA))
# Join and deduplication state: each fetch's channel page, each video page's request ID, and the videos buffered until
# their channel page arrives.
FETCHES = ChangeLog(
    Table(
        "fetches",
        {
            "fetch_id": "bigint",
            "started_at": "timestamp",
            "problem": "string",
            **_CHANNEL_SCHEMA,
        },
    )
)
SEEN_REQUESTS = ChangeLog(
    Table("seen_requests", {"request_id": "bigint"}), lambda df: df.distinct()
)
WAITING_VIDEOS = ChangeLog(
    Table(
        "waiting_videos",
        {"fetch_id": "bigint", "fetched_at": "timestamp", **_VIDEO_SCHEMA},
    )
)

_MINUTE_COUNTS = {
    "requests": "count(*)",
    "timeouts": "count_if(http_status IS NULL)",
    "transient_errors": f"count_if(http_status IN {TRANSIENT_STATUSES})",
    "other_errors": f"count_if(http_status NOT IN {(200, *TRANSIENT_STATUSES)})",
}
# Each batch holds the running totals of the updated windows. Totals only increase, so the maximum is the latest value.
ERROR_RATES = ChangeLog(
    Table(
        "api_error_rates",
        {
            "endpoint": "string",
            "window_start": "timestamp",
            **dict.fromkeys(_MINUTE_COUNTS, "bigint"),
        },
    ),
    lambda df: df.groupBy("endpoint", "window_start").agg(
        *(F.max(name).alias(name) for name in _MINUTE_COUNTS)
    ),
    lambda df, store: df.selectExpr(
        "*", "(timeouts + transient_errors + other_errors) / requests AS error_rate"
    ),
)


def enrich_videos(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Join video pages to their channel page, in any arrival order, and append each enriched video exactly once."""
    channel_stream, video_stream = (
        read_landing(spark, landing, table, pace)
        for table in (CHANNEL_PAGES, VIDEO_PAGES)
    )
    stream = channel_stream.unionByName(video_stream, allowMissingColumns=True)
    return merge_batches(
        stream,
        root,
        pace,
        _merge_pages,
        ENRICHED_VIDEOS,
        FETCHES,
        SEEN_REQUESTS,
        WAITING_VIDEOS,
    )


def _merge_pages(store: Store, batch: DataFrame, scratch: ScratchSpace) -> list[Draft]:
    def filter_new_rows(
        df: DataFrame, change_log: ChangeLog, join_key: str
    ) -> DataFrame:
        df = scratch.keep(df)
        return df.join(change_log.about(store, df, [join_key]), join_key, "left_anti")

    channels_df = parse_channel_pages(
        batch.filter("request_id IS NULL")
    ).withColumnRenamed("fetched_at", "started_at")
    video_items_df = explode_video_items(
        parse_video_pages(batch.filter("request_id IS NOT NULL"))
    )
    new_fetches_df, new_videos_df = run_concurrently(
        store.spark,
        [
            lambda: filter_new_rows(
                FETCHES.table.conform(channels_df).dropDuplicates(["fetch_id"]),
                FETCHES,
                "fetch_id",
            ),
            lambda: filter_new_rows(
                WAITING_VIDEOS.table.conform(video_items_df),
                SEEN_REQUESTS,
                "request_id",
            ),
        ],
    )
    released_df = WAITING_VIDEOS.about(store, new_fetches_df, ["fetch_id"]).withColumn(
        "waited", F.lit(True)
    )
    candidates_df = new_videos_df.unionByName(released_df, allowMissingColumns=True)
    joined_df = lookup_join(
        candidates_df,
        FETCHES.read(store).unionByName(new_fetches_df),
        "fetch_id",
        "left",
        spread_by=["request_id"],
    )
    joined_df, metrics = scratch.keep_measured(joined_df, {"released": "count(waited)"})
    valid_condition = f"problem IS NULL AND fetched_at BETWEEN started_at AND started_at + INTERVAL {FETCH_MINUTES} MINUTES"

    def stage_waiting_videos() -> Draft:
        unmatched_df = WAITING_VIDEOS.table.conform(
            joined_df.filter("started_at IS NULL")
        )
        if not metrics["released"]:
            return WAITING_VIDEOS.add(store, unmatched_df)
        still_waiting_df = WAITING_VIDEOS.read(store).join(
            new_fetches_df, "fetch_id", "left_anti"
        )
        return store.draft(
            WAITING_VIDEOS.table, still_waiting_df.unionByName(unmatched_df)
        )

    appends = (
        (ENRICHED_VIDEOS, joined_df.filter(valid_condition)),
        (FETCHES, new_fetches_df),
        (SEEN_REQUESTS, joined_df.filter("waited IS NULL")),
    )
    return run_concurrently(
        store.spark,
        [
            stage_waiting_videos,
            *(partial(change_log.add, store, df) for change_log, df in appends),
        ],
    )


def watch_error_rates(
    spark: SparkSession, landing: str, root: str, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `api_error_rates`: request, timeout and error counts per endpoint in one-minute windows.

    Retried attempts are also counted, in the window of the request's final attempt.
    """
    statuses_sql = "array_append(coalesce(retried_statuses, array()), http_status)"
    response_streams = (
        read_landing(spark, landing, table, pace).selectExpr(
            f"'{endpoint}' AS endpoint",
            f"{request_key} AS request",
            "fetched_at",
            f"{statuses_sql} AS statuses",
        )
        for endpoint, (table, request_key) in ENDPOINTS.items()
    )
    windowed_counts_df = (
        reduce(DataFrame.union, response_streams)
        .dropDuplicates(["endpoint", "request"])
        .withColumn("http_status", F.explode("statuses"))
        .groupBy("endpoint", F.window("fetched_at", "1 minute"))
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in _MINUTE_COUNTS.items()))
        .selectExpr("endpoint", "window.start AS window_start", *_MINUTE_COUNTS)
    )
    with state_on_disk(spark, pace):
        return merge_batches(
            windowed_counts_df,
            root,
            pace,
            lambda store, batch, _: [ERROR_RATES.add(store, batch)],
            ERROR_RATES,
        )
