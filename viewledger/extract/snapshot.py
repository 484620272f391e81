"""Build the daily raw file from that day's API pages. Failed channels are reported without blocking the others."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.errors import EmptyExtract
from viewledger.extract.pages import broken_pages, parse_all_pages, explode_video_items
from viewledger.operators.lookup import lookup_join
from viewledger.schemas import (
    CHANNEL_COLUMNS,
    CHANNEL_SCOPE,
    ENDPOINTS,
    RECORD_COLUMNS,
    Table,
)
from viewledger.session import run_concurrently
from viewledger.sources.folder import TableSource
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Store

logger = logging.getLogger(__name__)

FETCH_REPORT = Table(
    "fetch_report",
    {
        "fetch_id": "bigint",
        "channel_id": "string",
        "outcome": "string",
        "listed_videos": "bigint",
        "delivered_videos": "bigint",
        "undelivered_videos": "bigint",
        "broken_pages": "bigint",
        "snapshot_date": "date",
    },
    dated=True,
)
BROKEN_PAGES = Table(
    "broken_pages",
    {
        "endpoint": "string",
        "fetch_id": "bigint",
        "request_id": "bigint",
        "fetched_at": "timestamp",
        "problem": "string",
    },
)


def classify_fetches(
    scope: DataFrame, channels: DataFrame, playlists: DataFrame, videos: DataFrame
) -> DataFrame:
    """Derive each fetch's `outcome` ('ok' or a failure reason) and listed/delivered video counts from parsed pages."""
    tracked_channels = scope.selectExpr("channel_id", "true AS tracked").distinct()
    return (
        channels.join(tracked_channels, "channel_id", "left")
        .join(_aggregate_page_counts(playlists, videos), "fetch_id", "left")
        .selectExpr(
            "fetch_id",
            "channel_id",
            """CASE WHEN tracked IS NULL THEN 'out_of_scope'
                    WHEN problem IS NOT NULL THEN 'channel_failed'
                    WHEN broken_listings > 0 THEN 'playlist_failed'
                    WHEN coalesce(listed, 0) = 0 THEN 'no_videos'
                    WHEN broken > 0 THEN 'videos_failed'
                    ELSE 'ok' END AS outcome""",
            "coalesce(listed, 0) AS listed_videos",
            "coalesce(delivered, 0) AS delivered_videos",
            "coalesce(undelivered, 0) AS undelivered_videos",
            "coalesce(broken, 0) + int(problem IS NOT NULL) AS broken_pages",
        )
    )


def _aggregate_page_counts(playlists: DataFrame, videos: DataFrame) -> DataFrame:
    # explode_outer emits at least one row per page and exactly one per broken page, so one pass counts pages and ids.
    listed_ids = playlists.selectExpr(
        "fetch_id", "true AS listing", "problem", "explode_outer(video_ids) AS video_id"
    )
    delivered_ids = videos.selectExpr(
        "fetch_id", "false AS listing", "problem", "explode_outer(videos.video_id)"
    )
    return (
        listed_ids.union(delivered_ids)
        .groupBy("fetch_id", "video_id")
        .agg(
            F.expr("count_if(listing AND video_id IS NOT NULL) AS listed"),
            F.expr("count_if(NOT listing AND video_id IS NOT NULL) AS delivered"),
            F.expr("count_if(listing AND problem IS NOT NULL) AS broken_listings"),
            F.expr("count(problem) AS broken"),
        )
        .groupBy("fetch_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("listed", "delivered", "broken_listings", "broken")
            ),
            F.expr("count_if(listed > 0 AND delivered = 0) AS undelivered"),
        )
    )


def quota_usage(outcomes: DataFrame, source: TableSource) -> DataFrame:
    """Count API requests per channel, including retries, and how many were wasted on discarded fetches."""
    attempts_expr = "1 + coalesce(array_size(retried_statuses), 0) AS attempts"
    request_logs = (
        source.read(table).selectExpr(
            f"'{endpoint}' AS endpoint",
            "fetch_id",
            f"{request_key} AS request",
            attempts_expr,
        )
        for endpoint, (table, request_key) in ENDPOINTS.items()
    )
    fetch_costs = (
        reduce(DataFrame.union, request_logs)
        .distinct()
        .groupBy("fetch_id")
        .agg(F.sum("attempts").alias("cost"))
    )
    cost = F.col("cost")
    is_successful = F.col("outcome") == "ok"
    return (
        outcomes.join(fetch_costs, "fetch_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("fetches"),
            F.sum(cost).alias("requests"),
            F.sum(F.when(is_successful, 0).otherwise(cost)).alias("wasted_requests"),
            F.sum(F.when(is_successful, F.col("delivered_videos")).otherwise(0)).alias(
                "records"
            ),
        )
    )


def enrich_videos(video_pages: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one record per delivered video for the fetches in `channels`, enriched with channel attributes."""
    channel_attributes = channels.select("fetch_id", *CHANNEL_COLUMNS)
    enriched_pages = lookup_join(
        video_pages, channel_attributes, "fetch_id", spread_by=["request_id"]
    )
    return explode_video_items(enriched_pages).selectExpr(*RECORD_COLUMNS)


def extract_snapshot(source: TableSource, archive: RawArchive, run_date: date) -> int:
    """Write the records of all successful fetches to the raw file for `run_date` and return the record count.

    Each fetch is all-or-nothing. Every fetch's outcome is written to `fetch_report`, alongside the raw file.
    """
    with ScratchSpace(source.spark) as scratch:
        # Parsing dominates the cost, so materialize the results to parse each body only once.
        channels, playlists, videos = run_concurrently(
            source.spark,
            (partial(scratch.keep, pages) for pages in parse_all_pages(source)),
        )
        report = archive.store.write(
            FETCH_REPORT,
            classify_fetches(source.read(CHANNEL_SCOPE), channels, playlists, videos),
            on=run_date,
            measures={
                "failed": "count_if(endswith(outcome, '_failed'))",
                "empty": "count_if(outcome = 'no_videos')",
                "records": "sum(IF(outcome = 'ok', delivered_videos, 0))",
            },
        )
        failed_count = report.measures["failed"]
        empty_count = report.measures["empty"]
        summary = f"of {report.row_count} fetches for {run_date}, {failed_count} failed and {empty_count} had no videos"
        if not report.measures["records"]:
            raise EmptyExtract(f"no channel gave a record: {summary}")
        logger.log(
            logging.WARNING if failed_count or empty_count else logging.INFO, summary
        )
        successful_fetches = archive.store.read_draft(report).filter("outcome = 'ok'")
        return archive.write(
            enrich_videos(
                videos, channels.join(successful_fetches, "fetch_id", "left_semi")
            ),
            run_date,
        )


def report_broken_pages(store: Store, pages: DataFrame, endpoint: str) -> int:
    """Write an endpoint's broken pages and return their count. If there are any, log a warning with the location."""
    broken_count = store.write(BROKEN_PAGES, broken_pages(pages, endpoint)).row_count
    if broken_count:
        logger.warning(
            "%d %s pages are broken; see %s in %s",
            broken_count,
            endpoint,
            BROKEN_PAGES.name,
            store.root,
        )
    return broken_count
