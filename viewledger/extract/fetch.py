"""Call the API from the executors and log every response.

Each of the three endpoints runs as a separate Spark job whose output is committed before the next reads it, so a
completed stage never consumes API quota again after an executor loss or a job restart. Only playlist pagination is
sequential; video detail requests are distributed across all tasks in batches of 50 ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from viewledger.extract.api import ApiClient
from viewledger.extract.listings import PAGE_SIZE, video_batches
from viewledger.extract.pages import parse_channel_pages, parse_playlist_pages
from viewledger.operators.keys import assign_keys
from viewledger.schemas import (
    CHANNEL_PAGES,
    CHANNEL_SCOPE,
    PLAYLIST_PAGES,
    VIDEO_PAGES,
    Table,
)
from viewledger.session import register_pickle_by_value
from viewledger.sources.store import Store

# A request id packs the fetch id into the high bits and a per-fetch, per-endpoint sequence number into these low bits.
REQUEST_BITS = 28
RESPONSES_PER_BATCH = 256


def fetch_pages(
    scope: DataFrame, api: ApiClient, store: Store, max_connections: int | None = None
) -> None:
    """Fetch every channel in `scope` into `store`, which holds one extraction and can be a daily run's page source.

    Tables that already exist in `store` are skipped. `max_connections` limits concurrent requests and defaults to one
    per core.
    """
    register_pickle_by_value(__name__, ApiClient.__module__)
    num_partitions = max_connections or store.spark.sparkContext.defaultParallelism

    def fetch_endpoint(
        table: Table,
        requests: DataFrame,
        request_fn: Callable[[ApiClient, Any], Iterator[dict]],
    ) -> None:
        columns = list(table.columns)

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            responses = (
                page
                for batch in batches
                for request in batch.itertuples()
                for page in request_fn(api, request)
            )
            while response_batch := list(islice(responses, RESPONSES_PER_BATCH)):
                yield pd.DataFrame(response_batch, columns=columns).astype(
                    {"http_status": "Int32"}
                )

        if not store.has(table):
            store.write(
                table,
                requests.repartition(num_partitions, *requests.columns).mapInPandas(
                    fetch_partition, table.ddl
                ),
            )

    if not store.has(CHANNEL_SCOPE):
        store.write(CHANNEL_SCOPE, scope)
    tracked_channels = store.read(CHANNEL_SCOPE).select("channel_id").distinct()
    fetch_endpoint(
        CHANNEL_PAGES,
        assign_keys(tracked_channels, "channel_id", "fetch_id", above=0),
        _request_channel,
    )
    valid_channels = parse_channel_pages(store.read(CHANNEL_PAGES)).where(
        "problem IS NULL"
    )
    fetch_endpoint(
        PLAYLIST_PAGES,
        valid_channels.select("fetch_id", "uploads_playlist_id"),
        _request_playlist_pages,
    )
    fetch_endpoint(
        VIDEO_PAGES,
        video_batches(parse_playlist_pages(store.read(PLAYLIST_PAGES))),
        _request_video_details,
    )


def _request_channel(api: ApiClient, request: Any) -> Iterator[dict]:
    response = api.get(
        "channels", part="snippet,contentDetails,statistics", id=request.channel_id
    )
    yield {"fetch_id": request.fetch_id, "channel_id": request.channel_id, **response}


def _request_playlist_pages(api: ApiClient, request: Any) -> Iterator[dict]:
    """Paginate through a playlist, stopping at the last page, a failed request or a repeated page token."""
    params = {
        "part": "contentDetails",
        "playlistId": request.uploads_playlist_id,
        "maxResults": str(PAGE_SIZE),
    }
    token, seen_tokens = None, set()
    while token not in seen_tokens:
        seen_tokens.add(token)
        response = api.get(
            "playlistItems", **params, **({"pageToken": token} if token else {})
        )
        yield {
            **_build_request_ids(request.fetch_id, len(seen_tokens)),
            "playlist_id": request.uploads_playlist_id,
            "page_token": token,
            **response,
        }
        token = _next_token(response)


def _next_token(response: dict) -> str | None:
    try:
        token = (
            json.loads(response["body"])["nextPageToken"]
            if response["http_status"] == 200
            else None
        )
    except (ValueError, TypeError, KeyError):
        return None
    return token if token and isinstance(token, str) else None


def _request_video_details(api: ApiClient, request: Any) -> Iterator[dict]:
    response = api.get(
        "videos", part="snippet,contentDetails,statistics", id=request.video_ids
    )
    yield {**_build_request_ids(request.fetch_id, request.batch_no), **response}


def _build_request_ids(fetch_id: int, request_no: int) -> dict:
    return {"request_id": (fetch_id << REQUEST_BITS) + request_no, "fetch_id": fetch_id}
