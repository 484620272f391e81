"""Build each fetch's list of video ids from its playlist pages. All functions take parsed playlist pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.graphs import shortest_path_lengths
from viewledger.operators.lookup import lookup_join
from viewledger.operators.ordered import with_running_totals
from viewledger.sources.scratch import keep

# The API's limit on both ids per request and items per page.
PAGE_SIZE = 50


def listed_videos(pages: DataFrame) -> DataFrame:
    """Return the ids on valid pages, numbered from 1 per fetch by request and position. Duplicates are preserved."""
    return (
        _with_offsets(
            pages.filter("problem IS NULL").select(
                "fetch_id", "request_id", "playlist_id", "video_ids"
            )
        )
        .selectExpr("*", "posexplode(video_ids) AS (place, video_id)")
        .selectExpr(
            "fetch_id",
            "ids_before + place + 1 AS list_no",
            "playlist_id",
            "request_id",
            "video_id",
        )
    )


def video_batches(pages: DataFrame, batch_size: int = PAGE_SIZE) -> DataFrame:
    """Split each fetch's ids into comma-separated batches for detail requests, skipping fetches with a broken page."""
    flagged_pages = pages.selectExpr(
        "fetch_id", "request_id", "video_ids", "int(problem IS NOT NULL) AS broken"
    )
    # A page spans only a few batches, so shuffle one array slice per batch instead of one row per id.
    slice_start = f"greatest(batch * {batch_size} - ids_before, 0)"
    page_slices = (
        _with_offsets(flagged_pages, "broken")
        .filter("broken_total = 0 AND ids > 0")
        .selectExpr(
            "*",
            f"explode(sequence(ids_before div {batch_size}, (ids_before + ids - 1) div {batch_size})) AS batch",
        )
        .selectExpr(
            "fetch_id",
            "int(batch + 1) AS batch_no",
            "request_id",
            f"slice(video_ids, int({slice_start} + 1), int((batch + 1) * {batch_size} - ids_before - {slice_start})) AS piece",
        )
    )
    return (
        page_slices.groupBy("fetch_id", "batch_no")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(request_id, piece))).piece) AS ids"
            )
        )
        .selectExpr(
            "fetch_id",
            "batch_no",
            "array_size(ids) AS id_count",
            "array_join(ids, ',') AS video_ids",
        )
    )


def token_chain(pages: DataFrame) -> DataFrame:
    """Return each valid page's position in its fetch's pagination chain, and whether the chain reaches a last page.

    `page_no` is null if the page is unreachable from a first page, which indicates that an earlier page is missing.
    """
    edges = keep(
        pages.filter("problem IS NULL").selectExpr(
            "request_id",
            "fetch_id",
            "coalesce(concat('token ', page_token), 'start') AS source",
            "coalesce(concat('token ', next_token), 'end') AS target",
        )
    )
    path_lengths = shortest_path_lengths(edges, "fetch_id", start="start")
    complete_fetches = path_lengths.filter("node = 'end'").selectExpr(
        "fetch_id", "true AS finished"
    )
    return (
        lookup_join(
            edges, complete_fetches, "fetch_id", "left", spread_by=["request_id"]
        )
        .join(
            path_lengths.withColumnRenamed("node", "source"),
            ["fetch_id", "source"],
            "left",
        )
        .selectExpr(
            "request_id",
            "fetch_id",
            "hops + 1 AS page_no",
            "finished IS NOT NULL AS chain_complete",
        )
    )


def _with_offsets(pages: DataFrame, *extra_sum_columns: str) -> DataFrame:
    with_id_counts = pages.selectExpr("*", "coalesce(array_size(video_ids), 0) AS ids")
    return with_running_totals(
        with_id_counts,
        ["fetch_id"],
        "request_id",
        ["ids", *extra_sum_columns],
        block_bits=12,
    )
