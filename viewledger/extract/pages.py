"""Parse logged API responses. Invalid pages are flagged in the `problem` column and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewledger.operators.strict_json import with_json_object
from viewledger.schemas import CHANNEL_PAGES, PLAYLIST_PAGES, VIDEO_PAGES
from viewledger.sources.folder import TableSource

# Schemas for the fields read from each response. Other keys are ignored.
CHANNEL_ITEM_SCHEMA = (
    "snippet struct<title string, publishedAt string>, "
    "contentDetails struct<relatedPlaylists struct<uploads string>>, statistics struct<subscriberCount string>"
)
PLAYLIST_RESPONSE_SCHEMA = (
    "nextPageToken string, items array<struct<contentDetails struct<videoId string>>>"
)
VIDEO_RESPONSE_SCHEMA = (
    "items array<struct<id string, snippet struct<title string, publishedAt string, tags array<string>>, "
    "contentDetails struct<duration string>, "
    "statistics struct<viewCount string, likeCount string, commentCount string>>>"
)

# Map output column names to field paths within a response item.
CHANNEL_FIELDS = {
    "channel_name": "snippet.title",
    "channel_start_date": "snippet.publishedAt",
    "uploads_playlist_id": "contentDetails.relatedPlaylists.uploads",
    "subscribers_count": "statistics.subscriberCount",
}
VIDEO_FIELDS = {
    "video_id": "id",
    "title": "snippet.title",
    "published_at": "snippet.publishedAt",
    "duration_iso": "contentDetails.duration",
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
}
# Counters are optional because owners can hide them, but the `statistics` object is always present.
REQUIRED_VIDEO_FIELDS = (
    "id",
    "snippet.title",
    "snippet.publishedAt",
    "contentDetails.duration",
    "statistics",
)


def parse_channel_pages(responses: DataFrame) -> DataFrame:
    """Return one row per fetch with the attributes of its first item. `channel_id` is always the requested id."""
    metadata_columns = ("fetch_id", "channel_id", "fetched_at")
    # Later items can have any structure, so extract the first item before validating it against the schema.
    first_item_json = "to_json(get(page.items, 0))"
    problem_expr = _problem_case_expr(
        bad_json=f"page IS NULL OR item IS NULL AND {first_item_json} <> 'null'",
        not_found="coalesce(array_size(page.items), 0) = 0",
        missing_field=" OR ".join(
            f"item.{path} IS NULL" for path in CHANNEL_FIELDS.values()
        ),
    )
    attribute_exprs = (
        f"IF(problem IS NULL, item.{path}, NULL) AS {name}"
        for name, path in CHANNEL_FIELDS.items()
    )
    return (
        responses.transform(with_json_object, "body", "items array<variant>", "page")
        .transform(with_json_object, first_item_json, CHANNEL_ITEM_SCHEMA, "item")
        .selectExpr(*metadata_columns, "item", problem_expr)
        .selectExpr(*metadata_columns, "problem", *attribute_exprs)
    )


def parse_playlist_pages(responses: DataFrame) -> DataFrame:
    """Return one row per request with `video_ids` (null on a broken page) and `next_token` (null on the last page)."""
    metadata_columns = (
        "request_id",
        "fetch_id",
        "playlist_id",
        "page_token",
        "fetched_at",
    )
    problem_expr = _problem_case_expr(
        missing_field="exists(page.items, item -> item.contentDetails.videoId IS NULL)"
    )
    return (
        with_json_object(responses, "body", PLAYLIST_RESPONSE_SCHEMA, "page")
        .selectExpr(*metadata_columns, "page", problem_expr)
        .selectExpr(
            *metadata_columns,
            "problem",
            "nullif(page.nextPageToken, '') AS next_token",
            "IF(problem IS NULL, page.items.contentDetails.videoId, NULL) AS video_ids",
        )
        .dropDuplicates(["request_id"])
    )


def parse_video_pages(responses: DataFrame, with_tags: bool = False) -> DataFrame:
    """Return one row per request with its `videos` as flat structs. One invalid item invalidates the whole page."""
    metadata_columns = ("request_id", "fetch_id", "fetched_at")
    has_missing_field = " OR ".join(
        f"item.{path} IS NULL" for path in REQUIRED_VIDEO_FIELDS
    )
    fields = VIDEO_FIELDS | ({"tags": "snippet.tags"} if with_tags else {})
    struct_args = ", ".join(f"'{name}', item.{path}" for name, path in fields.items())
    return (
        with_json_object(responses, "body", VIDEO_RESPONSE_SCHEMA, "page")
        .selectExpr(
            *metadata_columns,
            "page",
            _problem_case_expr(
                missing_field=f"exists(page.items, item -> {has_missing_field})"
            ),
        )
        .selectExpr(
            *metadata_columns,
            "problem",
            f"IF(problem IS NULL, transform(page.items, item -> named_struct({struct_args})), NULL) AS videos",
        )
        .dropDuplicates(["request_id"])
    )


def parse_all_pages(source: TableSource) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read and parse the channel, playlist and video pages."""
    return (
        parse_channel_pages(source.read(CHANNEL_PAGES)),
        parse_playlist_pages(source.read(PLAYLIST_PAGES)),
        parse_video_pages(source.read(VIDEO_PAGES)),
    )


def explode_video_items(video_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per video: page columns, a 1-based `item_no` and video fields as strings."""
    page_columns = [
        name for name in video_pages.columns if name not in ("videos", "problem")
    ]
    return video_pages.selectExpr(
        *page_columns, "posexplode(videos) AS (place, video)"
    ).selectExpr(*page_columns, "place + 1 AS item_no", "video.*")


def broken_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's parsed pages that have a `problem`. `request_id` is null for channel pages."""
    request_id_expr = (
        "request_id"
        if "request_id" in pages.columns
        else "CAST(NULL AS bigint) AS request_id"
    )
    return pages.filter("problem IS NOT NULL").selectExpr(
        f"'{endpoint}' AS endpoint",
        "fetch_id",
        request_id_expr,
        "fetched_at",
        "problem",
    )


def _problem_case_expr(**conditions: str) -> str:
    conditions = {
        "http_error": "http_status IS DISTINCT FROM 200",
        "bad_json": "page IS NULL",
        **conditions,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {when_clauses} END AS problem"
