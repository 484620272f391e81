"""DuckDB reference queries for the extraction jobs and reports."""


def _parse_pages_sql(
    table: str,
    expected_types: dict[str, str],
    required_paths: tuple[str, ...],
    items: str = "$.items[*]",
) -> str:
    """Build a subquery that deduplicates pages and adds `doc`, `items` and the validity flag `sound`.

    `doc` is null if the body isn't a JSON object or any path in `expected_types` has the wrong JSON type.
    """
    type_checks = " AND ".join(
        f"len(list_filter({_json_types_sql(path)}, lambda kind: kind NOT IN ('{json_type}', 'NULL'))) = 0"
        for path, json_type in {
            "$.items": "ARRAY",
            items: "OBJECT",
            **expected_types,
        }.items()
    )
    has_missing_field = " OR ".join(
        f"(item ->> '{path}') IS NULL" for path in required_paths
    )
    return f"""(
        SELECT *, coalesce(http_status = 200 AND doc IS NOT NULL AND len(faulty) = 0, false) AS sound
        FROM (SELECT *, list_filter(items, lambda item: {has_missing_field}) AS faulty
        FROM (SELECT *, json_extract(doc, '$.items[*]'){"" if "*" in items else "[:1]"} AS items
        FROM (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' AND {type_checks} THEN valid END AS doc
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS valid FROM {table})))))"""


def _json_types_sql(path: str) -> str:
    return (
        f"json_type(valid, '{path}')"
        if "*" in path
        else f"[json_type(valid, '{path}')]"
    )


def _expected_json_types(
    item_path: str, object_fields: tuple[str, ...], string_fields: tuple[str, ...]
) -> dict[str, str]:
    return {f"{item_path}.{path}": "OBJECT" for path in object_fields} | {
        f"{item_path}.{path}": "VARCHAR" for path in string_fields
    }


_CHANNEL_STRING_FIELDS = (
    "snippet.title",
    "snippet.publishedAt",
    "contentDetails.relatedPlaylists.uploads",
    "statistics.subscriberCount",
)
_VIDEO_STRING_FIELDS = (
    "id",
    "snippet.title",
    "snippet.publishedAt",
    "contentDetails.duration",
)
_COUNTER_FIELDS = (
    "statistics.viewCount",
    "statistics.likeCount",
    "statistics.commentCount",
)
_OBJECT_FIELDS = ("snippet", "contentDetails", "statistics")

CHANNEL_PAGES = _parse_pages_sql(
    "api_channel_pages",
    _expected_json_types(
        "$.items[0]",
        (*_OBJECT_FIELDS, "contentDetails.relatedPlaylists"),
        _CHANNEL_STRING_FIELDS,
    ),
    tuple(f"$.{path}" for path in _CHANNEL_STRING_FIELDS),
    items="$.items[0]",
)
PLAYLIST_PAGES = _parse_pages_sql(
    "api_playlist_pages",
    {
        "$.nextPageToken": "VARCHAR",
        **_expected_json_types(
            "$.items[*]", ("contentDetails",), ("contentDetails.videoId",)
        ),
    },
    ("$.contentDetails.videoId",),
)
VIDEO_PAGES = _parse_pages_sql(
    "api_video_pages",
    {
        "$.items[*].snippet.tags": "ARRAY",
        **_expected_json_types(
            "$.items[*]",
            _OBJECT_FIELDS,
            (*_VIDEO_STRING_FIELDS, "snippet.tags[*]", *_COUNTER_FIELDS),
        ),
    },
    tuple(f"$.{path}" for path in (*_VIDEO_STRING_FIELDS, "statistics")),
)

VIDEO_ITEMS = f"""(
    SELECT request_id, item_no::INTEGER AS item_no, fetch_id, item ->> 'id' AS video_id,
        item ->> '$.snippet.title' AS title, item ->> '$.snippet.publishedAt' AS published_at,
        item ->> '$.contentDetails.duration' AS duration_iso, item ->> '$.statistics.viewCount' AS view_count,
        item ->> '$.statistics.likeCount' AS like_count, item ->> '$.statistics.commentCount' AS comment_count,
        item ->> '$.snippet.tags[*]' AS tags, fetched_at
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM {VIDEO_PAGES} WHERE sound))"""

CHANNEL_LOOKUPS = f"""
SELECT fetch_id, channel_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN doc IS NULL THEN 'bad_json'
        WHEN len(items) = 0 THEN 'not_found' WHEN NOT sound THEN 'missing_field' ELSE 'ok' END AS outcome,
    item ->> '$.snippet.title' AS channel_name, item ->> '$.snippet.publishedAt' AS channel_start_date,
    item ->> '$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist_id,
    item ->> '$.statistics.subscriberCount' AS subscribers_count
FROM (SELECT *, CASE WHEN sound THEN items[1] END AS item FROM {CHANNEL_PAGES})
"""

LISTED_VIDEOS = f"""
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY request_id, place) AS list_no,
    playlist_id, request_id, item ->> '$.contentDetails.videoId' AS video_id
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM {PLAYLIST_PAGES} WHERE sound)
"""

DELIVERED_VIDEOS = f"SELECT * EXCLUDE (tags, fetched_at) FROM {VIDEO_ITEMS}"

_PROBLEM_CASE_EXPR = """CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN doc IS NULL THEN 'bad_json'
    ELSE 'missing_field' END"""

BROKEN_PAGES = f"""
SELECT 'channels' AS endpoint, fetch_id, NULL::BIGINT AS request_id, fetched_at, outcome AS problem
FROM ({CHANNEL_LOOKUPS}) JOIN api_channel_pages USING (fetch_id) WHERE outcome <> 'ok'
UNION ALL SELECT 'playlists', fetch_id, request_id, fetched_at, {_PROBLEM_CASE_EXPR} FROM {PLAYLIST_PAGES} WHERE NOT sound
UNION ALL SELECT 'videos', fetch_id, request_id, fetched_at, {_PROBLEM_CASE_EXPR} FROM {VIDEO_PAGES} WHERE NOT sound
"""

FETCH_OUTCOMES = f"""
WITH listed AS ({LISTED_VIDEOS}), delivered AS ({DELIVERED_VIDEOS}), broken AS ({BROKEN_PAGES}),
counted AS (
    SELECT fetch_id, channel_id,
        (SELECT count(*) FROM listed WHERE fetch_id = c.fetch_id) AS listed_videos,
        (SELECT count(*) FROM delivered WHERE fetch_id = c.fetch_id) AS delivered_videos,
        (SELECT count(DISTINCT video_id) FROM listed ANTI JOIN delivered USING (fetch_id, video_id)
            WHERE fetch_id = c.fetch_id) AS undelivered_videos,
        (SELECT coalesce(list(endpoint), []) FROM broken WHERE fetch_id = c.fetch_id) AS failed
    FROM api_channel_pages c)
SELECT fetch_id, channel_id,
    CASE WHEN channel_id NOT IN (SELECT channel_id FROM channel_scope) THEN 'out_of_scope'
        WHEN list_contains(failed, 'channels') THEN 'channel_failed'
        WHEN list_contains(failed, 'playlists') THEN 'playlist_failed'
        WHEN listed_videos = 0 THEN 'no_videos'
        WHEN list_contains(failed, 'videos') THEN 'videos_failed' ELSE 'ok' END AS outcome,
    listed_videos, delivered_videos, undelivered_videos, len(failed) AS broken_pages
FROM counted
"""

QUOTA_USAGE = f"""
SELECT channel_id, count(*) AS fetches, sum(cost)::BIGINT AS requests,
    coalesce(sum(cost) FILTER (outcome <> 'ok'), 0)::BIGINT AS wasted_requests,
    coalesce(sum(delivered_videos) FILTER (outcome = 'ok'), 0)::BIGINT AS records
FROM (
    SELECT *, 1 + (SELECT count(DISTINCT request_id) FROM api_playlist_pages WHERE fetch_id = f.fetch_id)
        + (SELECT count(DISTINCT request_id) FROM api_video_pages WHERE fetch_id = f.fetch_id) AS cost
    FROM ({FETCH_OUTCOMES}) f)
GROUP BY channel_id
"""

EXTRACTED_RECORDS = f"""
SELECT video_id, channel_id, channel_name, subscribers_count, channel_start_date,
    title, published_at, duration_iso, view_count, like_count, comment_count
FROM {VIDEO_ITEMS} JOIN ({CHANNEL_LOOKUPS}) USING (fetch_id)
WHERE fetch_id IN (SELECT fetch_id FROM ({FETCH_OUTCOMES}) WHERE outcome = 'ok')
"""

VIDEO_BATCHES = f"""
SELECT fetch_id, ((list_no - 1) // 50 + 1)::INTEGER AS batch_no, count(*)::INTEGER AS id_count,
    string_agg(video_id, ',' ORDER BY list_no) AS video_ids
FROM ({LISTED_VIDEOS})
WHERE fetch_id NOT IN (SELECT fetch_id FROM {PLAYLIST_PAGES} WHERE NOT sound)
GROUP BY ALL
"""

TOKEN_CHAIN = f"""
WITH RECURSIVE used AS (
    SELECT request_id, fetch_id, page_token, nullif(doc ->> 'nextPageToken', '') AS next_token,
        count(*) OVER (PARTITION BY fetch_id) AS pages
    FROM {PLAYLIST_PAGES} WHERE sound),
walk AS (
    SELECT request_id, fetch_id, next_token, 1 AS page_no FROM used WHERE page_token IS NULL
    UNION
    SELECT p.request_id, p.fetch_id, p.next_token, w.page_no + 1
    FROM walk w JOIN used p ON p.fetch_id = w.fetch_id AND p.page_token = w.next_token WHERE w.page_no < p.pages)
SELECT request_id, fetch_id, (SELECT min(page_no) FROM walk WHERE request_id = p.request_id) AS page_no,
    fetch_id IN (SELECT fetch_id FROM walk WHERE next_token IS NULL) AS chain_complete
FROM used p
"""
