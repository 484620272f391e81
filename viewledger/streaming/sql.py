"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from viewledger.extract.sql import CHANNEL_LOOKUPS, VIDEO_ITEMS
from viewledger.functions.sql import (
    LATEST_RAW_RECORDS,
    ENGAGEMENT,
    VALID_CHANNEL_CONDITION,
    TOTAL_VIEWS,
    parse_records_sql,
)

_RECORDS = parse_records_sql("raw_video_snapshots")

LIVE_FACTS = f"""
SELECT video_id, snapshot_date, channel_id, video_views, video_likes, video_comments, extracted_at
FROM {_RECORDS} WHERE duration_seconds > 0 AND malformed_columns IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, snapshot_date
    ORDER BY extracted_at DESC, video_views DESC NULLS LAST, video_likes DESC NULLS LAST,
        video_comments DESC NULLS LAST, channel_id DESC)
"""

LIVE_CHANNELS = f"""
SELECT channel_id, channel_name, subscribers AS subscribers_count,
    first_value(start_date) OVER (PARTITION BY channel_id ORDER BY snapshot_date, start_date NULLS LAST)
        AS channel_start_date,
    min(snapshot_date) OVER (PARTITION BY channel_id) AS first_seen, snapshot_date AS last_seen
FROM (SELECT * FROM {_RECORDS} WHERE {VALID_CHANNEL_CONDITION})
QUALIFY 1 = row_number() OVER (
    PARTITION BY channel_id
    ORDER BY snapshot_date DESC, extracted_at DESC, subscribers DESC NULLS LAST, channel_name DESC NULLS LAST)
"""

CHANNEL_TOTALS = f"""
SELECT snapshot_date, channel_id, count(*) AS records, {TOTAL_VIEWS}, sum(video_likes)::BIGINT AS total_likes,
    sum(video_comments)::BIGINT AS total_comments, {ENGAGEMENT} AS engagement_score
FROM {parse_records_sql(f"(SELECT DISTINCT * FROM {LATEST_RAW_RECORDS})")} WHERE duration_seconds > 0 GROUP BY 1, 2
"""

FILE_VERDICTS = f"""
SELECT snapshot_date, extracted_at, count(*) AS records,
    count(*) FILTER (channel_name || channel_start_date || title || published_at || duration_iso IS NULL)
        AS incomplete_records,
    count(malformed_columns) AS malformed_records, count(DISTINCT video_id) FILTER (copies > 1) AS duplicate_videos,
    incomplete_records = 0 AND malformed_records = 0 AND duplicate_videos = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, extracted_at, video_id) AS copies FROM {_RECORDS})
GROUP BY 1, 2
"""

VIDEO_ACTIVITY = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS run_no FROM {_RECORDS}),
seen AS (
    SELECT video_id, snapshot_date, run_no, max(video_views) AS views
    FROM numbered WHERE duration_seconds > 0 GROUP BY ALL),
stepped AS (
    SELECT *, run_no - lag(run_no) OVER earlier AS step, views - lag(views) OVER earlier AS gain
    FROM seen WINDOW earlier AS (PARTITION BY video_id ORDER BY run_no))
SELECT video_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    max(run_no) = (SELECT max(run_no) FROM numbered) AS is_active,
    (count(*) FILTER (step > 1))::INTEGER AS reactivations,
    last(views ORDER BY run_no) AS last_views, last(gain ORDER BY run_no) AS last_gain
FROM stepped GROUP BY video_id
"""

ENRICHED_VIDEOS = f"""
SELECT request_id, item_no, video_id, title, duration_iso, view_count, c.channel_id, channel_name, subscribers_count
FROM {VIDEO_ITEMS} v JOIN ({CHANNEL_LOOKUPS}) c USING (fetch_id) JOIN api_channel_pages p USING (fetch_id)
WHERE outcome = 'ok' AND epoch_us(v.fetched_at) - epoch_us(p.fetched_at) BETWEEN 0 AND 1200000000
"""

ERROR_RATES = """
SELECT endpoint, date_trunc('minute', fetched_at) AS window_start, count(*) AS requests,
    count(*) - count(http_status) AS timeouts,
    count(*) FILTER (http_status IN (429, 500, 502, 503, 504)) AS transient_errors,
    count(*) FILTER (http_status <> 200) - transient_errors AS other_errors,
    (timeouts + transient_errors + other_errors) / requests AS error_rate
FROM (
    SELECT 'channels' AS endpoint, fetch_id, fetched_at, http_status FROM api_channel_pages
    UNION SELECT 'playlists', request_id, fetched_at, http_status FROM api_playlist_pages
    UNION SELECT 'videos', request_id, fetched_at, http_status FROM api_video_pages)
GROUP BY 1, 2
"""
