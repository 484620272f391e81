"""DuckDB reference queries for the expected output of the staging jobs."""

from viewledger.functions.sql import LATEST_RAW_RECORDS, parse_records_sql

LOADED_STAGING = f"""
SELECT * EXCLUDE (snapshot_date, extracted_at) FROM {LATEST_RAW_RECORDS} WHERE snapshot_date = DATE '2026-03-02'
"""

TYPED_STAGING = f"""
SELECT video_id[:11] AS video_id, channel_id[:24] AS channel_id, channel_name, subscribers AS subscribers_count,
    start_date AS channel_start_date, title, published AS published_at, duration_seconds, video_views AS view_count,
    video_likes AS like_count, video_comments AS comment_count, malformed_columns,
    coalesce(duration_seconds, 0) > 0 AS has_duration
FROM {parse_records_sql("stg_video_snapshot")}
"""

REJECTED_ROWS = f"""
WITH judged AS (
    SELECT *, CASE WHEN malformed_columns IS NOT NULL THEN 'malformed'
        WHEN duration_seconds IS NULL OR duration_seconds = 0 THEN 'no_duration'
        WHEN length(channel_id) > 24 THEN 'long_channel_id'
        WHEN title IS NULL OR published_at IS NULL THEN 'missing_required' END AS early
    FROM {parse_records_sql("(SELECT *, count(*) AS copies FROM stg_video_snapshot GROUP BY ALL)")})
SELECT video_id, channel_id, channel_name, subscribers_count, channel_start_date, title, published_at, duration_iso,
    view_count, like_count, comment_count,
    CASE WHEN early IS NOT NULL THEN early
        WHEN count(*) FILTER (early IS NULL) OVER (PARTITION BY video_id[:11]) > 1 THEN 'conflict'
        WHEN length(video_id) > 11 THEN 'long_video_id' END AS reason,
    copies
FROM judged QUALIFY reason IS NOT NULL
"""
