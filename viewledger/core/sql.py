"""DuckDB SQL reference queries for the core jobs. New surrogate keys can be any unused value, so they are null here."""

from viewledger.functions.sql import (
    DAY_FACTS,
    REPORT_DAY,
    VALID_CHANNEL_CONDITION,
    parse_records_sql,
)

_RUN_TIME = "TIMESTAMPTZ '2026-03-01 14:00:00+00'"


def mergeable_videos(channel_table: str) -> str:
    """Build a subquery for the staged rows eligible to merge into core, given a channel dimension."""
    return f"""(
        SELECT s.*, c.channel_key
        FROM {parse_records_sql("(SELECT DISTINCT * FROM stg_video_snapshot)")} s JOIN {channel_table} c USING (channel_id)
        WHERE malformed_columns IS NULL AND duration_seconds > 0 AND title IS NOT NULL AND published IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY video_id[:11]) = 1)"""


def _merged_videos(channel_table: str) -> str:
    return f"""
    WITH staged AS (SELECT * REPLACE (video_id[:11] AS video_id) FROM {mergeable_videos(channel_table)})
    SELECT v.* FROM dim_video v ANTI JOIN staged USING (video_id)
    UNION ALL
    SELECT video_key, video_id, v.channel_key, s.title, v.published_at, s.duration_seconds, true, NULL,
        dwh_loaded_at, {_RUN_TIME}
    FROM dim_video v JOIN staged s USING (video_id)
    UNION ALL
    SELECT NULL, video_id, channel_key, title, published, duration_seconds, true, NULL, {_RUN_TIME}, {_RUN_TIME}
    FROM staged ANTI JOIN dim_video USING (video_id)
    """


MERGED_CHANNELS = f"""
WITH staged AS (
    SELECT * FROM (
        SELECT DISTINCT channel_id[:24] AS channel_id, channel_name, subscribers, start_date
        FROM {parse_records_sql("stg_video_snapshot")} WHERE {VALID_CHANNEL_CONDITION})
    QUALIFY count(*) OVER (PARTITION BY channel_id) = 1)
SELECT c.* FROM dim_channel c ANTI JOIN staged USING (channel_id)
UNION ALL
SELECT channel_key, channel_id, s.channel_name, subscribers, channel_start_date, dwh_loaded_at, {_RUN_TIME}
FROM dim_channel JOIN staged s USING (channel_id)
UNION ALL
SELECT NULL, channel_id, channel_name, subscribers, start_date, {_RUN_TIME}, {_RUN_TIME}
FROM staged ANTI JOIN dim_channel USING (channel_id)
"""

MERGED_VIDEOS = _merged_videos("dim_channel")

MERGED_FACTS = f"""
WITH staged AS (SELECT v.video_key, s.* FROM {mergeable_videos("dim_channel")} s JOIN dim_video v USING (video_id))
SELECT f.* FROM {DAY_FACTS} f ANTI JOIN staged USING (video_key)
UNION ALL
SELECT video_key, coalesce(f.channel_key, s.channel_key), {REPORT_DAY}, s.video_views, s.video_likes, s.video_comments,
    TIMESTAMPTZ '2026-03-01 07:00:00+00'
FROM staged s LEFT JOIN {DAY_FACTS} f USING (video_key)
"""

MERGED_DAY = f"""
WITH channels AS ({MERGED_CHANNELS}), videos AS ({_merged_videos("channels")}),
stored AS (
    SELECT v.video_id, c.channel_id, f.video_views, f.video_likes, f.video_comments
    FROM fct_video_daily_snapshot f JOIN dim_video v USING (video_key)
    LEFT JOIN dim_channel c ON c.channel_key = f.channel_key WHERE snapshot_date = DATE '2026-03-01'),
staged AS (SELECT * FROM {mergeable_videos("channels")} SEMI JOIN videos USING (video_id)),
facts AS (
    SELECT * FROM stored ANTI JOIN staged USING (video_id)
    UNION ALL
    SELECT video_id, CASE WHEN f.video_id IS NULL THEN s.channel_id ELSE f.channel_id END,
        s.video_views, s.video_likes, s.video_comments
    FROM staged s LEFT JOIN stored f USING (video_id))
SELECT video_id, channel_id, channel_name, subscribers_count, title, published_at, duration_seconds,
    video_views, video_likes, video_comments, video_id NOT IN (SELECT video_id FROM dim_video) AS is_new_video
FROM facts JOIN videos USING (video_id) JOIN channels USING (channel_id)
"""

SOFT_DELETED_VIDEOS = f"""
SELECT * EXCLUDE (gone) REPLACE (
    is_active AND NOT gone AS is_active,
    CASE WHEN gone THEN TIMESTAMPTZ '2026-02-28 14:10:00+00' ELSE deleted_at END AS deleted_at)
FROM (SELECT *, is_active AND video_key NOT IN (SELECT video_key FROM {DAY_FACTS}) AS gone FROM dim_video)
"""

VIDEO_KEY_MAPPING = """
SELECT video_id, video_key, video_key AS known_key, video_key IS NULL AS is_new
FROM (SELECT video_id FROM dim_video UNION SELECT video_id[:11] FROM raw_video_snapshots)
LEFT JOIN dim_video USING (video_id)
"""


def _count_duplicate_keys(relation: str, key_expr: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM {relation} GROUP BY {key_expr} HAVING count(*) > 1))"


_STAGED_CHANNELS = """(
    SELECT DISTINCT channel_id[:24] AS channel_id, channel_name, subscribers_count, channel_start_date
    FROM stg_video_snapshot)"""

CONSTRAINT_VIOLATIONS = f"""
SELECT rule, violations, violations = 0 AS passed FROM (VALUES
    ('video_channel_reference', (SELECT count(*) FROM dim_video ANTI JOIN dim_channel USING (channel_key))),
    ('fact_channel_reference',
        (SELECT count(*) FROM fct_video_daily_snapshot ANTI JOIN dim_channel USING (channel_key))),
    ('fact_video_reference', (SELECT count(*) FROM fct_video_daily_snapshot ANTI JOIN dim_video USING (video_key))),
    ('channel_id_unique', {_count_duplicate_keys("dim_channel", "channel_id")}),
    ('video_id_unique', {_count_duplicate_keys("dim_video", "video_id")}),
    ('fact_key_unique', {_count_duplicate_keys("fct_video_daily_snapshot", "video_key, snapshot_date")}),
    ('staged_required', (SELECT count(*) FROM stg_video_snapshot WHERE title IS NULL OR published_at IS NULL)),
    ('staged_id_length',
        (SELECT count(*) FROM stg_video_snapshot WHERE length(video_id) > 11 OR length(channel_id) > 24)),
    ('staged_video_once', {_count_duplicate_keys("stg_video_snapshot", "video_id[:11]")}),
    ('staged_channel_once', {_count_duplicate_keys(_STAGED_CHANNELS, "channel_id")})
) t(rule, violations)
"""
