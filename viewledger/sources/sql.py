"""DuckDB reference queries for the expected output of the raw-layer jobs."""

from viewledger.functions.sql import LATEST_RAW_RECORDS

ARCHIVED_RECORDS = f"SELECT snapshot_date, * EXCLUDE (snapshot_date, extracted_at) FROM {LATEST_RAW_RECORDS}"

ARRAY_FILE_INVENTORY = f"""
WITH asked AS (SELECT DATE '2026-02-27' + n::INTEGER AS snapshot_date FROM range(11) t(n)),
files AS (
    SELECT snapshot_date, count(*) AS records, count(DISTINCT video_id) AS videos,
        count(DISTINCT channel_id) AS channels, count(*) - count(view_count) AS null_view_counts,
        coalesce(sum(length(title)), 0)::BIGINT AS title_chars
    FROM {LATEST_RAW_RECORDS} GROUP BY snapshot_date)
SELECT snapshot_date, records IS NOT NULL AS found, records, videos, channels, null_view_counts, title_chars
FROM asked LEFT JOIN files USING (snapshot_date)
"""
