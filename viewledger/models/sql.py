"""DuckDB SQL equivalents of the model outputs that have an exact expected result."""

from viewledger.functions.sql import DAY_FACTS, DURATION_BUCKET, TOTALS, VIDEO_FACTS

_CHANNELS = f"""(
    SELECT channel_key, subscribers_count, {TOTALS} FROM {DAY_FACTS} JOIN dim_channel USING (channel_key)
    GROUP BY 1, 2 HAVING subscribers_count > 0 AND total_views > 0)"""


def _z_score_sql(expr: str) -> str:
    return f"coalesce(({expr} - avg({expr}) OVER ()) / nullif(stddev_pop({expr}) OVER (), 0), 0)"


CHANNEL_FEATURES = f"""
SELECT channel_key, {_z_score_sql("ln(subscribers_count)")} AS z_subscribers,
    {_z_score_sql("ln(total_views / total_videos)")} AS z_reach,
    {_z_score_sql("(coalesce(total_likes, 0) + coalesce(total_comments, 0)) / total_views")} AS z_engagement
FROM {_CHANNELS} WHERE coalesce(total_likes, 0) >= 0 AND coalesce(total_comments, 0) >= 0
"""

AUDIENCE_FIT = f"""
SELECT channel_key, subscribers_count, total_views, exponent,
    exp(intercept + exponent * ln(subscribers_count)) AS expected_views, total_views / expected_views AS performance
FROM (
    SELECT *, regr_intercept(ln(total_views), ln(subscribers_count)) OVER () AS intercept,
        CASE WHEN count(DISTINCT subscribers_count) OVER () > 1
            THEN regr_slope(ln(total_views), ln(subscribers_count)) OVER () END AS exponent
    FROM {_CHANNELS})
"""

VIDEO_ENGAGEMENT_RATES = f"""
SELECT video_key, channel_key, {DURATION_BUCKET} AS duration_bucket, video_likes + video_comments AS interactions,
    video_views, published_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_this_year
FROM {VIDEO_FACTS} WHERE video_views >= 100 AND video_likes >= 0 AND video_comments >= 0
"""

WEEK_OVER_WEEK_VIEWS = f"""
SELECT video_key, b.video_views AS base_views, a.video_views AS actual_views
FROM fct_video_daily_snapshot b LEFT JOIN {DAY_FACTS} a USING (video_key)
WHERE b.snapshot_date = DATE '2026-02-21' AND b.video_views >= 0
"""

UPLOADS_AROUND_CUTOFF = """
SELECT channel_key, count(*) FILTER (published_at < TIMESTAMPTZ '2026-02-15 00:00:00+00') AS past_videos,
    count(*) FILTER (published_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') > past_videos AS did_publish
FROM dim_video GROUP BY channel_key HAVING past_videos > 0
"""
