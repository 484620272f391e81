"""DuckDB SQL equivalents of the marts."""

from viewledger.functions.sql import (
    DAY_FACTS,
    DURATION_BUCKET,
    ENGAGEMENT,
    RECENT_AFTER,
    REPORT_DAY,
    RETENTION,
    TOTAL_VIEWS,
    TOTALS,
    VIDEO_FACTS,
    rounded_int_quotient,
    ratio,
    size_bucket,
    thousandths,
    utc_date,
)

_CHANNEL_JOIN = f"{DAY_FACTS} JOIN dim_channel USING (channel_key)"
_STAR_JOIN = f"{VIDEO_FACTS} JOIN dim_channel USING (channel_key)"

CHANNEL_TOP_VIEWS = f"""
SELECT channel_key, channel_name, {TOTALS} FROM {_CHANNEL_JOIN} GROUP BY ALL ORDER BY total_views DESC NULLS FIRST
"""

CHANNEL_TOP_SUBSCRIBERS = f"""
SELECT channel_name, subscribers_count, {TOTAL_VIEWS}, count(*) AS total_videos
FROM {_CHANNEL_JOIN} GROUP BY ALL ORDER BY subscribers_count DESC NULLS FIRST
"""

CHANNEL_TOP_LIKES_RATE = f"""
SELECT any_value(channel_name) AS channel_name, {TOTAL_VIEWS}, sum(video_likes)::BIGINT AS total_likes,
    {ratio("sum(video_likes)", "sum(video_views)")} AS likes_rate
FROM {_CHANNEL_JOIN} GROUP BY channel_key HAVING total_views >= 10000 ORDER BY likes_rate DESC NULLS FIRST
"""

CHANNEL_SIZE_DISTRIBUTION = f"""
SELECT {size_bucket("total_views")} AS size_bucket,
    {rounded_int_quotient("sum(subscribers_count)", "count(subscribers_count)")}::BIGINT AS avg_subscribers_count,
    count(*) AS channel_count, {rounded_int_quotient("sum(score)", "count(score)")}::DOUBLE / 1000 AS avg_engagement_score
FROM (
    SELECT *, {thousandths("total_likes + total_comments", "total_views")} AS score
    FROM (SELECT channel_key, subscribers_count, {TOTALS} FROM {_CHANNEL_JOIN} GROUP BY ALL))
GROUP BY 1 ORDER BY min(total_views) NULLS LAST
"""

CHANNEL_SUBSCRIBERS_VS_ENGAGEMENT = f"""
SELECT channel_name, subscribers_count, {TOTAL_VIEWS}, {ENGAGEMENT} AS engagement_score,
    {ratio("sum(video_likes) + sum(video_comments)", "subscribers_count")} AS engagement_per_subscriber
FROM {_STAR_JOIN} GROUP BY 1, 2 HAVING bool_or(published_at > {RECENT_AFTER})
ORDER BY engagement_per_subscriber DESC NULLS FIRST
"""

CHANNEL_LATEST_VIDEOS = f"""
SELECT channel_name, title AS latest_title, published_at AS latest_published_at,
    date_diff('day', {utc_date("published_at")}, {REPORT_DAY})::INTEGER AS days_since_last_video
FROM dim_video JOIN dim_channel USING (channel_key) WHERE is_active
QUALIFY row_number() OVER (PARTITION BY channel_key ORDER BY published_at DESC, video_key DESC) = 1
ORDER BY channel_key
"""

CHANNEL_ENGAGEMENT_ACTIVE = f"""
SELECT any_value(channel_name) AS channel_name,
    year(age({REPORT_DAY}::TIMESTAMP, any_value(channel_start_date)::TIMESTAMP))::INTEGER AS channel_age_years,
    max(published_at) AS last_published, {TOTALS}, {ENGAGEMENT} AS engagement_score
FROM {_STAR_JOIN} GROUP BY channel_key HAVING bool_or(published_at > {RECENT_AFTER})
ORDER BY engagement_score DESC NULLS FIRST
"""

CHANNEL_RETENTION = f"""
SELECT any_value(channel_name) AS channel_name, count(*) AS total_videos, {TOTAL_VIEWS},
    sum(video_comments)::BIGINT AS total_comments, {RETENTION} AS retention_score, {ENGAGEMENT} AS engagement_score
FROM {_STAR_JOIN} GROUP BY channel_key HAVING bool_or(published_at > {RECENT_AFTER})
ORDER BY retention_score DESC NULLS FIRST
"""

VIDEO_TOP_VIEWS = f"""
SELECT channel_name, title, published_at, video_views, video_likes
FROM {_STAR_JOIN} QUALIFY dense_rank() OVER (ORDER BY video_views DESC NULLS FIRST) <= 10
"""

VIDEO_FORMAT_ENGAGEMENT = f"""
SELECT {DURATION_BUCKET} AS duration_bucket, count(*) AS total_videos,
    {rounded_int_quotient("sum(video_views)", "count(video_views)")}::BIGINT AS avg_views, {ENGAGEMENT} AS avg_engagement_score
FROM {VIDEO_FACTS} GROUP BY 1 ORDER BY avg_engagement_score DESC NULLS FIRST
"""

# Per mart: its query, the views and score columns for control totals, and the columns to check with their upper bounds.
_MARTS = {
    "mart_channel_top_views": (CHANNEL_TOP_VIEWS, "total_views", "NULL", {}),
    "mart_channel_top_subscribers": (
        CHANNEL_TOP_SUBSCRIBERS,
        "total_views",
        "NULL",
        {},
    ),
    "mart_channel_top_likes_rate": (
        CHANNEL_TOP_LIKES_RATE,
        "total_views",
        "likes_rate",
        {"likes_rate": 1},
    ),
    "mart_channel_size_distribution": (
        CHANNEL_SIZE_DISTRIBUTION,
        "NULL",
        "avg_engagement_score",
        {"avg_engagement_score": 2},
    ),
    "mart_channel_subscribers_vs_engagement": (
        CHANNEL_SUBSCRIBERS_VS_ENGAGEMENT,
        "total_views",
        "engagement_score",
        {"engagement_score": 2, "engagement_per_subscriber": None},
    ),
    "mart_channel_latest_videos": (
        CHANNEL_LATEST_VIDEOS,
        "NULL",
        "NULL",
        {"days_since_last_video": None},
    ),
    "mart_channel_engagement_active": (
        CHANNEL_ENGAGEMENT_ACTIVE,
        "total_views",
        "engagement_score",
        {"engagement_score": 2, "channel_age_years": None},
    ),
    "mart_channel_retention": (
        CHANNEL_RETENTION,
        "total_views",
        "engagement_score",
        {"engagement_score": 2, "retention_score": 1},
    ),
    "mart_video_top_views": (VIDEO_TOP_VIEWS, "video_views", "NULL", {}),
    "mart_video_format_engagement": (
        VIDEO_FORMAT_ENGAGEMENT,
        "avg_views",
        "avg_engagement_score",
        {"avg_engagement_score": 2},
    ),
}

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, count(*) AS row_count, sum({views_col})::BIGINT AS views_sum,
        sum({score_col}::DECIMAL(25, 3))::DOUBLE AS score_sum FROM ({query})"""
    for name, (query, views_col, score_col, _) in _MARTS.items()
)


def _acceptance_check_sql(
    mart_name: str, query: str, upper_bounds: dict[str, int | None]
) -> str:
    checks = [("row_count", "count(*)", "> 0")]
    checks += [(f"min_{column}", f"min({column})", ">= 0") for column in upper_bounds]
    checks += [
        (f"max_{column}", f"max({column})", f"<= {bound}")
        for column, bound in upper_bounds.items()
        if bound
    ]
    check_structs = ", ".join(
        f"{{check_name: '{check_name}', value: {metric}::DOUBLE, passed: coalesce({metric} {condition}, false)}}"
        for check_name, metric, condition in checks
    )
    return f"SELECT '{mart_name}' AS mart, unnest([{check_structs}], recursive := true) FROM ({query})"


ACCEPTANCE_CHECKS = " UNION ALL ".join(
    _acceptance_check_sql(name, mart[0], mart[3]) for name, mart in _MARTS.items()
)

SWAP_READINGS = f"""
SELECT moment, channel_key, count(*) AS total_videos, {TOTAL_VIEWS}
FROM fct_video_daily_snapshot SEMI JOIN dim_channel USING (channel_key)
JOIN (VALUES ('published', {REPORT_DAY} - 1), ('after_stop', {REPORT_DAY} - 1), ('after_retry', {REPORT_DAY}))
    moments(moment, snapshot_date) USING (snapshot_date)
GROUP BY ALL
"""
