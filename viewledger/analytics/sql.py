"""DuckDB SQL reference queries for the analytics results."""

from viewledger.extract.sql import VIDEO_ITEMS
from viewledger.functions.sql import (
    LATEST_RAW_RECORDS,
    DAY_FACTS,
    DURATION_BUCKET,
    ENGAGEMENT,
    RECENT_AFTER,
    REPORT_DAY,
    RETENTION,
    TOTAL_VIEWS,
    TOTALS,
    VIDEO_FACTS,
    parse_count_sql,
    rounded_int_quotient,
    size_bucket,
    utc_date,
)

_FACTS = "fct_video_daily_snapshot"
_VIDEO_HISTORY_WINDOW = "OVER (PARTITION BY video_key ORDER BY snapshot_date)"
_GAINS = f"""(
    SELECT *, video_views - lag(video_views) {_VIDEO_HISTORY_WINDOW} AS gain FROM {_FACTS}
    WHERE video_views IS NOT NULL QUALIFY gain IS NOT NULL)"""
_DAILY_GAINS = f"""(
    SELECT f.*, f.video_views - y.video_views AS views_gained
    FROM {_FACTS} f JOIN {_FACTS} y ON y.video_key = f.video_key AND y.snapshot_date = f.snapshot_date - 1
    WHERE views_gained IS NOT NULL)"""

SNAPSHOT_GAINS = f"""
SELECT f.video_key, f.snapshot_date, f.channel_key, p.snapshot_date AS previous_date,
    (f.snapshot_date - p.snapshot_date)::INTEGER AS days_between, f.video_views - p.video_views AS views_gained,
    f.video_likes - p.video_likes AS likes_gained, f.video_comments - p.video_comments AS comments_gained,
    views_gained / days_between AS views_per_day
FROM {_FACTS} f ASOF JOIN {_FACTS} p ON p.video_key = f.video_key AND f.snapshot_date > p.snapshot_date
"""

TRENDING_VIDEOS = f"""
SELECT snapshot_date, video_id, title, g.channel_key, video_views, views_gained,
    (dense_rank() OVER (PARTITION BY snapshot_date ORDER BY views_gained DESC))::INTEGER AS gain_rank
FROM {_DAILY_GAINS} g JOIN dim_video USING (video_key) WHERE views_gained > 0 QUALIFY gain_rank <= 10
"""

VIEW_SPIKES = f"""
SELECT video_key, snapshot_date, channel_key, views_gained, median_gain
FROM {_DAILY_GAINS} JOIN (
    SELECT video_key, median(views_gained) AS median_gain FROM {_DAILY_GAINS} GROUP BY 1 HAVING count(*) >= 7
) USING (video_key)
WHERE views_gained >= 100 AND views_gained > 5 * median_gain
"""

PRESENCE_SPELLS = f"""
WITH runs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS run_before
    FROM (SELECT DISTINCT snapshot_date FROM {_FACTS})),
marked AS (
    SELECT *, coalesce(lag(snapshot_date) {_VIDEO_HISTORY_WINDOW} <> run_before, true) AS starts
    FROM {_FACTS} JOIN runs USING (snapshot_date)),
spells AS (
    SELECT video_key, spell_no, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshots
    FROM (SELECT *, (sum(starts::INTEGER) {_VIDEO_HISTORY_WINDOW})::INTEGER AS spell_no FROM marked) GROUP BY ALL)
SELECT *, (SELECT snapshot_date FROM runs WHERE run_before = last_date) AS vanished_on,
    lead(first_date) OVER (PARTITION BY video_key ORDER BY spell_no) AS returned_on
FROM spells
"""

FILLED_GAPS = f"""
SELECT video_key, snapshot_date, last_value(channel_key IGNORE NULLS) {_VIDEO_HISTORY_WINDOW} AS channel_key,
    last_value(video_views IGNORE NULLS) {_VIDEO_HISTORY_WINDOW} AS video_views,
    last_value(video_likes IGNORE NULLS) {_VIDEO_HISTORY_WINDOW} AS video_likes,
    last_value(video_comments IGNORE NULLS) {_VIDEO_HISTORY_WINDOW} AS video_comments, dwh_loaded_at IS NULL AS is_filled
FROM (
    SELECT video_key,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM {_FACTS} GROUP BY video_key)
LEFT JOIN {_FACTS} USING (video_key, snapshot_date)
"""

LAUNCH_CURVES = f"""
SELECT {DURATION_BUCKET} AS duration_bucket, (snapshot_date - {utc_date("published_at")})::INTEGER AS age_days,
    count(*) AS videos, avg(video_views) AS avg_views, median(video_views) AS median_views,
    max(video_views) AS max_views
FROM {_FACTS} JOIN dim_video USING (video_key) WHERE video_views IS NOT NULL AND age_days BETWEEN 0 AND 30 GROUP BY ALL
"""

ENGAGEMENT_HISTORY = f"""
SELECT *, lag(snapshot_date) OVER earlier AS previous_date,
    round(engagement_score - lag(engagement_score) OVER earlier, 3) AS score_change
FROM (SELECT channel_key, snapshot_date, {TOTALS}, {ENGAGEMENT} AS engagement_score FROM {_FACTS} GROUP BY 1, 2)
WINDOW earlier AS (PARTITION BY channel_key ORDER BY snapshot_date)
"""

WEEKLY_GROWTH = f"""
WITH weeks AS (
    SELECT channel_key, date_trunc('week', snapshot_date)::DATE AS week_start, count(DISTINCT video_key) AS videos,
        sum(gain)::BIGINT AS views_gained
    FROM {_GAINS} GROUP BY ALL)
SELECT w.*, p.views_gained AS previous_gained,
    CASE WHEN p.views_gained > 0 THEN (w.views_gained - p.views_gained) / p.views_gained END AS growth
FROM weeks w LEFT JOIN weeks p ON p.channel_key = w.channel_key AND p.week_start = w.week_start - 7
"""

ROLLING_VIEWS = f"""
WITH days AS (SELECT channel_key, snapshot_date, sum(gain)::BIGINT AS views_gained FROM {_GAINS} GROUP BY ALL)
SELECT d.*, (sum(p.views_gained) FILTER (d.snapshot_date - p.snapshot_date < 7))::BIGINT AS views_7d,
    sum(p.views_gained)::BIGINT AS views_28d, count(*) FILTER (d.snapshot_date - p.snapshot_date < 7) AS days_7d
FROM days d JOIN days p ON p.channel_key = d.channel_key AND d.snapshot_date - p.snapshot_date BETWEEN 0 AND 27
GROUP BY ALL
"""


def _channel_ranks(date_expr: str, suffix: str) -> str:
    return f"""(
        SELECT channel_key, views AS views_{suffix}, {size_bucket("views")} AS bucket_{suffix},
            CASE WHEN views IS NOT NULL THEN dense_rank() OVER (ORDER BY views DESC NULLS LAST) END::INTEGER
                AS rank_{suffix}
        FROM (
            SELECT channel_key, sum(video_views)::BIGINT AS views
            FROM {_FACTS} SEMI JOIN dim_channel USING (channel_key)
            WHERE snapshot_date = {date_expr} GROUP BY 1))"""


RANK_MOVEMENT = f"""
SELECT channel_key, channel_name, views_then, views_now, rank_then, rank_now, rank_then - rank_now AS places_gained,
    bucket_then, bucket_now
FROM {_channel_ranks("DATE '2026-02-01'", "then")} FULL JOIN {_channel_ranks(REPORT_DAY, "now")} USING (channel_key)
JOIN dim_channel USING (channel_key)
"""

TRANSFER_GROUPS = f"""
WITH RECURSIVE owners AS (SELECT DISTINCT video_key, channel_key FROM {_FACTS}),
links AS (
    SELECT video_key, a.channel_key, b.channel_key AS other
    FROM owners a JOIN owners b USING (video_key) WHERE a.channel_key <> b.channel_key),
reach AS (
    SELECT channel_key, channel_key AS reached FROM owners
    UNION SELECT r.channel_key, other FROM reach r JOIN links l ON l.channel_key = reached)
SELECT channel_key, min(reached) AS group_key, count(*) AS group_size,
    (SELECT count(DISTINCT video_key) FROM links WHERE channel_key = r.channel_key) AS shared_videos
FROM reach r GROUP BY channel_key
"""

PARTNERSHIP_SCORECARD = f"""
SELECT *, CASE WHEN engagement_score IS NOT NULL
    THEN dense_rank() OVER (PARTITION BY size_bucket ORDER BY engagement_score DESC NULLS LAST)
    END::INTEGER AS bucket_rank
FROM (
    SELECT channel_key, channel_name, subscribers_count, {TOTAL_VIEWS}, max(published_at) AS last_published,
        {ENGAGEMENT} AS engagement_score, {RETENTION} AS retention_score, {size_bucket("total_views")} AS size_bucket
    FROM {VIDEO_FACTS} JOIN dim_channel USING (channel_key) GROUP BY 1, 2, 3
    HAVING subscribers_count >= 10000 AND total_views >= 10000 AND last_published > {RECENT_AFTER})
"""

TOP_VIDEOS = f"""
SELECT channel_key, video_id, title, video_views,
    (dense_rank() OVER (PARTITION BY channel_key ORDER BY video_views DESC))::INTEGER AS view_rank,
    video_views / nullif(sum(video_views) OVER (PARTITION BY channel_key), 0) AS views_share
FROM {VIDEO_FACTS} WHERE video_views IS NOT NULL QUALIFY view_rank <= 3
"""

PUBLISHING_CADENCE = f"""
SELECT channel_key, count(*) AS videos, count(*) FILTER (published_at > {RECENT_AFTER}) AS recent_videos,
    min(published_at) AS first_published, max(published_at) AS last_published,
    median(gap) / 86400e6 AS median_gap_days, max(gap) / 86400e6 AS longest_gap_days
FROM (
    SELECT *,
        epoch_us(published_at)
            - lag(epoch_us(published_at)) OVER (PARTITION BY channel_key ORDER BY published_at) AS gap
    FROM dim_video WHERE is_active)
GROUP BY channel_key
"""

VIEW_CONCENTRATION = f"""
WITH counted AS (
    SELECT *, sum(video_views) OVER (PARTITION BY channel_key ORDER BY video_views DESC, video_key) AS so_far,
        sum(video_views) OVER (PARTITION BY channel_key) AS total
    FROM {DAY_FACTS} WHERE video_views >= 0),
pairs AS (
    SELECT channel_key, sum(abs(a.video_views - b.video_views)) / 2 AS differences
    FROM counted a JOIN counted b USING (channel_key) GROUP BY 1)
SELECT channel_key, count(*) AS videos, {TOTAL_VIEWS}, max(video_views) / total_views AS top_share,
    1 + count(*) FILTER (5 * so_far < 4 * total) AS videos_for_80, any_value(differences) / videos / total_views AS gini
FROM counted JOIN pairs USING (channel_key) WHERE total > 0 GROUP BY channel_key
"""

BEST_FORMAT = f"""
SELECT *, coalesce(engagement_score = max(engagement_score) OVER (PARTITION BY channel_key), false) AS is_best
FROM (
    SELECT channel_key, {DURATION_BUCKET} AS duration_bucket, count(*) AS total_videos, {TOTAL_VIEWS},
        {ENGAGEMENT} AS engagement_score
    FROM {VIDEO_FACTS} GROUP BY 1, 2)
"""

SIZE_FORMAT_TOTALS = f"""
SELECT coalesce(size, 'all') AS size_bucket, coalesce(duration, 'all') AS duration_bucket,
    count(DISTINCT channel_key) AS channels, count(*) AS total_videos, {TOTAL_VIEWS}, {ENGAGEMENT} AS engagement_score
FROM (
    SELECT *, {size_bucket("sum(video_views) OVER (PARTITION BY channel_key)")} AS size, {DURATION_BUCKET} AS duration
    FROM {VIDEO_FACTS})
GROUP BY CUBE (size, duration) HAVING count(*) > 0
"""

SLOT_ENGAGEMENT = f"""
SELECT isodow(timezone('UTC', published_at))::INTEGER AS publish_weekday,
    hour(timezone('UTC', published_at))::INTEGER AS publish_hour, count(*) AS total_videos,
    count(DISTINCT channel_key) AS channels,
    {rounded_int_quotient("sum(video_views)", "count(video_views)")}::BIGINT AS avg_views, {ENGAGEMENT} AS engagement_score
FROM {VIDEO_FACTS} GROUP BY 1, 2
"""

# DuckDB lowercases per character, so apply Unicode's special casing for dotted capital I and final sigma explicitly.
_LOWER_TAG = r"lower(regexp_replace(replace(trim(tag, ' '), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"

TAG_TOTALS = f"""
WITH latest AS (
    SELECT video_id, tags, {parse_count_sql("view_count")} AS video_views, {parse_count_sql("like_count")} AS video_likes,
        {parse_count_sql("comment_count")} AS video_comments
    FROM {VIDEO_ITEMS} QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY request_id DESC, item_no DESC) = 1)
SELECT tag, count(*) AS videos, {TOTAL_VIEWS}, {ENGAGEMENT} AS engagement_score
FROM (SELECT DISTINCT * REPLACE ({_LOWER_TAG} AS tag) FROM (SELECT *, unnest(tags) AS tag FROM latest))
WHERE tag <> '' GROUP BY tag
"""

DAY_CHANGES = f"""
WITH seen AS (
    SELECT snapshot_date, video_id, list_sort(list(DISTINCT title)) AS titles,
        list_sort(list(DISTINCT duration_iso)) AS durations, list_sort(list(DISTINCT channel_id)) AS channels
    FROM {LATEST_RAW_RECORDS} GROUP BY ALL),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM seen) QUALIFY previous_date IS NOT NULL),
compared AS (
    SELECT snapshot_date, video_id, previous_date,
        CASE WHEN earlier.titles IS NULL THEN ['added'] WHEN later.titles IS NULL THEN ['removed'] ELSE [
            CASE WHEN earlier.titles IS DISTINCT FROM later.titles THEN 'title' END,
            CASE WHEN earlier.durations IS DISTINCT FROM later.durations THEN 'duration' END,
            CASE WHEN earlier.channels IS DISTINCT FROM later.channels THEN 'channel' END] END AS kinds
    FROM (SELECT * FROM steps JOIN seen USING (snapshot_date)) later
    FULL JOIN (
        SELECT steps.*, seen.* EXCLUDE (snapshot_date) FROM steps JOIN seen ON seen.snapshot_date = previous_date
    ) earlier USING (snapshot_date, previous_date, video_id))
SELECT * FROM (SELECT snapshot_date, video_id, unnest(kinds) AS change_kind, previous_date FROM compared)
WHERE change_kind IS NOT NULL
"""

TITLE_HISTORY = f"""
WITH titled AS (
    SELECT video_id, snapshot_date, max(title) AS title FROM {LATEST_RAW_RECORDS} WHERE title IS NOT NULL GROUP BY ALL),
versions AS (
    SELECT video_id, (row_number() OVER dated)::INTEGER AS version_no, title, snapshot_date AS valid_from,
        lead(snapshot_date) OVER dated AS valid_to
    FROM (
        SELECT * FROM titled
        QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY snapshot_date))
    WINDOW dated AS (PARTITION BY video_id ORDER BY snapshot_date))
SELECT *, (
    SELECT count(*) FROM titled
    WHERE video_id = v.video_id AND snapshot_date >= valid_from
        AND coalesce(snapshot_date < valid_to, true)) AS snapshots
FROM versions v
"""

SUBSCRIBER_GROWTH = f"""
WITH days AS (
    SELECT channel_id, snapshot_date, max(counted) AS subscribers, count(DISTINCT counted) > 1 AS is_ambiguous
    FROM (SELECT *, {parse_count_sql("subscribers_count")} AS counted FROM {LATEST_RAW_RECORDS})
    WHERE counted IS NOT NULL GROUP BY ALL)
SELECT d.*, p.snapshot_date AS previous_date, d.subscribers - p.subscribers AS subscribers_gained,
    CASE WHEN p.subscribers > 0 THEN subscribers_gained / p.subscribers END AS growth
FROM days d ASOF LEFT JOIN days p ON p.channel_id = d.channel_id AND d.snapshot_date > p.snapshot_date
"""

HEAVY_HITTER_CHANNELS = """
SELECT channel_id, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM raw_video_snapshots GROUP BY channel_id QUALIFY 200 * estimated_records >= total_records
"""

# Exact values for validating the approximate results.
EXACT_DISTINCT_COUNTS = """
SELECT snapshot_date, count(*) AS records, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
    (SELECT count(DISTINCT video_id) FROM raw_video_snapshots WHERE snapshot_date <= r.snapshot_date) AS videos_to_date
FROM raw_video_snapshots r GROUP BY snapshot_date
"""

SORTED_VIEWS = f"""
SELECT snapshot_date, {DURATION_BUCKET} AS duration_bucket, list(video_views ORDER BY video_views) AS views
FROM {_FACTS} JOIN dim_video USING (video_key) WHERE video_views IS NOT NULL GROUP BY ALL
"""
