"""DuckDB SQL equivalents of the quality reports. The SQL for the mart checks is defined alongside the marts."""

from viewledger.core.sql import MERGED_CHANNELS, mergeable_videos
from viewledger.functions.sql import (
    DAY_FACTS,
    REPORT_DAY,
    parse_duration_sql,
    parse_records_sql,
    utc_date,
)

_FACTS = "fct_video_daily_snapshot"


def _check_sql(label_columns: str, query: str, condition: str) -> str:
    return f"SELECT {label_columns}, value, coalesce(value {condition}, false) AS passed FROM (SELECT ({query})::DOUBLE AS value)"


def _volume_ratio_sql(relation: str, previous_day: str) -> str:
    previous_count = (
        f"(SELECT count(*) FROM {_FACTS} WHERE snapshot_date = {previous_day})"
    )
    return f"SELECT CASE WHEN {previous_count} = 0 THEN 1 ELSE count(*) / {previous_count} END FROM {relation}"


def _duplicate_count_sql(relation: str, key: str) -> str:
    return f"SELECT count(*) FROM (SELECT 1 FROM {relation} GROUP BY {key} HAVING count(*) > 1)"


_REQUIRED_COLUMNS = (
    "video_id",
    "channel_id",
    "channel_name",
    "channel_start_date",
    "title",
    "published_at",
    "duration_iso",
)

STAGING_CHECKS = " UNION ALL ".join(
    _check_sql(f"'{name}' AS check_name", query, condition)
    for name, query, condition in (
        ("volume_ratio", _volume_ratio_sql("stg_video_snapshot", REPORT_DAY), "> 0.95"),
        *(
            (
                f"missing_{name}",
                f"SELECT count(*) - count({name}) FROM stg_video_snapshot",
                "= 0",
            )
            for name in _REQUIRED_COLUMNS
        ),
        (
            "duplicate_video_id",
            _duplicate_count_sql("stg_video_snapshot", "video_id"),
            "= 0",
        ),
    )
)

_UPDATED_BEFORE_LOADED = "count(*) FILTER (dwh_updated_at < dwh_loaded_at)"

CORE_CHECKS = " UNION ALL ".join(
    _check_sql(
        f"'{table}' AS table_name, '{name}' AS check_name",
        query.replace("$table", table),
        condition,
    )
    for table, name, query, condition in (
        (
            "dim_channel",
            "row_count",
            "SELECT count(*) FROM $table",
            "= (SELECT count(DISTINCT channel_id) FROM channel_scope)",
        ),
        (
            "dim_channel",
            "missing_channel_name",
            "SELECT count(*) - count(channel_name) FROM $table",
            "= 0",
        ),
        (
            "dim_channel",
            "min_subscribers_count",
            "SELECT min(subscribers_count) FROM $table",
            ">= 10000",
        ),
        (
            "dim_channel",
            "updated_before_loaded",
            f"SELECT {_UPDATED_BEFORE_LOADED} FROM $table",
            "= 0",
        ),
        ("dim_video", "row_count", "SELECT count(*) FROM $table", ">= 15000"),
        (
            "dim_video",
            "min_duration_seconds",
            "SELECT min(duration_seconds) FROM $table",
            ">= 0",
        ),
        (
            "dim_video",
            "updated_before_loaded",
            f"SELECT {_UPDATED_BEFORE_LOADED} FROM $table",
            "= 0",
        ),
        *(
            (
                _FACTS,
                f"min_video_{counter}",
                f"SELECT min(video_{counter}) FROM $table",
                ">= 0",
            )
            for counter in ("views", "likes", "comments")
        ),
        *(
            (
                _FACTS,
                f"{counter}_exceed_views",
                f"SELECT count(*) FILTER (video_views BETWEEN 1 AND video_{counter} - 1) FROM $table",
                "= 0",
            )
            for counter in ("likes", "comments")
        ),
        (
            _FACTS,
            "duplicate_snapshot_key",
            _duplicate_count_sql("$table", "video_key, snapshot_date"),
            "= 0",
        ),
        (_FACTS, "rows_for_ds", f"SELECT count(*) FROM {DAY_FACTS}", "> 0"),
        (
            _FACTS,
            "volume_ratio",
            _volume_ratio_sql(DAY_FACTS, f"{REPORT_DAY} - 1"),
            "> 0.95",
        ),
    )
)


def _all_metrics_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, 'row_count' AS metric, NULL AS column_name, count(*)::DOUBLE AS value FROM {table}
    UNION ALL
    SELECT '{table}', metric, column_name,
        CASE metric WHEN 'missing_count' THEN coalesce(sum(copies) FILTER (cell IS NULL), 0)
            WHEN 'duplicate_count' THEN count(cell) FILTER (copies > 1)
            WHEN 'min' THEN min(try_cast(cell AS BIGINT)) ELSE max(try_cast(cell AS BIGINT)) END
    FROM (
        SELECT column_name, column_type, unnest(['missing_count', 'duplicate_count', 'min', 'max']) AS metric
        FROM (DESCRIBE {table}))
    LEFT JOIN (
        SELECT column_name, cell, count(*) AS copies
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        GROUP BY ALL) USING (column_name)
    WHERE metric LIKE '%count' OR column_type IN ('INTEGER', 'BIGINT')
    GROUP BY metric, column_name"""


DECLARED_CHECKS = f"""
WITH metrics AS ({" UNION ALL ".join(map(_all_metrics_sql, ("stg_video_snapshot", "dim_channel", "dim_video", _FACTS)))})
SELECT rule_id, value,
    CASE WHEN m.metric IS NULL THEN 'error'
        WHEN value < threshold AND comparison IN ('<', '<=') OR value > threshold AND comparison IN ('>', '>=')
            OR value = threshold AND comparison IN ('=', '<=', '>=') THEN 'pass'
        ELSE 'fail' END AS outcome
FROM quality_rules r LEFT JOIN metrics m
    ON m.table_name = r.table_name AND m.metric = r.metric AND (r.metric = 'row_count' OR m.column_name = r.column_name)
    AND comparison IN ('=', '<', '<=', '>', '>=') AND NOT isnan(threshold)
"""

_LOAD_CHECKS = " UNION ALL ".join(
    _check_sql(f"'{name}' AS check_name", query, condition)
    for name, query, condition in (
        (
            "active_without_fact",
            f"SELECT count(*) FROM dim_video ANTI JOIN {DAY_FACTS} USING (video_key) WHERE is_active",
            "= 0",
        ),
        (
            "late_facts",
            f"SELECT count(*) FROM {_FACTS} WHERE {utc_date('dwh_loaded_at')} > snapshot_date",
            "= 0",
        ),
        (
            "facts_before_publication",
            f"""SELECT count(*) FROM {_FACTS} JOIN dim_video USING (video_key)
                WHERE snapshot_date < {utc_date("published_at")}""",
            "= 0",
        ),
        (
            "null_views_share",
            f"SELECT avg((video_views IS NULL)::INTEGER) FROM {DAY_FACTS}",
            "< 0.01",
        ),
    )
)

LOAD_CHECKS = f"""
SELECT check_name, value, CASE WHEN passed THEN 'pass' ELSE 'fail' END AS outcome FROM ({_LOAD_CHECKS})
UNION ALL SELECT 'broken_query', NULL, 'error'
"""

VOLUME_HISTORY = f"""
WITH days AS (
    SELECT snapshot_date, count(video_key) AS fact_rows, count(DISTINCT channel_key) AS channels,
        count(*) FILTER ({utc_date("dwh_loaded_at")} > snapshot_date) AS late_rows
    FROM (
        SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
        FROM {_FACTS})
    LEFT JOIN {_FACTS} USING (snapshot_date) GROUP BY ALL)
SELECT *, CASE WHEN fact_rows = 0 THEN 'missing' WHEN volume_ratio <= 0.95 THEN 'short' ELSE 'ok' END AS status
FROM (
    SELECT *, coalesce(fact_rows / nullif(lag(fact_rows) OVER (ORDER BY snapshot_date), 0), 1) AS volume_ratio
    FROM days)
"""

COUNTER_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT snapshot_date, extracted_at, video_id, channel_id, '{rule}' AS rule,
        video_views AS views, video_likes AS likes, video_comments AS comments
    FROM {parse_records_sql("raw_video_snapshots")} WHERE {condition}"""
    for rule, condition in (
        *(
            (f"negative_{counter}", f"video_{counter} < 0")
            for counter in ("views", "likes", "comments")
        ),
        ("likes_exceed_views", "video_views BETWEEN 1 AND video_likes - 1"),
        ("comments_exceed_views", "video_views BETWEEN 1 AND video_comments - 1"),
    )
)

COUNTER_REGRESSIONS = f"""
SELECT video_key, snapshot_date, counter, channel_key, lag(snapshot_date) OVER earlier AS previous_date,
    lag(value) OVER earlier AS previous_value, value, lag(value) OVER earlier - value AS decrease
FROM {_FACTS}
UNPIVOT (value FOR counter IN (video_views AS 'views', video_likes AS 'likes', video_comments AS 'comments'))
WINDOW earlier AS (PARTITION BY video_key, counter ORDER BY snapshot_date)
QUALIFY decrease > 0
"""

ABSENT_VIDEOS = f"""
SELECT channel_key, channel_id, active_videos, absent_videos, absent_videos / active_videos AS absent_share,
    NOT EXISTS (SELECT 1 FROM stg_video_snapshot s WHERE s.channel_id = c.channel_id) AS channel_missing
FROM (
    SELECT channel_key, count(*) AS active_videos, count(*) FILTER (video_id NOT IN (
        SELECT video_id FROM stg_video_snapshot WHERE {parse_duration_sql("duration_iso")} > 0)) AS absent_videos
    FROM dim_video WHERE is_active GROUP BY channel_key)
LEFT JOIN dim_channel c USING (channel_key) WHERE absent_videos > 0
"""

_INCOMING_VIDEOS = f"(SELECT * REPLACE (video_id[:11] AS video_id) FROM {mergeable_videos(f'({MERGED_CHANNELS})')})"
VIDEO_CHANGES = " UNION ALL ".join(
    f"""SELECT video_id, s.channel_id, '{change_type}' AS change,
        v.{column}::VARCHAR AS stored, s.{column}::VARCHAR AS staged
    FROM {_INCOMING_VIDEOS} s LEFT JOIN (FROM dim_video LEFT JOIN dim_channel USING (channel_key)) v USING (video_id)
    WHERE {condition}"""
    for change_type, column, condition in (
        ("new", "title", "video_key IS NULL"),
        ("returning", "title", "NOT is_active"),
        ("retitled", "title", "s.title <> v.title"),
        (
            "recut",
            "duration_seconds",
            "video_key IS NOT NULL AND s.duration_seconds IS DISTINCT FROM v.duration_seconds",
        ),
        (
            "moved",
            "channel_id",
            "video_key IS NOT NULL AND s.channel_id IS DISTINCT FROM v.channel_id",
        ),
    )
)

_COUNTER_SUMS = ", ".join(
    f"(SELECT sum(video_{counter})::BIGINT FROM {relation} WHERE snapshot_date = day) AS {side}_{counter}"
    for counter in ("views", "likes", "comments")
    for side, relation in (("raw", "loadable"), ("fact", _FACTS))
)
RECONCILED_DATES = f"""
WITH files AS (FROM raw_video_history QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY snapshot_date)),
loadable AS (
    FROM {parse_records_sql("(SELECT DISTINCT * FROM files)")}
    WHERE malformed_columns IS NULL AND duration_seconds > 0 AND length(channel_id) <= 24
        AND title IS NOT NULL AND published_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, video_id[:11]) = 1 AND length(video_id) <= 11),
matched AS (
    SELECT snapshot_date,
        [r.video_views, r.video_likes, r.video_comments]::VARCHAR
            <> [f.video_views, f.video_likes, f.video_comments]::VARCHAR AS differs
    FROM {_FACTS} f JOIN dim_video USING (video_key) JOIN loadable r USING (snapshot_date, video_id)),
counted AS (
    SELECT day AS snapshot_date,
        (SELECT count(*) FROM files WHERE snapshot_date = day) AS raw_rows,
        (SELECT count(*) FROM loadable WHERE snapshot_date = day) AS loadable_rows,
        (SELECT count(*) FROM {_FACTS} WHERE snapshot_date = day) AS fact_rows,
        {_COUNTER_SUMS},
        (SELECT count(*) FROM matched WHERE snapshot_date = day) AS pairs,
        (SELECT count(*) FROM matched WHERE snapshot_date = day AND differs) AS differing
    FROM (SELECT snapshot_date AS day FROM files UNION SELECT snapshot_date FROM {_FACTS}))
SELECT * EXCLUDE (pairs, differing), loadable_rows - pairs AS missing_facts, fact_rows - pairs AS extra_facts,
    differing AS differing_facts,
    CASE WHEN raw_rows = 0 THEN 'no_raw' WHEN fact_rows = 0 THEN 'not_loaded'
        WHEN missing_facts + extra_facts + differing_facts > 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM counted
"""

MISSING_CHANNELS = f"""
WITH missing AS (
    SELECT channel_id, channel_key, channel_name,
        (SELECT max(snapshot_date) FROM {_FACTS} WHERE channel_key = c.channel_key) AS last_snapshot_date
    FROM (SELECT channel_id FROM channel_scope EXCEPT SELECT channel_id FROM stg_video_snapshot)
    LEFT JOIN dim_channel c USING (channel_id))
SELECT channel_id, channel_key IS NOT NULL AS known, channel_name, last_snapshot_date,
    (SELECT count(*) FROM {_FACTS} WHERE channel_key = m.channel_key AND snapshot_date = last_snapshot_date)
        AS last_videos
FROM missing m
"""

ATTRIBUTION_DRIFT = f"""
SELECT video_key, f.channel_key AS fact_channel_key, video_id, v.channel_key AS dim_channel_key,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshots,
    last(video_views ORDER BY snapshot_date) AS last_views
FROM {_FACTS} f JOIN dim_video v USING (video_key) WHERE f.channel_key <> v.channel_key GROUP BY ALL
"""
