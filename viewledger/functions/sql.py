"""Shared SQL fragments for the `sql` modules.

Each package's `sql` module holds DuckDB reference implementations of its queries over the same tables, written for
clarity rather than scale. Tests compare the Spark job results against them; the jobs themselves never use them.
"""

REPORT_DAY = "DATE '2026-02-28'"
RECENT_AFTER = "TIMESTAMPTZ '2026-01-29 00:00:00+00'"

DAY_FACTS = (
    f"(SELECT * FROM fct_video_daily_snapshot WHERE snapshot_date = {REPORT_DAY})"
)
VIDEO_FACTS = f"""(
    SELECT f.*, v.video_id, v.title, v.published_at, v.duration_seconds
    FROM {DAY_FACTS} f JOIN dim_video v USING (video_key))"""
LATEST_RAW_RECORDS = """(
    SELECT * FROM raw_video_snapshots QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY snapshot_date))"""

TOTAL_VIEWS = "sum(video_views)::BIGINT AS total_views"
TOTALS = f"""count(*) AS total_videos, {TOTAL_VIEWS},
    sum(video_likes)::BIGINT AS total_likes, sum(video_comments)::BIGINT AS total_comments"""

DURATION_BUCKET = """CASE WHEN duration_seconds < 180 THEN '0-3 min' WHEN duration_seconds < 420 THEN '3-7 min'
    WHEN duration_seconds < 900 THEN '7-15 min' WHEN duration_seconds < 1800 THEN '15-30 min' ELSE '30+ min' END"""


def size_bucket(views: str) -> str:
    return f"""CASE WHEN {views} < 1000000 THEN '< 1M views' WHEN {views} < 10000000 THEN '1M-10M views'
        WHEN {views} < 50000000 THEN '10M-50M views' ELSE '> 50M views' END"""


def rounded_int_quotient(numerator: str, denominator: str) -> str:
    """Build SQL for a quotient rounded half away from zero, using integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))))"


def thousandths(numerator: str, denominator: str) -> str:
    return rounded_int_quotient(f"1000 * ({numerator})::HUGEINT", denominator)


def ratio(numerator: str, denominator: str) -> str:
    return f"({thousandths(numerator, denominator)}::DOUBLE / 1000)"


ENGAGEMENT = ratio("sum(video_likes) + sum(video_comments)", "sum(video_views)")
RETENTION = ratio("sum(video_comments)", "sum(video_views)")


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def parse_count_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]{{1,18}} *') THEN trim({text})::BIGINT END"


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN try_cast({text} AS TIMESTAMPTZ) END"""


def parse_duration_sql(text: str) -> str:
    seconds_expr = " + ".join(
        f"{unit_seconds} * coalesce(try_cast(regexp_extract({text}, '([0-9]+){unit}', 1) AS DOUBLE), 0)"
        for unit, unit_seconds in (
            ("W", 604800),
            ("D", 86400),
            ("H", 3600),
            ("M", 60),
            ("S", 1),
        )
    )
    return rf"""CASE WHEN regexp_full_match({text}, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?')
        AND right({text}, 1) NOT IN ('P', 'T') THEN try_cast({seconds_expr} AS INTEGER) END"""


def parse_records_sql(records: str) -> str:
    """Build a subquery that adds typed columns to raw records and lists parse failures in `malformed_columns`."""
    parsed_columns = {
        "subscribers_count": ("subscribers", parse_count_sql("subscribers_count")),
        "channel_start_date": (
            "start_date",
            utc_date(parse_timestamp_sql("channel_start_date")),
        ),
        "published_at": ("published", parse_timestamp_sql("published_at")),
        "duration_iso": ("duration_seconds", parse_duration_sql("duration_iso")),
        "view_count": ("video_views", parse_count_sql("view_count")),
        "like_count": ("video_likes", parse_count_sql("like_count")),
        "comment_count": ("video_comments", parse_count_sql("comment_count")),
    }
    malformed_checks = ", ".join(
        f"CASE WHEN {raw_column} IS NOT NULL AND {alias} IS NULL THEN '{raw_column}' END"
        for raw_column, (alias, _) in parsed_columns.items()
    )
    return f"""(
        SELECT *, nullif(concat_ws(',', {malformed_checks}), '') AS malformed_columns
        FROM (SELECT *, {", ".join(f"{sql} AS {alias}" for alias, sql in parsed_columns.values())} FROM {records}))"""


VALID_CHANNEL_CONDITION = """(subscribers_count IS NULL) = (subscribers IS NULL)
    AND (channel_start_date IS NULL) = (start_date IS NULL)"""
