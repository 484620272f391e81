"""Quality gates for staging, core and the marts. Pass a gate's report to `checks.enforce_checks` to block on failures.

Each gate accepts `bounds`: threshold overrides keyed by the check names used in the enforcement results, such as
`volume_ratio`, `dim_channel.min_subscribers_count` or `mart_channel_retention.max_retention_score`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.core.constraints import repeated
from viewledger.core.keys import key_maxima
from viewledger.core.summaries import summaries_by_date
from viewledger.quality.checks import Check, row_count, run_checks, override_thresholds
from viewledger.schemas import DIM_CHANNEL, DIM_VIDEO, FACTS, STAGING
from viewledger.session import create_small_dataframe
from viewledger.sources.folder import TableSource
from viewledger.sources.store import Store

# The day-over-day row count ratio must exceed this value; a larger drop suggests that channels failed to extract.
MIN_VOLUME_RATIO = 0.95
# Minimum subscriber count for a channel to be tracked.
MIN_SUBSCRIBERS = 10_000
# Minimum video count for a load to be considered complete.
MIN_VIDEOS = 15_000

# Fields the API returns for every video. Counters and subscriber counts are optional because owners can hide them.
REQUIRED_COLUMNS = (
    "video_id",
    "channel_id",
    "channel_name",
    "channel_start_date",
    "title",
    "published_at",
    "duration_iso",
)

# Inclusive (min, max) bounds per column, applied to every mart that has the column.
MART_BOUNDS = {
    "engagement_score": (0, 2),
    "avg_engagement_score": (0, 2),
    "retention_score": (0, 1),
    "likes_rate": (0, 1),
    "engagement_per_subscriber": (0, None),
    "channel_age_years": (0, None),
    "days_since_last_video": (0, None),
}

Thresholds = Mapping[str, float]
DEFAULT_THRESHOLDS: Thresholds = MappingProxyType({})

_COUNTER_MIN_METRICS = {
    f"min_{name}": f"min({name})"
    for name in ("video_views", "video_likes", "video_comments")
}
_COUNTER_EXCESS_METRICS = {
    "likes_exceed_views": "count_if(video_views > 0 AND video_likes > video_views)",
    "comments_exceed_views": "count_if(video_views > 0 AND video_comments > video_views)",
}
_DAILY_METRICS = {
    "fact_rows": "count(*)",
    **_COUNTER_MIN_METRICS,
    **_COUNTER_EXCESS_METRICS,
}
_PROFILE_COLUMNS = (*_DAILY_METRICS, "duplicate_keys")
_PROFILE_METADATA_KEY = "fact_profile_and_keys"


@dataclass(frozen=True)
class ExpectedSize:
    """Expected core row counts: one channel per distinct `channel_id` in `scope`, and at least `min_videos` videos."""

    scope: DataFrame
    min_videos: int = MIN_VIDEOS


def run_staging_gate(
    source: TableSource, run_date: date, bounds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check staging for volume, completeness and duplicates."""
    staged = source.read(STAGING)
    checks = [
        _volume_check(F.count("*"), _fact_row_count(source, run_date - timedelta(1))),
        *(
            Check(f"missing_{name}", f"count_if({name} IS NULL)", "=", 0)
            for name in REQUIRED_COLUMNS
        ),
        Check("duplicate_video_id", row_count(repeated(staged, "video_id")), "=", 0),
    ]
    return run_checks(staged, override_thresholds(checks, bounds))


def profile_facts(facts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the fact metrics used by the core gate, plus any `extra_aggregates`, with one row per date."""
    metrics = (F.expr(f"{sql} AS {name}") for name, sql in _DAILY_METRICS.items())
    daily_metrics = facts.groupBy("snapshot_date").agg(*metrics, *extra_aggregates)
    duplicates = (
        repeated(facts, "snapshot_date", "video_key").groupBy("snapshot_date").count()
    )
    return daily_metrics.join(
        duplicates.withColumnRenamed("count", "duplicate_keys"), "snapshot_date", "left"
    )


def fact_profile_by_date(warehouse: Store) -> dict[date, dict]:
    """Return `profile_facts` metrics and max keys per stored date, so merges and the core gate share one summary."""
    return summaries_by_date(
        warehouse,
        _PROFILE_METADATA_KEY,
        lambda facts: profile_facts(facts, *key_maxima()),
    )


def get_cached_fact_profile(warehouse: Store) -> DataFrame:
    """Return the warehouse's `profile_facts` metrics, reading only the dates written since they were last cached."""
    summaries = fact_profile_by_date(warehouse)
    rows = [
        (day, *(summary[name] for name in _PROFILE_COLUMNS))
        for day, summary in summaries.items()
    ]
    columns_ddl = ", ".join(f"{name} bigint" for name in _PROFILE_COLUMNS)
    return create_small_dataframe(
        warehouse.spark, rows, f"snapshot_date date, {columns_ddl}"
    )


def run_core_gate(
    source: TableSource,
    profile: DataFrame,
    run_date: date,
    expected_size: ExpectedSize | None = None,
    bounds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check both dimensions and the fact `profile` for all dates. Dimension size checks require `expected_size`."""
    audit_order_check = Check(
        "updated_before_loaded", "count_if(dwh_updated_at < dwh_loaded_at)", "=", 0
    )
    channel_checks = [
        Check("missing_channel_name", "count_if(channel_name IS NULL)", "=", 0),
        Check("min_subscribers_count", "min(subscribers_count)", ">=", MIN_SUBSCRIBERS),
        audit_order_check,
    ]
    video_checks = [
        Check("min_duration_seconds", "min(duration_seconds)", ">=", 0),
        audit_order_check,
    ]
    if expected_size:
        tracked_channel_count = row_count(
            expected_size.scope.select("channel_id").distinct()
        )
        channel_checks.insert(
            0, Check("row_count", "count(*)", "=", tracked_channel_count)
        )
        video_checks.insert(
            0, Check("row_count", "count(*)", ">=", expected_size.min_videos)
        )

    def count_rows_on(day: date) -> Column:
        return F.expr(
            f"coalesce(sum(fact_rows) FILTER (WHERE snapshot_date = DATE '{day}'), 0)"
        )

    fact_checks = [
        *(Check(name, f"min({name})", ">=", 0) for name in _COUNTER_MIN_METRICS),
        *(
            Check(name, f"coalesce(sum({name}), 0)", "=", 0)
            for name in _COUNTER_EXCESS_METRICS
        ),
        Check("duplicate_snapshot_key", "coalesce(sum(duplicate_keys), 0)", "=", 0),
        Check("rows_for_ds", count_rows_on(run_date), ">", 0),
        _volume_check(count_rows_on(run_date), count_rows_on(run_date - timedelta(1))),
    ]
    checks_by_table = {
        DIM_CHANNEL.name: (source.read(DIM_CHANNEL), channel_checks),
        DIM_VIDEO.name: (source.read(DIM_VIDEO), video_checks),
        FACTS.name: (profile, fact_checks),
    }
    return _check_tables("table_name", checks_by_table, bounds)


def run_marts_gate(
    marts: Mapping[str, DataFrame], bounds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check that every mart has rows and that its scores lie within their bounds."""

    def build_checks(columns: list[str]) -> list[Check]:
        checks = [Check("row_count", "count(*)", ">", 0)]
        for name in (column for column in columns if column in MART_BOUNDS):
            lower_bound, upper_bound = MART_BOUNDS[name]
            checks.append(Check(f"min_{name}", F.min(name), ">=", lower_bound))
            if upper_bound is not None:
                checks.append(Check(f"max_{name}", F.max(name), "<=", upper_bound))
        return checks

    return _check_tables(
        "mart",
        {name: (df, build_checks(df.columns)) for name, df in marts.items()},
        bounds,
    )


def _fact_row_count(source: TableSource, day: date) -> Column:
    """Count the day's fact rows. Use the profile only if already cached, since building it scans the full history."""
    if isinstance(source, Store) and source.note(_PROFILE_METADATA_KEY):
        return F.lit(fact_profile_by_date(source).get(day, {}).get("fact_rows", 0))
    return row_count(source.read(FACTS, [day]))


def _volume_check(current_count: Column, previous_count: Column) -> Check:
    """Build the day-over-day volume check. The ratio defaults to 1 if the previous day has no rows to compare with."""
    return Check(
        "volume_ratio",
        F.coalesce(F.try_divide(current_count, previous_count), F.lit(1)),
        ">",
        MIN_VOLUME_RATIO,
    )


def _check_tables(
    label_column: str,
    checks_by_table: Mapping[str, tuple[DataFrame, list[Check]]],
    bounds: Thresholds,
) -> DataFrame:
    reports = (
        run_checks(df, override_thresholds(checks, bounds, f"{name}.")).selectExpr(
            f"'{name}' AS {label_column}", "*"
        )
        for name, (df, checks) in checks_by_table.items()
    )
    return reduce(DataFrame.union, reports)
