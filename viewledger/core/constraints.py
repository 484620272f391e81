"""Uniqueness and foreign key checks, needed because file-based tables do not enforce constraints.

Each rule is a single-row DataFrame with a `violations` count column.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from viewledger.errors import ConstraintViolation
from viewledger.staging.screening import VALIDATION_RULES
from viewledger.staging.values import TRUNCATED_CHANNEL_ID, TRUNCATED_VIDEO_ID


def repeated(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return duplicate keys with their row counts."""
    return df.groupBy(*key_cols).count().filter("count > 1")


def count_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Count the distinct keys that occur more than once."""
    return _count_violations(repeated(df, *key_cols))


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Count child rows with no matching key in the parent table."""
    # Pre-aggregate by key so that a channel with many rows does not skew the join.
    orphan_counts = (
        child_df.groupBy(join_key).count().join(parent_df, join_key, "left_anti")
    )
    return orphan_counts.selectExpr("coalesce(sum(count), 0) AS violations")


def star_schema_rules(
    dim_channel: DataFrame, dim_video: DataFrame, facts: DataFrame
) -> dict[str, DataFrame]:
    """Build the natural key uniqueness and foreign key rules for the star schema."""
    return {
        "video_channel_reference": count_orphans(dim_video, dim_channel, "channel_key"),
        "fact_channel_reference": count_orphans(facts, dim_channel, "channel_key"),
        "fact_video_reference": count_orphans(facts, dim_video, "video_key"),
        "channel_id_unique": count_duplicate_keys(dim_channel, "channel_id"),
        "video_id_unique": count_duplicate_keys(dim_video, "video_id"),
        "fact_key_unique": count_duplicate_keys(facts, "video_key", "snapshot_date"),
    }


def staging_rules(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rules that staged data must satisfy to be merged without filtering out invalid rows."""
    channels = staged_df.selectExpr(
        f"{TRUNCATED_CHANNEL_ID} AS channel_id",
        "channel_name",
        "subscribers_count",
        "channel_start_date",
    )
    return {
        "staged_required": _count_violations(
            staged_df.filter(VALIDATION_RULES["missing_required"])
        ),
        "staged_id_length": _count_violations(
            staged_df.filter(
                f"{VALIDATION_RULES['long_video_id']} OR {VALIDATION_RULES['long_channel_id']}"
            )
        ),
        "staged_video_once": count_duplicate_keys(
            staged_df.selectExpr(f"{TRUNCATED_VIDEO_ID} AS video_id"), "video_id"
        ),
        "staged_channel_once": count_duplicate_keys(channels.distinct(), "channel_id"),
    }


def violation_report(rules: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule with the columns `rule`, `violations` and `passed`."""
    count_dfs = (
        count_df.selectExpr(f"'{rule}' AS rule", "violations")
        for rule, count_df in rules.items()
    )
    return reduce(DataFrame.union, count_dfs).selectExpr(
        "*", "violations = 0 AS passed"
    )


def enforce_constraints(rules: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintViolation` if any rule fails, listing all failed rules."""
    if failed_rules := [
        f"{row.rule} ({row.violations})"
        for row in violation_report(rules).collect()
        if not row.passed
    ]:
        raise ConstraintViolation(f"broken constraints: {', '.join(failed_rules)}")


def _count_violations(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS violations")
