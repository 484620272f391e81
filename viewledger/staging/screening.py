"""Deduplicate and validate staged rows before loading them into core.

Validated rows are distinct and include the raw strings, the parsed values, the number of staged `copies` and a
rejection `reason`, which is null for valid rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.lookup import fits_broadcast, lookup_join
from viewledger.schemas import (
    CHANNEL_COLUMNS,
    CHANNEL_ID_LENGTH,
    RECORD_COLUMNS,
    VIDEO_ID_LENGTH,
)
from viewledger.sources.scratch import ScratchSpace
from viewledger.staging.values import (
    CONVERSIONS,
    TRUNCATED_CHANNEL_ID,
    TRUNCATED_VIDEO_ID,
    with_parsed_values,
)

VALIDATION_RULES = {
    "malformed": "malformed_columns IS NOT NULL",
    "malformed_channel": "malformed_columns IS NOT NULL",
    "no_duration": "coalesce(duration_seconds, 0) = 0",
    "unknown_channel": "channel_key IS NULL",
    "long_channel_id": f"length(channel_id) > {CHANNEL_ID_LENGTH}",
    "long_video_id": f"length(video_id) > {VIDEO_ID_LENGTH}",
    "missing_required": "title IS NULL OR published_at IS NULL",
}

# Neither reason indicates bad data: live and upcoming videos have no duration, and loading a video needs its channel.
IS_QUARANTINED = "reason NOT IN ('no_duration', 'unknown_channel')"


@dataclass(frozen=True)
class DuplicateKeys:
    """The keys shared by multiple records (`identities`) and the number of such keys (`count`)."""

    identities: DataFrame
    count: int


def find_duplicate_keys(
    records_df: DataFrame, key_expr: str, scratch: ScratchSpace
) -> DuplicateKeys:
    """Find values of the SQL expression `key_expr` that occur more than once. Only the keys are shuffled."""
    key_counts_df = (
        records_df.selectExpr(f"{key_expr} AS _identity").groupBy("_identity").count()
    )
    duplicate_keys_df, metrics = scratch.keep_measured(
        key_counts_df.filter("count > 1"), {"ids": "count(*)"}
    )
    return DuplicateKeys(duplicate_keys_df, metrics["ids"])


def get_staged_channels(staged_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the distinct channel attributes and their `copies` counts using a single scan of staging."""
    return scratch.keep(_deduplicate_with_counts(staged_df.select(*CHANNEL_COLUMNS)))


def validate_channels(channels_df: DataFrame) -> DataFrame:
    """Validate the output of `get_staged_channels`, rejecting all rows of a channel with conflicting attributes."""
    keyed_df = channels_df.selectExpr("*", f"{TRUNCATED_CHANNEL_ID} AS _identity")
    parsed_df = with_parsed_values(keyed_df, "subscribers_count", "channel_start_date")
    attrs_expr = "struct(channel_name, subscribers, start_date)"
    return _flag_conflicts(
        _with_rejection_reason(parsed_df, "malformed_channel"),
        keyed_df,
        "channel_conflict",
        f"min({attrs_expr}) <> max({attrs_expr})",
    )


def validate_videos(
    staged_df: DataFrame,
    dim_channel: DataFrame,
    scratch: ScratchSpace,
    duplicate_keys: DuplicateKeys | None = None,
) -> DataFrame:
    """Validate staged rows and add `channel_key`. A video's conflicting rows are all rejected: none is authoritative.

    Pass `duplicate_keys` if the duplicates among the truncated video IDs have already been computed.
    """
    channel_keys_df = dim_channel.select("channel_id", "channel_key")

    def validate(rows: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            rows,
            channel_keys_df,
            "channel_id",
            "left",
            spread_by=RECORD_COLUMNS,
            counted_in=staged_df,
        )
        return _with_rejection_reason(
            with_parsed_values(joined_df),
            "malformed",
            "no_duration",
            "unknown_channel",
            "missing_required",
        )

    return _deduplicate_and_validate(
        staged_df, TRUNCATED_VIDEO_ID, validate, scratch, duplicate_keys
    )


def validate_archive(records_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Validate multiple snapshot dates for a bulk load. A conflict rejects a video only for the affected date."""

    def validate(rows: DataFrame) -> DataFrame:
        rules = (
            "malformed",
            "no_duration",
            "long_channel_id",
            "missing_required",
            "long_video_id",
        )
        return _with_rejection_reason(with_parsed_values(rows), *rules)

    snapshots_df = records_df.selectExpr(*RECORD_COLUMNS, "snapshot_date")
    return _deduplicate_and_validate(
        snapshots_df,
        "concat(unix_date(snapshot_date), ' ', video_id)",
        validate,
        scratch,
    )


def get_loadable_records(records_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the distinct, parsed records that pass the `get_rejected_rows` checks, applied per snapshot date."""
    snapshots_df = records_df.selectExpr(*RECORD_COLUMNS, "snapshot_date")
    validated_df = _deduplicate_and_validate(
        snapshots_df,
        f"concat(unix_date(snapshot_date), ' ', {TRUNCATED_VIDEO_ID})",
        _validate_without_core,
        scratch,
    )
    return validated_df.filter(
        f"reason IS NULL AND NOT {VALIDATION_RULES['long_video_id']}"
    )


def get_rejected_rows(staged_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the raw staged rows that can't be loaded as facts regardless of core's state, with `reason` and `copies`."""
    # An overlong ID can still conflict on its truncated key in the video dimension, but never matches in the fact join.
    reason_expr = f"coalesce(reason, IF({VALIDATION_RULES['long_video_id']}, 'long_video_id', NULL)) AS reason"
    validated_df = _deduplicate_and_validate(
        staged_df, TRUNCATED_VIDEO_ID, _validate_without_core, scratch
    )
    return validated_df.selectExpr(*RECORD_COLUMNS, reason_expr, "copies").filter(
        "reason IS NOT NULL"
    )


def clear_valid_raw_text(validated_df: DataFrame) -> DataFrame:
    """Null out the raw strings behind parsed values to reduce write size. Rejected rows keep theirs."""
    return validated_df.withColumns(
        {
            raw_col: F.expr(f"IF(reason IS NULL, NULL, {raw_col})")
            for raw_col in CONVERSIONS
            if raw_col in validated_df.columns
        }
    )


def _deduplicate_and_validate(
    records_df: DataFrame,
    key_expr: str,
    validate: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
    duplicate_keys: DuplicateKeys | None = None,
) -> DataFrame:
    """Deduplicate records and set `reason` using `validate`, or to 'conflict' if otherwise valid rows share a key.

    Only duplicate keys can have copies or conflicts, and they are usually rare. The keys are therefore shuffled on
    their own first, and if the duplicate keys are small enough to broadcast, all other records avoid the shuffle.
    """
    keyed_df = records_df.selectExpr("*", f"{key_expr} AS _identity")

    def validate_unique(df: DataFrame) -> DataFrame:
        return validate(df.selectExpr(*records_df.columns, "1L AS copies"))

    def validate_with_dedup(df: DataFrame) -> DataFrame:
        return _flag_conflicts(
            validate(_deduplicate_with_counts(df)), keyed_df, "conflict", "count(*) > 1"
        )

    duplicate_keys = duplicate_keys or find_duplicate_keys(
        records_df, key_expr, scratch
    )
    duplicate_keys_df = duplicate_keys.identities
    if not duplicate_keys.count:
        return validate_unique(keyed_df)
    if not fits_broadcast(duplicate_keys_df):
        return validate_with_dedup(keyed_df)
    return validate_unique(
        keyed_df.join(duplicate_keys_df, "_identity", "left_anti")
    ).unionByName(
        validate_with_dedup(keyed_df.join(duplicate_keys_df, "_identity", "left_semi"))
    )


def _validate_without_core(rows: DataFrame) -> DataFrame:
    return _with_rejection_reason(
        with_parsed_values(rows),
        "malformed",
        "no_duration",
        "long_channel_id",
        "missing_required",
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _with_rejection_reason(rows: DataFrame, *rules: str) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {VALIDATION_RULES[rule]} THEN '{rule}'" for rule in rules
    )
    return rows.selectExpr("*", f"CASE {when_clauses} END AS reason")


def _flag_conflicts(
    validated_df: DataFrame, records_df: DataFrame, reason: str, conflict_expr: str
) -> DataFrame:
    """Set `reason` on the valid rows of each `_identity` for which the aggregate `conflict_expr` is true."""
    conflicts_df = (
        validated_df.filter("reason IS NULL")
        .groupBy("_identity")
        .agg(F.expr(f"{conflict_expr} AS _conflict"))
    )
    flagged_df = lookup_join(
        validated_df,
        conflicts_df.filter("_conflict"),
        "_identity",
        "left",
        spread_by=records_df.columns,
        counted_in=records_df,
    )
    return flagged_df.selectExpr(
        "* EXCEPT (_identity, _conflict, reason)",
        f"coalesce(reason, IF(_conflict, '{reason}', NULL)) AS reason",
    )
