"""Parse raw string columns into typed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.parsing import (
    parse_count,
    parse_duration,
    parse_instant,
    parse_instant_date,
)
from viewledger.schemas import CHANNEL_ID_LENGTH, VIDEO_ID_LENGTH

# Maps each parseable raw column, in table order, to its parsed column name and parser.
CONVERSIONS = {
    "subscribers_count": ("subscribers", parse_count),
    "channel_start_date": ("start_date", parse_instant_date),
    "published_at": ("published", parse_instant),
    "duration_iso": ("duration_seconds", parse_duration),
    "view_count": ("views", parse_count),
    "like_count": ("likes", parse_count),
    "comment_count": ("comments", parse_count),
}
COUNTER_COLUMNS = ("view_count", "like_count", "comment_count")

TRUNCATED_VIDEO_ID = f"left(video_id, {VIDEO_ID_LENGTH})"
TRUNCATED_CHANNEL_ID = f"left(channel_id, {CHANNEL_ID_LENGTH})"


def with_parsed_values(records_df: DataFrame, *raw_columns: str) -> DataFrame:
    """Add parsed values for `raw_columns` (default: all columns in `CONVERSIONS`), keeping the raw strings.

    Malformed values parse to null and their columns are listed in `malformed_columns`, which is otherwise null.
    """
    conversions = {
        raw_col: CONVERSIONS[raw_col] for raw_col in raw_columns or CONVERSIONS
    }
    parsed_struct = F.struct(
        *(parse(raw_col) for raw_col, (_, parse) in conversions.items())
    )
    malformed_conditions = {
        raw_col: f"{raw_col} IS NOT NULL AND {parsed_col} IS NULL"
        for raw_col, (parsed_col, _) in conversions.items()
    }
    malformed_names_sql = ", ".join(
        f"IF({condition}, '{raw_col}', NULL)"
        for raw_col, condition in malformed_conditions.items()
    )
    # Using a generator stops the optimizer from inlining the regexes into every filter on a parsed value.
    parsed_df = records_df.select(
        "*",
        F.inline(F.array(parsed_struct)).alias(
            *(parsed_col for parsed_col, _ in conversions.values())
        ),
    )
    return parsed_df.selectExpr(
        "*",
        f"IF({' OR '.join(malformed_conditions.values())}, concat_ws(',', {malformed_names_sql}), NULL) AS malformed_columns",
    )


def to_typed_records(records_df: DataFrame) -> DataFrame:
    """Convert records to core types, truncating IDs and listing any columns that failed to parse."""
    return with_parsed_values(records_df).selectExpr(
        f"{TRUNCATED_VIDEO_ID} AS video_id",
        f"{TRUNCATED_CHANNEL_ID} AS channel_id",
        "channel_name",
        "subscribers AS subscribers_count",
        "start_date AS channel_start_date",
        "title",
        "published AS published_at",
        "duration_seconds",
        "views AS view_count",
        "likes AS like_count",
        "comments AS comment_count",
        "malformed_columns",
        "coalesce(duration_seconds > 0, false) AS has_duration",
    )
