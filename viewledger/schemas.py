"""Schema definitions for the input, staging and core tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.functions.dates import timestamp_literal

AUDIT_COLUMNS = ("dwh_loaded_at", "dwh_updated_at")

# Platform ID lengths. Longer IDs are truncated in the dimension tables.
VIDEO_ID_LENGTH = 11
CHANNEL_ID_LENGTH = 24


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns (name to SQL type) and layout. A `dated` table is partitioned by `snapshot_date`."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    dated: bool = False
    format: str = "parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, run_time: datetime | None = None) -> DataFrame:
        """Select, order and cast columns to match the table schema.

        As in a database insert, a missing column gets its default (the run time for audit columns, otherwise the
        declared default or null), while explicit nulls are preserved.
        """
        column_exprs = dict(self.defaults)
        if run_time is not None:
            column_exprs |= dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_time))
        column_exprs |= {name: name for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        return self.conform(spark.range(0).limit(0))


CHANNEL_SCOPE = Table(
    "channel_scope",
    {"channel_id": "string", "channel_name": "string"},
    required=("channel_id",),
)

# A request's final attempt, plus the statuses of earlier attempts (null for logs without `retried_statuses`).
_RESPONSE_SCHEMA = {
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
    "retried_statuses": "array<int>",
}

CHANNEL_PAGES = Table(
    "api_channel_pages",
    {"fetch_id": "bigint", "channel_id": "string", **_RESPONSE_SCHEMA},
    required=("fetch_id", "channel_id", "fetched_at"),
)
PLAYLIST_PAGES = Table(
    "api_playlist_pages",
    {
        "request_id": "bigint",
        "fetch_id": "bigint",
        "playlist_id": "string",
        "page_token": "string",
        **_RESPONSE_SCHEMA,
    },
    required=("request_id", "fetch_id", "playlist_id", "fetched_at"),
)
VIDEO_PAGES = Table(
    "api_video_pages",
    {"request_id": "bigint", "fetch_id": "bigint", **_RESPONSE_SCHEMA},
    required=("request_id", "fetch_id", "fetched_at"),
)
PAGE_TABLES = (CHANNEL_PAGES, PLAYLIST_PAGES, VIDEO_PAGES)
# Maps each endpoint to its table and the column that uniquely identifies a request.
ENDPOINTS = {
    "channels": (CHANNEL_PAGES, "fetch_id"),
    "playlists": (PLAYLIST_PAGES, "request_id"),
    "videos": (VIDEO_PAGES, "request_id"),
}

# A record is one video with its channel's attributes. All columns are strings so API changes can't break a load.
RECORD_COLUMNS = (
    "video_id",
    "channel_id",
    "channel_name",
    "subscribers_count",
    "channel_start_date",
    "title",
    "published_at",
    "duration_iso",
    "view_count",
    "like_count",
    "comment_count",
)
CHANNEL_COLUMNS = (
    "channel_id",
    "channel_name",
    "subscribers_count",
    "channel_start_date",
)
_RECORD_SCHEMA = dict.fromkeys(RECORD_COLUMNS, "string")

# The full extraction history. These two columns together identify a row's source file.
FILE_COLUMNS = ("snapshot_date", "extracted_at")
EXTRACTS = Table(
    "raw_video_snapshots",
    {**_RECORD_SCHEMA, "snapshot_date": "date", "extracted_at": "timestamp"},
    required=("video_id", "channel_id", "snapshot_date", "extracted_at"),
    dated=True,
)
# Same schema, for historical dates already loaded into core.
LOADED_EXTRACTS = replace(EXTRACTS, name="raw_video_history")
RAW_RECORDS = Table(
    "raw_records",
    {**_RECORD_SCHEMA, "snapshot_date": "date"},
    dated=True,
    format="json",
)
STAGING = Table(
    "stg_video_snapshot", _RECORD_SCHEMA, required=("video_id", "channel_id")
)
QUARANTINE = Table(
    "quarantine",
    {**_RECORD_SCHEMA, "reason": "string", "copies": "bigint", "snapshot_date": "date"},
    dated=True,
)

DIM_CHANNEL = Table(
    "dim_channel",
    {
        "channel_key": "bigint",
        "channel_id": "string",
        "channel_name": "string",
        "subscribers_count": "bigint",
        "channel_start_date": "date",
        "dwh_loaded_at": "timestamp",
        "dwh_updated_at": "timestamp",
    },
    required=("channel_key", "channel_id"),
)
DIM_VIDEO = Table(
    "dim_video",
    {
        "video_key": "bigint",
        "video_id": "string",
        "channel_key": "bigint",
        "title": "string",
        "published_at": "timestamp",
        "duration_seconds": "int",
        "is_active": "boolean",
        "deleted_at": "timestamp",
        "dwh_loaded_at": "timestamp",
        "dwh_updated_at": "timestamp",
    },
    required=(
        "video_key",
        "video_id",
        "channel_key",
        "title",
        "published_at",
        "is_active",
    ),
    defaults={"is_active": "true"},
)
FACTS = Table(
    "fct_video_daily_snapshot",
    {
        "video_key": "bigint",
        "channel_key": "bigint",
        "snapshot_date": "date",
        "video_views": "bigint",
        "video_likes": "bigint",
        "video_comments": "bigint",
        "dwh_loaded_at": "timestamp",
    },
    required=("video_key", "channel_key", "snapshot_date", "dwh_loaded_at"),
    dated=True,
)
CORE_TABLES = (DIM_CHANNEL, DIM_VIDEO, FACTS)
WAREHOUSE_TABLES = (STAGING, *CORE_TABLES)

QUALITY_RULES = Table(
    "quality_rules",
    {
        "rule_id": "bigint",
        "table_name": "string",
        "metric": "string",
        "column_name": "string",
        "comparison": "string",
        "threshold": "double",
    },
    required=("rule_id",),
)
# Rules passed to a run can have an optional name, which replaces the ID in the check results.
NAMED_RULES = replace(
    QUALITY_RULES, columns={**QUALITY_RULES.columns, "rule_name": "string"}
)
