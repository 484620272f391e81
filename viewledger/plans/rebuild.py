"""Rebuild the core layer from the entire raw archive in one pass, rather than one run per date as in a backfill."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.core.constraints import (
    enforce_constraints,
    count_duplicate_keys,
    star_schema_rules,
)
from viewledger.functions.dates import DAILY_RUN_TIME
from viewledger.operators.keys import assign_keys
from viewledger.operators.lookup import lookup_join
from viewledger.operators.run_dates import build_run_calendar
from viewledger.schemas import DIM_CHANNEL, DIM_VIDEO, FACTS, QUARANTINE
from viewledger.session import run_concurrently
from viewledger.sources.scratch import ScratchSpace
from viewledger.sources.store import Store
from viewledger.staging.screening import clear_valid_raw_text, validate_archive


def rebuild_core(records: DataFrame, warehouse: Store) -> None:
    """Atomically overwrite the core and quarantine tables from the dated `records`, without running quality gates.

    Surrogate keys are regenerated. Audit columns are set to the scheduled run time of their source snapshot date.
    """
    write_draft = partial(warehouse.draft, all_dates=True)
    with ScratchSpace(warehouse.spark) as scratch:
        checked_df = scratch.keep(
            clear_valid_raw_text(validate_archive(records, scratch))
        )
        valid_df = checked_df.filter("reason IS NULL")
        channel_draft, quarantine_draft = run_concurrently(
            warehouse.spark,
            [
                lambda: write_draft(DIM_CHANNEL, _build_dim_channel(valid_df)),
                lambda: write_draft(
                    QUARANTINE,
                    _rebalance_by_date(checked_df.filter("reason IS NOT NULL")),
                ),
            ],
        )
        dim_channel = warehouse.read_draft(channel_draft)
        video_draft = write_draft(
            DIM_VIDEO,
            _build_dim_video(valid_df, dim_channel, build_run_calendar(checked_df)),
        )
        dim_video = warehouse.read_draft(video_draft)
        fact_draft = write_draft(
            FACTS, _rebalance_by_date(_build_facts(valid_df, dim_channel, dim_video))
        )
    enforce_constraints(
        star_schema_rules(dim_channel, dim_video, warehouse.read_draft(fact_draft))
        | {"channel_key_unique": count_duplicate_keys(dim_channel, "channel_key")}
        | {"video_key_unique": count_duplicate_keys(dim_video, "video_key")}
    )
    warehouse.commit(
        channel_draft, video_draft, fact_draft, quarantine_draft, reset=True
    )


def _run_time_sql(date_col: str) -> str:
    seconds_into_day = DAILY_RUN_TIME.hour * 3600 + DAILY_RUN_TIME.minute * 60
    return f"timestamp_seconds(unix_date({date_col}) * 86400L + {seconds_into_day})"


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date for well-sized output files; adaptive query execution splits skewed partitions."""
    return df.hint("rebalance", "snapshot_date")


def _build_dim_channel(valid_df: DataFrame) -> DataFrame:
    channels = (
        valid_df.groupBy("channel_id")
        .agg(
            F.min(
                F.struct("snapshot_date", F.isnull("start_date"), "start_date")
            ).alias("first"),
            F.max(F.struct("snapshot_date", "subscribers", "channel_name")).alias(
                "last"
            ),
        )
        .selectExpr(
            "channel_id",
            "last.channel_name",
            "last.subscribers AS subscribers_count",
            "first.start_date AS channel_start_date",
            f"{_run_time_sql('first.snapshot_date')} AS dwh_loaded_at",
            f"{_run_time_sql('last.snapshot_date')} AS dwh_updated_at",
        )
    )
    return assign_keys(channels, "channel_id", "channel_key", above=0)


def _build_dim_video(
    valid_df: DataFrame, dim_channel: DataFrame, calendar: DataFrame
) -> DataFrame:
    videos = (
        valid_df.groupBy("video_id")
        .agg(
            F.min(F.struct("snapshot_date", "channel_id", "published")).alias("first"),
            F.max(F.struct("snapshot_date", "title", "duration_seconds")).alias("last"),
        )
        .selectExpr("*", "last.snapshot_date")
        .join(F.broadcast(calendar), "snapshot_date")
        .selectExpr(
            "video_id",
            "first.channel_id",
            "last.title",
            "last.duration_seconds",
            "first.published AS published_at",
            "next_date IS NULL AS is_active",
            f"{_run_time_sql('next_date')} AS deleted_at",
            f"{_run_time_sql('first.snapshot_date')} AS dwh_loaded_at",
            f"{_run_time_sql('snapshot_date')} AS dwh_updated_at",
        )
    )
    return _with_channel_keys(
        assign_keys(videos, "video_id", "video_key", above=0), dim_channel, valid_df
    )


def _build_facts(
    valid_df: DataFrame, dim_channel: DataFrame, dim_video: DataFrame
) -> DataFrame:
    facts = valid_df.join(
        dim_video.select("video_id", "video_key"), "video_id"
    ).selectExpr(
        "video_key",
        "channel_id",
        "snapshot_date",
        "views AS video_views",
        "likes AS video_likes",
        "comments AS video_comments",
        f"{_run_time_sql('snapshot_date')} AS dwh_loaded_at",
    )
    return _with_channel_keys(facts, dim_channel, valid_df)


def _with_channel_keys(
    df: DataFrame, dim_channel: DataFrame, valid_df: DataFrame
) -> DataFrame:
    channel_keys = dim_channel.select("channel_id", "channel_key")
    return lookup_join(
        df, channel_keys, "channel_id", spread_by=["video_key"], counted_in=valid_df
    )
