"""Check that large-data code paths give the same results and that plans avoid unnecessary scans and shuffles."""

import random
import re
from datetime import date, timedelta

import pytest
from tests.helpers import (
    DAY,
    fact,
    make_raw_record,
    video,
    write_tables,
)
from viewledger.analytics.channels import top_videos
from viewledger.marts.definitions import MARTS, video_top_views
from viewledger.marts.star import StarDay
from viewledger.operators import lookup
from viewledger.schemas import (
    DIM_CHANNEL,
    DIM_VIDEO,
    EXTRACTS,
    FACTS,
    PLAYLIST_PAGES,
    STAGING,
)
from viewledger.sources.folder import FolderSource
from viewledger.sources.scratch import ScratchSpace
from viewledger.staging.screening import validate_videos


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, as_if_huge, monkeypatch, how
):
    monkeypatch.setattr(lookup, "SLICE_ROWS", 100)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 15000 THEN 7 WHEN id > 15009 THEN id END AS key"
    )
    lookup_df = spark.range(25_000).selectExpr("id AS key", "-id AS value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup.lookup_join(
            skewed_df, lookup_df, "key", how, spread_by=["id"]
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(count for _, count in partition_sizes) < 6_000
    assert sorted(joined_df.collect(), key=str) == sorted(
        skewed_df.join(lookup_df, "key", how).collect(), key=str
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_plan_avoids_unscalable_operators(spark, messy_dir, as_if_huge, mart):
    plan = get_physical_plan(mart.build(StarDay(FolderSource(spark, messy_dir), DAY)))
    assert not re.search("SinglePartition|Window|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "build", [video_top_views.build, top_videos], ids=["overall", "per channel"]
)
def test_top_n_scans_facts_once_without_self_join(
    spark, messy_dir, as_if_huge, monkeypatch, build
):
    original_keep, plans = ScratchSpace.keep, []
    monkeypatch.setattr(
        ScratchSpace,
        "keep",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_keep(scratch, df),
    )
    plans.append(get_physical_plan(build(StarDay(FolderSource(spark, messy_dir), DAY))))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*snapshot_date[^\]]*video_views",
                "".join(plans),
            )
        )
        == 1
    )
    assert "SinglePartition" not in "".join(plans)


def write_histories(folder, num_videos):
    """Write 20 facts per video with tied gains, a spike and a drop, plus 0-2 dimension rows per video."""
    facts = [
        fact(
            key,
            key % 4,
            DAY - timedelta(19 - n),
            views=n * (key % 13) + 5000 * (n == key % 20),
        )
        for key in range(num_videos)
        for n in range(20)
    ]
    dim_video_rows = [video(key) for key in range(num_videos) for _ in range(key % 3)]
    return write_tables(folder, {FACTS: facts, DIM_VIDEO: dim_video_rows})


def run_and_capture_history_plan(monkeypatch, query, spark, folder):
    """Return the query result and the physical plan of the step with windows partitioned by `video_key`."""
    original_keep, plans = ScratchSpace.keep, []
    monkeypatch.setattr(
        ScratchSpace,
        "keep",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_keep(scratch, df),
    )
    result = query(spark, folder)
    (plan,) = (
        plan
        for plan in [*plans, get_physical_plan(result)]
        if "windowspecdefinition(video_key" in plan
    )
    return result, plan


def video_shuffle_partition_counts(plan):
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(video_key#\d+L, (\d+)\)", plan
        )
    ]


def test_extract_without_duplicates_is_validated_without_shuffle_and_parsed_once(
    spark, tmp_path
):
    source = FolderSource(
        spark,
        write_tables(
            tmp_path, {STAGING: [make_raw_record("v1"), make_raw_record("v2")]}
        ),
    )
    validated_df = validate_videos(
        source.read(STAGING), source.read(DIM_CHANNEL), ScratchSpace(spark)
    )
    plan = get_physical_plan(validated_df.filter("reason IS NULL"))
    assert "hashpartitioning" not in plan and plan.count("RLIKE") == 7
