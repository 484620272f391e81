"""Reconciliation of the raw files against the fact table to detect lost or altered records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.scores import COUNTERS
from viewledger.schemas import FILE_COLUMNS
from viewledger.sources.raw_archive import filter_latest_extractions
from viewledger.sources.scratch import ScratchSpace
from viewledger.staging.screening import get_loadable_records

_ROW_COUNTS = {"loadable_rows": "count(raw)", "fact_rows": "count(fact)"}
_SUMS = {
    f"{side}_{counter}": f"sum({side}.{counter})"
    for counter in COUNTERS
    for side in ("raw", "fact")
}
_MISMATCHES = {
    "missing_facts": "count_if(fact IS NULL)",
    "extra_facts": "count_if(raw IS NULL)",
    "differing_facts": "count_if(raw <> fact)",
}


def reconcile(
    extracts: DataFrame, dim_video: DataFrame, facts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compare each date's facts with the loadable records in its latest raw file, by row count, totals and video.

    The `status` is 'no_raw' if there is no file, 'not_loaded' if there are no facts, 'mismatch' if either side has
    unmatched rows or the counters differ, and 'ok' otherwise.
    """
    file_row_counts = scratch.keep(extracts.groupBy(*FILE_COLUMNS).count())
    loadable_records = get_loadable_records(
        filter_latest_extractions(extracts, among=file_row_counts), scratch
    )
    raw_counters = loadable_records.select(
        "snapshot_date", "video_id", F.struct(*COUNTERS).alias("raw")
    )
    # Give orphaned facts a placeholder id so they don't all share a null join key. The placeholder is too long to match
    # any raw record.
    fact_counters = facts.join(
        dim_video.select("video_key", "video_id"), "video_key", "left"
    ).select(
        "snapshot_date",
        F.expr("coalesce(video_id, concat('unknown video ', video_key)) AS video_id"),
        F.struct(
            *(F.col(f"video_{counter}").alias(counter) for counter in COUNTERS)
        ).alias("fact"),
    )
    daily_comparison = (
        raw_counters.join(fact_counters, ["snapshot_date", "video_id"], "full")
        .groupBy("snapshot_date")
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in (_ROW_COUNTS | _SUMS | _MISMATCHES).items()
            )
        )
    )
    return (
        file_row_counts.groupBy("snapshot_date")
        .agg(F.max_by("count", "extracted_at").alias("raw_rows"))
        .join(daily_comparison, "snapshot_date", "full")
        .fillna(0, ["raw_rows", *_ROW_COUNTS, *_MISMATCHES])
        .selectExpr(
            "*",
            f"""CASE WHEN raw_rows = 0 THEN 'no_raw' WHEN fact_rows = 0 THEN 'not_loaded'
                     WHEN {" + ".join(_MISMATCHES)} > 0 THEN 'mismatch' ELSE 'ok' END AS status""",
        )
    )
