"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 20_000
MAX_SALT_BUCKETS = 10_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within `spark.sql.autoBroadcastJoinThreshold`. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware equivalent of `df.join(table, key, how)` for inner and left joins.

    Uses a regular join if either side is small enough to broadcast. Otherwise each hot key is salted with a hash of the
    `spread_by` columns, which should distinguish its rows, and its row in `table` is replicated to every salt bucket.
    Hot keys are detected by counting `df`, or `counted_in` if given: a cheaper source with a similar key distribution.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    count_source = df if counted_in is None else counted_in
    if fits_broadcast(count_source) or fits_broadcast(table):
        return df.join(table, join_keys, how)
    hot_keys = F.broadcast(
        count_source.groupBy(join_keys)
        .agg(F.ceil(F.count("*") / SLICE_ROWS).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.least(F.coalesce("_slices", F.lit(1)), F.lit(MAX_SALT_BUCKETS))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(hot_keys, join_keys, "left").select(
            *side_df.columns, salt.alias("_slice")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_buckets))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_slice"], how).drop("_slice")
