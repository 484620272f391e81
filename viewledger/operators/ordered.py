"""Running totals, lags, medians and ranks within groups that may be too large for one task.

A plain window sorts a whole group in one task. Here the sort key must be a bigint that is unique within its group
(aggregate duplicates into counts first), and each group is split into blocks of 2^`block_bits` consecutive values.
A block can't have more rows than values, so window partitions are bounded. Only the boundary rows of each block are
shuffled to a single task, to propagate results across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.lookup import lookup_join

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    block_bits: int = 16,
) -> DataFrame:
    """For each of `sum_cols`, add `<col>_before` (sum of the group's preceding rows) and `<col>_total` (group sum)."""
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    # The last rows of a group's blocks share one window partition; all other rows stay partitioned by block.
    boundary_window = Window.partitionBy(
        *group_cols, F.when(~F.col("_closes"), F.col("_block"))
    ).orderBy(order_col)

    within_block_cols = {"_closes": F.lead(order_col).over(block_window).isNull()}
    cross_block_cols, output_cols = {}, []
    for name in sum_cols:
        within, offset, total = (
            f"_{name}_{suffix}" for suffix in ("within", "offset", "total")
        )
        block_sum = F.when(F.col("_closes"), F.col(within))
        within_block_cols[within] = F.sum(name).over(
            block_window.rowsBetween(*CUMULATIVE_FRAME)
        )
        cross_block_cols[offset] = (
            F.sum(block_sum).over(boundary_window.rowsBetween(*CUMULATIVE_FRAME))
            - block_sum
        )
        cross_block_cols[total] = F.sum(block_sum).over(
            boundary_window.rowsBetween(*UNBOUNDED_FRAME)
        )
        output_cols += [
            (
                F.max(offset).over(block_window.rowsBetween(*UNBOUNDED_FRAME))
                + F.col(within)
                - F.col(name)
            ).alias(f"{name}_before"),
            F.max(total)
            .over(block_window.rowsBetween(*UNBOUNDED_FRAME))
            .alias(f"{name}_total"),
        ]
    return (
        df.withColumn("_block", F.shiftright(order_col, block_bits))
        .withColumns(within_block_cols)
        .withColumns(cross_block_cols)
        .select(*df.columns, *output_cols)
    )


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block_bits: Sequence[int] = (16,),
) -> DataFrame:
    """Add `previous_<order_col>`, the next lower value in the group, or null for the lowest.

    For very wide value ranges, pass several ascending `block_bits` to merge boundary rows in successively larger blocks.
    """
    previous_col = f"previous_{order_col}"
    result = df.withColumns(
        {previous_col: F.lit(None).cast("bigint"), "_edge": F.lit(True)}
    )
    for block_id in [*(F.shiftright(order_col, bits) for bits in block_bits), F.lit(0)]:
        # Interior rows are already resolved, so each gets a single-row partition in later windows.
        window = Window.partitionBy(
            *group_cols,
            "_edge",
            F.when(F.col("_edge"), block_id).otherwise(F.col(order_col)),
        )
        lower, higher = (
            window_fn(order_col).over(window.orderBy(order_col))
            for window_fn in (F.lag, F.lead)
        )
        result = result.withColumns(
            {
                previous_col: F.coalesce(previous_col, lower),
                "_edge": F.col("_edge") & (lower.isNull() | higher.isNull()),
            }
        )
    return result.drop("_edge")


def weighted_median(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the exact median weighted by `count_col`. Requires the running totals of `count_col`."""
    twice_before = 2 * F.col(f"{count_col}_before")
    total = F.col(f"{count_col}_total")
    lower = F.max(F.when(twice_before < total, F.col(value_col)))
    upper = F.max(F.when(twice_before <= total, F.col(value_col)))
    return (lower.cast("double") + upper) / 2


def with_dense_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    *,
    row_id: str,
) -> DataFrame:
    """Add the descending dense rank within each group, or null for null values. `df` is scanned several times."""
    values = (
        df.filter(F.col(value_col).isNotNull())
        .select(*group_cols, value_col)
        .distinct()
        .withColumn("places", F.lit(1))
    )
    ranks = with_running_totals(values, group_cols, value_col, ["places"]).select(
        *group_cols,
        value_col,
        (F.col("places_total") - F.col("places_before")).cast("int").alias(rank_col),
    )
    return lookup_join(df, ranks, [*group_cols, value_col], "left", spread_by=[row_id])


def top_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top `n` distinct values with their rank. Join back to `df` for the top rows including ties.

    Values are deduplicated before ranking, and Spark applies the limit within each task before shuffling by group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    )
    return (
        df.select(*group_cols, value_col)
        .distinct()
        .withColumn(rank_col, rank)
        .filter(F.col(rank_col) <= n)
    )


def top_candidates(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    """Return the rows in each group's top `n` dense ranks per Spark partition, a superset of its global top `n`."""
    rank = F.dense_rank().over(
        Window.partitionBy("_partition", *group_cols).orderBy(order_by)
    )
    return (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("_place", rank)
        .filter(F.col("_place") <= n)
        .drop("_partition", "_place")
    )
