"""Repartitioning that scales the partition count with the data to keep per-task memory bounded.

A window sorts its whole partition, however small its groups are, and Spark never creates more partitions for it than
`spark.sql.shuffle.partitions`. An explicit partition count is preserved, even under adaptive query execution.
"""

from math import ceil

from pyspark.sql import DataFrame

TARGET_ROWS_PER_PARTITION = 500_000


def compute_partition_count(df: DataFrame) -> int:
    """Return the partition count needed for `TARGET_ROWS_PER_PARTITION`, at least one per core. Triggers a count."""
    return max(
        ceil(df.count() / TARGET_ROWS_PER_PARTITION),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by a key whose groups are small. Windows and aggregations on that key need no further shuffle.

    To co-partition both sides of a join, pass the larger side's `compute_partition_count` as `num_partitions`.
    """
    return df.repartition(num_partitions or compute_partition_count(df), key)
