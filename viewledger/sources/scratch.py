"""Materialize intermediate results as Parquet in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewledger.session import observe
from viewledger.sources.files import HadoopFileSystem


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared scratch directory."""
    root = get_scratch_root(spark)
    return HadoopFileSystem(spark, root).new_path(f"{root}/{prefix}-")


class ScratchSpace:
    """Materializes DataFrames for reuse. When used as a context manager, deletes its files on exit."""

    def __init__(self, spark: SparkSession):
        self._root = get_scratch_root(spark)
        self._files = HadoopFileSystem(spark, self._root)
        self._written: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        for path in self._written:
            self._files.release(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, truncating its lineage and providing accurate size statistics for join planning."""
        path = self._files.new_path(f"{self._root}/scratch-")
        self._written.append(path)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete this instance's earlier results, for loops that need only the latest state."""
        materialized_df = self.keep(df)
        while len(self._written) > 1:
            self._files.release(self._written.pop(0))
        return materialized_df

    def keep_measured(
        self, df: DataFrame, metric_exprs: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `df` and evaluate named SQL aggregates in the same pass."""
        observed_df, observation = observe(df, metric_exprs)
        return self.keep(observed_df), observation.get


def keep(df: DataFrame) -> DataFrame:
    """Materialize `df` for a result the caller evaluates later. As with a checkpoint, the files aren't cleaned up."""
    return ScratchSpace(df.sparkSession).keep(df)
