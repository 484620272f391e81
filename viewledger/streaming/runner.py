"""Shared streaming utilities: landing folder reads, exactly-once commits and replay of stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewledger.schemas import Table
from viewledger.session import run_concurrently
from viewledger.sources.files import HadoopFileSystem
from viewledger.sources.folder import TableSource
from viewledger.sources.scratch import ScratchSpace, new_scratch_path
from viewledger.sources.store import Draft, Store
from viewledger.streaming.ledger import ChangeLog

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and state settings for a streaming job.

    `every` is the trigger interval, such as '1 minute'. By default, the job processes the available files and stops.
    For stateful queries, `state_partitions` is fixed when the job first starts and defaults to one per core.
    """

    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamConfig()


def read_landing(
    spark: SparkSession, landing: str, table: Table, pace: StreamConfig
) -> DataFrame:
    """Read the Parquet files moved into a table's landing folder as a stream."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet(f"{landing}/{table.name}")


def build_checkpointed_writer(
    stream: DataFrame, root: str, pace: StreamConfig
) -> DataStreamWriter:
    """Build a writer that checkpoints under `root`, so the tables and checkpoint are always moved or reset together."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{root}/_checkpoint"
    ).trigger(**trigger)


@contextmanager
def state_on_disk(spark: SparkSession, pace: StreamConfig) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, so state isn't limited by executor heap size."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(
            pace.state_partitions or spark.sparkContext.defaultParallelism
        ),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # A query copies the session configuration at startup, so the overrides are only needed until it has started.
    with _QUERY_START_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
        try:
            for name, value in conf_overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def materialize_with_dates(
    scratch: ScratchSpace, df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Materialize a batch so it is read and parsed only once, and collect its snapshot dates in the same pass."""
    materialized_df, metrics = scratch.keep_measured(
        df, {"days": "concat_ws(' ', collect_set(string(snapshot_date)))"}
    )
    return materialized_df, sorted(map(date.fromisoformat, metrics["days"].split()))


def merge_batches(
    stream: DataFrame,
    root: str,
    pace: StreamConfig,
    merge_fn: Callable[[Store, DataFrame, ScratchSpace], Sequence[Draft]],
    *change_logs: ChangeLog,
) -> StreamingQuery:
    """Commit the changes staged by `merge_fn` for each micro-batch, then compact `change_logs` as needed.

    Spark redelivers a batch if the job stopped before checkpointing it. The batch ID is committed with the changes, so
    batches that were already merged are skipped.
    """
    store = Store(stream.sparkSession, root)
    store.create(change_log.table for change_log in change_logs)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.note("merged_batch", -1):
            with ScratchSpace(store.spark) as scratch:
                store.commit(
                    *merge_fn(store, batch, scratch), notes={"merged_batch": batch_id}
                )
            for change_log in change_logs:
                store.compact(change_log.table, change_log.combine)
        else:
            # Stateful operators only commit their state when their output is consumed.
            batch.write.format("noop").mode("append").save()

    return (
        build_checkpointed_writer(stream, root, pace)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )


def replay(
    job: Callable[[SparkSession, str, str], StreamingQuery],
    source: TableSource,
    *tables: Table,
) -> str:
    """Run a streaming job over stored tables in the shared scratch folder and return its output root.

    The rows are split into two deliveries, and the job is stopped and resumed between them. Rows with the same
    timestamps arrive together, but not necessarily in chronological order.
    """
    spark = source.spark
    work_dir = new_scratch_path(spark, "stream")
    fs = HadoopFileSystem(spark, work_dir)

    def write_deliveries(table: Table) -> None:
        timestamp_hash = F.xxhash64(
            *(name for name, dtype in table.columns.items() if dtype == "timestamp")
        )
        df = source.read(table).withColumn(
            "delivery", F.when(timestamp_hash < 0, 1).otherwise(2)
        )
        df.write.partitionBy("delivery").parquet(f"{work_dir}/outbox/{table.name}")
        fs.make_folder(f"{work_dir}/landing/{table.name}")

    run_concurrently(spark, (partial(write_deliveries, table) for table in tables))
    for delivery in (1, 2):
        for table in tables:
            partition_path = f"{work_dir}/outbox/{table.name}/delivery={delivery}"
            if fs.exists(partition_path):
                fs.move(partition_path, f"{work_dir}/landing/{table.name}/{delivery}")
        job(spark, f"{work_dir}/landing", f"{work_dir}/output").awaitTermination()
    return f"{work_dir}/output"
