"""Read and write raw files in the exchange format: one pretty-printed JSON array of records per file.

The format is human-readable and suits single-machine tools, but it isn't splittable. Each date is therefore written
as multiple files of bounded size, and the warehouse's own archive uses JSON Lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.schemas import RAW_RECORDS, RECORD_COLUMNS, STAGING
from viewledger.session import create_small_dataframe
from viewledger.sources.files import HadoopFileSystem


def write_array_files(records_df: DataFrame, output_dir: str) -> str:
    """Write records to a new directory, partitioned by date, and return the path pattern for reading them."""

    def to_json_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day, json_records in batch.groupby("snapshot_date")["text"]:
                elements = ",\n".join(json_records).replace("\n", "\n  ")
                yield pd.DataFrame(
                    {"snapshot_date": [day], "text": [f"[\n  {elements}\n]"]}
                )

    json_col = F.to_json(
        F.struct(*RECORD_COLUMNS), {"pretty": "true", "ignoreNullFields": "false"}
    )
    # Write one file per date in each Arrow batch, which bounds file size without a shuffle.
    arrays_df = records_df.select(
        F.col("snapshot_date").cast("string"), F.ltrim(json_col).alias("text")
    ).mapInPandas(to_json_arrays, "snapshot_date string, text string")
    arrays_df.write.option("maxRecordsPerFile", 1).partitionBy("snapshot_date").text(
        output_dir
    )
    return f"{output_dir}/snapshot_date={{date}}"


def read_array_files(
    spark: SparkSession, pattern: str, dates: Sequence[date]
) -> tuple[DataFrame, list[date]]:
    """Return the records for `dates` and a list of the dates that have no files.

    `pattern` is a file, directory or glob with a `{date}` placeholder, such as `archive/videos_{date}.json`. A date
    is missing only if its path doesn't exist; an unreadable file or invalid JSON fails the read.
    """
    paths = {day: pattern.replace("{date}", day.isoformat()) for day in dates}
    fs = HadoopFileSystem(spark, pattern)
    existing_paths = {day: path for day, path in paths.items() if fs.matches(path)}
    reader = spark.read.schema(STAGING.ddl).options(multiLine=True, mode="FAILFAST")
    dfs = [
        reader.json(path).selectExpr("*", f"DATE '{day}' AS snapshot_date")
        for day, path in existing_paths.items()
    ]
    records_df = reduce(DataFrame.union, dfs) if dfs else RAW_RECORDS.empty(spark)
    return records_df, [day for day in dates if day not in existing_paths]


def get_array_file_inventory(
    spark: SparkSession, pattern: str, dates: Sequence[date]
) -> DataFrame:
    """Return one row per requested date with a `found` flag and summary metrics for its files."""
    records_df, missing_dates = read_array_files(spark, pattern, dates)
    video_stats_df = records_df.groupBy("snapshot_date", "video_id", "channel_id").agg(
        F.count("*").alias("records"),
        F.expr("count_if(view_count IS NULL) AS null_view_counts"),
        F.expr("sum(char_length(title)) AS title_chars"),
    )
    metric_exprs = {
        "records": "sum(records)",
        "videos": "count(DISTINCT video_id)",
        "channels": "count(DISTINCT channel_id)",
        "null_view_counts": "sum(null_view_counts)",
        "title_chars": "sum(title_chars)",
    }
    daily_stats_df = video_stats_df.groupBy("snapshot_date").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    dates_df = create_small_dataframe(
        spark,
        [(day, day not in missing_dates) for day in dates],
        "snapshot_date date, found boolean",
    )
    return dates_df.join(daily_stats_df, "snapshot_date", "left").selectExpr(
        "snapshot_date",
        "found",
        *(f"IF(found, coalesce({name}, 0), NULL) AS {name}" for name in metric_exprs),
    )
