"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from viewledger.llm.arrays import balanced_slices
from viewledger.sources.scratch import ScratchSpace

# Bytes of text a task processes at a time. Intermediate arrays use tens of bytes of memory per input byte.
SLICE_BYTES = 1 << 20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit digest of `text`, used as the key for exact deduplication."""
    return F.unhex(F.md5(text_or_empty()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, binding `value` once so that Spark does not re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_arrow_udf(
    func: Callable[..., pa.Array], ddl: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on size-bounded slices of its input arrays.

    Size is measured on the first argument, in bytes or list elements. Rows are never split.
    """
    data_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(data_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        slices = balanced_slices(
            length_fn(columns[0]).fill_null(0).to_numpy(), slice_size
        )
        chunks = [
            func(*(column[rows] for column in columns)).cast(arrow_type)
            for rows in slices
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_slices, data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names.

    The struct goes through `explode`, so it is evaluated once per row however its fields are selected or filtered.
    """
    temp_col = unique_column_name(df, "_fields")
    df = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    fields_fn: Callable[[Column], Column],
) -> DataFrame:
    """Left join a lookup table and add the fields of `fields_fn(value)` as columns.

    `lookup_df` must have two columns: a unique key and a value. The value is null for unmatched keys. Nothing here
    depends on the join's partitioning, so Spark is free to split skewed partitions.
    """
    key_col = unique_column_name(df, "_key")
    value_col = unique_column_name(df, "_value")
    joined = df.select("*", key.alias(key_col)).join(
        lookup_df.toDF(key_col, value_col), key_col, "left"
    )
    return with_struct_fields(joined, fields_fn(F.col(value_col))).drop(
        key_col, value_col
    )


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a multi-step job, with shuffle files cleaned up as soon as each step is written.

    Also forces skew join optimisation. Spark cannot apply it when one side is aggregated on the join key in the same
    step, so always materialise such an aggregate before joining.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
