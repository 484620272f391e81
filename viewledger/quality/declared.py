"""Declarative data quality checks, defined as rows of a rules table rather than in code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.core.constraints import repeated
from viewledger.quality.checks import COMPARISONS, outcome
from viewledger.schemas import WAREHOUSE_TABLES, Table
from viewledger.session import create_small_dataframe
from viewledger.sources.folder import TableSource

_AGGREGATES = {
    "row_count": F.count,
    "missing_count": lambda column: F.count_if(F.isnull(column)),
    "min": F.min,
    "max": F.max,
}
_METRIC_KEYS = ["table_name", "metric", "column_name"]


def evaluate_rules(
    rules: DataFrame, source: TableSource, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return each rule's `value` and `outcome`: 'pass', 'fail', or 'error' if the rule itself is invalid.

    Identifiers from the rules are never interpolated into a query: they only select from the metrics that the schemas
    support. Each metric is computed once, regardless of how many rules use it.
    """
    has_valid_condition = (
        F.col("comparison").isin(*COMPARISONS)
        & F.isnotnull("threshold")
        & ~F.isnan("threshold")
    )
    rules = rules.withColumns(
        {
            # An invalid comparison or threshold nulls out the metric, so the rule is reported as an error.
            "metric": F.when(has_valid_condition, F.col("metric")),
            "column_name": F.when(F.col("metric") == "row_count", "*").otherwise(
                F.col("column_name")
            ),
        }
    )
    requested_metrics = {tuple(row) for row in rules.select(_METRIC_KEYS).collect()}
    empty_df = create_small_dataframe(
        source.spark,
        [],
        "table_name string, metric string, column_name string, value double",
    )
    metric_values = reduce(
        DataFrame.union,
        (
            df
            for table in tables
            for df in _compute_metrics(source, table, requested_metrics)
        ),
        empty_df,
    )
    return rules.join(
        metric_values.withColumn("measured", F.lit(True)), _METRIC_KEYS, "left"
    ).select("rule_id", "value", outcome(faulty=F.isnull("measured")))


def _supported_metrics(table: Table) -> Iterator[tuple[str, str]]:
    yield "row_count", "*"
    for column, data_type in table.columns.items():
        metrics = ("missing_count", "duplicate_count") + (
            ("min", "max") if data_type in ("int", "bigint", "double") else ()
        )
        yield from ((metric, column) for metric in metrics)


def _compute_metrics(
    source: TableSource, table: Table, requested_metrics: set[tuple]
) -> Iterator[DataFrame]:
    """Compute a table's requested metrics, using one scan for all simple aggregates and one per duplicate count."""

    def build_metric_columns(metric: str, column: str, value: Column) -> list[Column]:
        return [F.lit(table.name), F.lit(metric), F.lit(column), value.cast("double")]

    table_metrics = [
        (metric, column)
        for metric, column in _supported_metrics(table)
        if (table.name, metric, column) in requested_metrics
    ]
    if not table_metrics:
        return
    df, aggregates = source.read(table), []
    for metric, column in table_metrics:
        if metric in _AGGREGATES:
            aggregates.append(
                F.struct(
                    *build_metric_columns(metric, column, _AGGREGATES[metric](column))
                )
            )
        else:
            yield repeated(df.filter(F.isnotnull(column)), column).agg(
                *build_metric_columns(metric, column, F.count("*"))
            )
    if aggregates:
        yield df.agg(F.array(*aggregates).alias("measured")).select(
            F.inline("measured")
        )
