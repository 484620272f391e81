"""Definition, evaluation and enforcement of named data quality checks.

Running checks produces a report with one row per check, whether it passes or fails. `enforce_checks` raises if any
check in such a report did not pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.errors import QualityGateFailed

COMPARISONS = ("=", "<", "<=", ">", ">=")


@dataclass(frozen=True, eq=False)
class Check:
    """A check that compares `metric` (SQL or a Column) to `threshold` using `comparison`. A null metric fails."""

    name: str
    metric: str | Column
    comparison: str
    threshold: float | Column

    def __post_init__(self):
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"check {self.name}: comparison must be one of {', '.join(COMPARISONS)}"
            )


def override_thresholds(
    checks: Sequence[Check], overrides: Mapping[str, float], prefix: str = ""
) -> list[Check]:
    """Return the checks with any threshold `overrides` applied, keyed by `prefix` plus the check name."""
    return [
        replace(check, threshold=overrides.get(prefix + check.name, check.threshold))
        for check in checks
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks with aggregate metrics in one pass over `df`, returning `check_name`, `value` and `passed`."""

    def build_check_struct(check: Check) -> Column:
        metric = F.expr(check.metric) if isinstance(check.metric, str) else check.metric
        threshold = F.lit(check.threshold)
        return F.struct(
            F.lit(check.name),
            metric.cast("double"),
            F.lit(check.comparison),
            threshold.cast("double"),
        )

    return (
        df.agg(F.array(*map(build_check_struct, checks)).alias("checks"))
        .selectExpr("inline(checks) AS (check_name, value, comparison, threshold)")
        .select("check_name", "value", meets_threshold().alias("passed"))
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery, for use in a metric or threshold."""
    return df.agg(F.count("*")).scalar()


def meets_threshold() -> Column:
    """Compare the `value` and `threshold` columns using the operator in `comparison`; false for a null or NaN value."""
    cases = " ".join(
        f"WHEN '{comparison}' THEN value {comparison} threshold"
        for comparison in COMPARISONS
    )
    return F.expr(f"coalesce(NOT isnan(value) AND CASE comparison {cases} END, false)")


def outcome(faulty: Column) -> Column:
    """Return 'error' for a check that couldn't be evaluated, otherwise 'pass' or 'fail' based on `meets_threshold`."""
    return (
        F.when(faulty, "error")
        .when(meets_threshold(), "pass")
        .otherwise("fail")
        .alias("outcome")
    )


def enforce_checks(
    *reports: DataFrame, expected: Sequence[str] = ()
) -> dict[str, float | None]:
    """Return check values by name, or raise `QualityGateFailed` listing all errored checks, then all failed ones.

    A report's last column is the status (`passed` or `outcome`), the one before it is the metric value, and the rest
    form the check name. An `expected` check missing from every report is an error, which catches mistyped names.
    """
    values, errors, failures = {}, [], []
    for *name_parts, value, status in (
        row for report in reports for row in report.collect()
    ):
        name = ".".join(map(str, name_parts))
        values[name] = value
        if status == "error":
            errors.append(name)
        elif status not in (True, "pass"):
            failures.append(f"{name} ({value})")
    errors += [name for name in expected if name not in values]
    if errors or failures:
        raise QualityGateFailed(errors, failures, values)
    return values
