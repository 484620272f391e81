"""Counter aggregates and the scores derived from them.

Scores use decimal arithmetic for division and rounding: binary floating point can't represent a halfway value such as
0.0145 exactly, so it may round in the wrong direction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTERS = ("views", "likes", "comments")
INTERACTIONS = "CAST(total_likes AS decimal(20, 0)) + total_comments"


def counter_totals(prefix: str = "video_") -> list[Column]:
    """Return the total_views, total_likes and total_comments aggregates over the `<prefix><counter>` columns."""
    return [
        F.expr(f"sum({prefix}{counter}) AS total_{counter}") for counter in COUNTERS
    ]


def fact_totals() -> list[Column]:
    """Return the aggregates for fact rows: total_videos, followed by the counter totals."""
    return [F.count("*").alias("total_videos"), *counter_totals()]


def rounded_quotient(numerator: str, denominator: str, digits: int = 3) -> Column:
    """Return a decimal quotient rounded half away from zero, or null for a null operand or a zero denominator."""
    # These precisions give the quotient a scale of 18. With wider types Spark cuts it to 6, causing double rounding.
    return F.expr(
        f"round(try_divide(CAST({numerator} AS decimal(23, 3)), CAST({denominator} AS decimal(20, 0))), {digits})"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient rounded to three decimal places, as a double."""
    return rounded_quotient(numerator, denominator).cast("double")


def rounded_mean(value: str) -> Column:
    """Return an aggregate for the mean of the non-null values, rounded half away from zero to an integer."""
    return rounded_quotient(f"sum({value})", f"count({value})", digits=0).cast("bigint")


def engagement_score() -> Column:
    """Compute likes plus comments per view from the counter totals."""
    return ratio(INTERACTIONS, "total_views").alias("engagement_score")


def retention_score() -> Column:
    """Compute comments per view from the counter totals. Comments are used because they take more effort than likes."""
    return ratio("total_comments", "total_views").alias("retention_score")


def growth(previous: str, current: str) -> Column:
    """Return the unrounded relative change from `previous` to `current`, or null unless `previous` is positive."""
    return F.when(
        F.col(previous) > 0, (F.col(current) - F.col(previous)) / F.col(previous)
    )
