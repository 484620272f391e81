"""Buckets for channel size and video duration."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Buckets:
    """Labeled value ranges in ascending order.

    `below` holds (exclusive upper bound, label) pairs. All other values, including null, get the `otherwise` label.
    """

    name: str
    below: tuple[tuple[int, str], ...]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        return [label for _, label in self.below] + [self.otherwise]

    def of(self, value: str) -> Column:
        """Return the bucket label for `value`."""
        when_clauses = " ".join(
            f"WHEN {value} < {upper_bound} THEN '{label}'"
            for upper_bound, label in self.below
        )
        return F.expr(f"CASE {when_clauses} ELSE '{self.otherwise}' END").alias(
            self.name
        )

    def order(self) -> Column:
        """Return a sort key that orders the label column from the smallest bucket to the largest."""
        return F.array_position(F.lit(self.labels), F.col(self.name))


# Channel size, by total views.
SIZE_BUCKETS = Buckets(
    "size_bucket",
    (
        (1_000_000, "< 1M views"),
        (10_000_000, "1M-10M views"),
        (50_000_000, "10M-50M views"),
    ),
    "> 50M views",
)

# Video duration, with bounds in seconds.
DURATION_BUCKETS = Buckets(
    "duration_bucket",
    ((180, "0-3 min"), (420, "3-7 min"), (900, "7-15 min"), (1800, "15-30 min")),
    "30+ min",
)
