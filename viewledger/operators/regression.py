"""Fixed-effects least squares (one intercept per group) for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NormalEquations:
    """The system `matrix @ slopes = vector`, plus the uncentred feature and target sums and the row count (`rows`)."""

    matrix: np.ndarray
    vector: np.ndarray
    feature_sums: np.ndarray
    target_sum: float
    rows: int


def build_within_group_equations(
    df: DataFrame, group_col: str, features: Sequence[Column], target: Column
) -> NormalEquations:
    """Build the normal equations for regressing `target` on `features` after demeaning within each group.

    Demeaning absorbs the intercepts without estimating them (the Frisch-Waugh-Lovell theorem). It takes one
    aggregation by group and one across groups, and yields a system with only one equation per feature.
    """
    terms = [*features, target]
    indices = range(len(terms))
    pairs = list(combinations_with_replacement(indices, 2))
    (totals,) = (
        df.select(
            group_col,
            *(term.cast("double").alias(f"x{i}") for i, term in enumerate(terms)),
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum(x{i}) AS s{i}") for i in indices),
            *(F.expr(f"sum(x{i} * x{j}) AS p{i}_{j}") for i, j in pairs),
        )
        .selectExpr(
            "coalesce(sum(n), 0) AS n",
            f"array({', '.join(f'coalesce(sum(s{i}), 0)' for i in indices)}) AS sums",
            f"array({', '.join(f'coalesce(sum(p{i}_{j} - s{i} * s{j} / n), 0)' for i, j in pairs)}) AS products",
        )
        .collect()
    )
    products = np.zeros((len(terms), len(terms)))
    for (i, j), product in zip(pairs, totals.products, strict=True):
        products[i, j] = products[j, i] = product
    return NormalEquations(
        products[:-1, :-1],
        products[:-1, -1],
        np.array(totals.sums[:-1]),
        totals.sums[-1],
        totals.n,
    )
