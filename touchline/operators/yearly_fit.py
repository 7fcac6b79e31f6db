"""Linear models that learn from the past only: one for each year, fitted to the rows of all earlier years."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Products are summed as whole millionths, so the sums, and with them the models, don't depend on the order of rows.
UNITS = 1_000_000


def fit_by_year(
    rows: DataFrame, year: str, features: Sequence[Column], target: Column, expected: Sequence[float], strength: float = 5.0
) -> DataFrame:
    """(year, weights): the least-squares weights of the features for each year, learned from the rows before it.

    Years run from the one after the first to the one after the last. `expected` are the weights to assume
    where rows are few; they count as much as `strength` rows do. The first feature should be 1; its weight is
    learned freely.

    One pass over the rows sums up the products of all features for each year. Only these sums, a row per
    year, reach the driver.
    """
    values = [*features, target]
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    named = rows.where(F.col(year).isNotNull()).select(year, *[v.cast("double").alias(f"f{i}") for i, v in enumerate(values)])
    sums = named.groupBy(year).agg(*[F.sum(F.round(F.col(f"f{i}") * F.col(f"f{j}") * UNITS).cast("long")).alias(f"p{i}_{j}") for i, j in pairs])
    by_year = {row[0]: np.array(row[1:], float) / UNITS for row in sums.collect()}

    size, fits, total = len(features), [], np.zeros(len(pairs))
    hold = np.diag([1e-6, *[strength] * (size - 1)])
    for at in range(min(by_year, default=0) + 1, max(by_year, default=-1) + 2):
        total = total + by_year.get(at - 1, 0)
        moments = np.zeros((size + 1, size + 1))
        for (i, j), value in zip(pairs, total, strict=True):
            moments[i, j] = moments[j, i] = value
        weights = np.linalg.solve(moments[:size, :size] + hold, moments[:size, size] + hold @ np.array(expected, float))
        fits.append((at, weights.tolist()))
    return rows.sparkSession.createDataFrame(fits, f"{year} int, weights array<double>")


def predicted(features: Sequence[Column], weights: str = "weights") -> Column:
    """The model's value: the weighted sum of the features."""
    return sum((f * F.col(weights)[i] for i, f in enumerate(features)), F.lit(0.0))
