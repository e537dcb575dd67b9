"""Exact sums over index values, used as sufficient statistics for model fitting.

Indices have two decimal places, so they can be summed as fixed-point integers (hundredths). Integer sums do
not depend on Spark's aggregation order, which makes every model reproducible. Only a few aggregates are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode_outer,
    spark_partition_id,
    zeroifnull,
)

FIXED_POINT_SCALE = 100


def hundredths(column: str) -> Column:
    """Convert an index value to integer hundredths, replacing null with 0."""
    return zeroifnull((col(column) * FIXED_POINT_SCALE).cast("bigint"))


def _exact_sum(integers: Column) -> Column:
    return F.sum(integers.cast("decimal(28,0)"))


def cross_products(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple[Hashable, ...], np.ndarray]:
    """Compute the Gram matrix X'X of a constant 1 and ``columns``, grouped by the low-cardinality ``by`` columns.

    Entries are Python integers computed from values in hundredths. Row 0 holds the count and the column sums.
    """
    size = len(columns) + 1
    terms = [lit(1).cast("bigint"), *map(hundredths, columns)]
    cells = list(combinations_with_replacement(range(size), 2))
    # Each product is below 10^10, so per-partition sums fit in a bigint, which is much faster to sum than a decimal.
    partial_sums = expr(f"array({', '.join(f'sum(x{i} * x{j})' for i, j in cells)})")
    sums = (
        df.select(*by, *(term.alias(f"x{i}") for i, term in enumerate(terms)))
        .groupBy(*by, spark_partition_id())
        .agg(partial_sums.alias("sums"))
        .select(*by, posexplode_outer("sums").alias("cell", "partial_sum"))
        .groupBy(*by, "cell")
        .agg(_exact_sum(col("partial_sum")))
    )
    matrices: dict[tuple[Hashable, ...], np.ndarray] = {}
    for *group, cell, total in sums.collect():
        matrix = matrices.setdefault(tuple(group), np.zeros((size, size), dtype=object))
        i, j = cells[cell]
        matrix[i, j] = matrix[j, i] = int(total)
    return matrices


@dataclass(frozen=True)
class Scaler:
    """Standardizes indices by their mean and population standard deviation. Constant columns become 0."""

    columns: tuple[str, ...]
    count: int
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        values = [hundredths(column) for column in columns]
        row_count, sums, sums_of_squares = df.agg(
            F.count("*"),
            array(*(zeroifnull(_exact_sum(value)) for value in values)),
            array(*(zeroifnull(_exact_sum(value * value)) for value in values)),
        ).first()
        n = max(row_count, 1)
        means = [int(total) / n for total in sums]
        deviations = [
            math.sqrt(n * int(sum_of_squares) - int(total) ** 2) / n or 1.0
            for total, sum_of_squares in zip(sums, sums_of_squares, strict=True)
        ]
        return cls(tuple(columns), row_count, np.array(means), np.array(deviations))

    def profile(self) -> list[Column]:
        """Return a standardized column expression for each index."""
        scales = zip(
            self.columns, self.means.tolist(), self.deviations.tolist(), strict=True
        )
        return [
            (hundredths(name) - mean) * (1 / stddev) for name, mean, stddev in scales
        ]

    def standardize(self, values: np.ndarray) -> np.ndarray:
        """Standardize an array of hundredths, matching :meth:`profile` bit for bit."""
        return (values - self.means) * (1 / self.deviations)
