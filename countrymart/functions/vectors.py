"""Arithmetic on low-dimensional vectors of doubles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    expr,
    lit,
    struct,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def squared_distance(columns: Sequence[str], point: np.ndarray) -> Column:
    """Return the squared Euclidean distance from the coordinates in ``columns`` to a fixed point.

    The sum is unrolled because Spark generates code for plain arithmetic but interprets lambda functions.
    """
    terms = (
        f"pow({column} - ({value!r}D), 2)"
        for column, value in zip(columns, point.tolist(), strict=True)
    )
    return expr(" + ".join(terms))


def argmin(values: Sequence[Column]) -> Column:
    """Return the zero-based index of the minimum value. Ties resolve to the lowest index."""
    indexed = (
        struct(value.alias("value"), lit(i).alias("index"))
        for i, value in enumerate(values)
    )
    return array_min(array(*indexed))["index"]
