"""Least-squares imputation of the overall quality-of-life index from the eight component indices."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from countrymart.functions.numbers import all_positive
from countrymart.models.moments import FIXED_POINT_SCALE, cross_products
from countrymart.schemas import VALUE_COLUMNS
from countrymart.sources.constants import constant_table

TARGET = "quality_of_life_value"
COMPONENTS = tuple(column for column in VALUE_COLUMNS if column != TARGET)


@dataclass(frozen=True)
class IndexModel:
    """A linear regression model. Its parameters are None if the fit has no unique solution."""

    training_rows: int
    intercept: float | None = None
    weights: tuple[float, ...] | None = None
    training_rmse: float | None = None

    def prediction(self) -> Column:
        if self.weights is None:
            return lit(None).cast("double")
        terms = zip(COMPONENTS, self.weights, strict=True)
        return sum(
            (col(name).cast("double") * weight for name, weight in terms),
            self.intercept,
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its ``coefficient``, the training row count and the training RMSE."""
        weights = self.weights or [None] * len(COMPONENTS)
        terms = [("intercept", self.intercept), *zip(COMPONENTS, weights, strict=True)]
        return constant_table(
            spark,
            [(*term, self.training_rows, self.training_rmse) for term in terms],
            "term string, coefficient double, training_rows bigint, training_rmse double",
        )


def fit_index_model(quality: DataFrame) -> IndexModel:
    """Fit the model in a single pass over the countries that have all nine indices."""
    products = cross_products(
        quality.filter(all_positive(*VALUE_COLUMNS)), [*COMPONENTS, TARGET]
    )
    if not products:
        return IndexModel(training_rows=0)
    matrix = products[()]
    row_count = matrix[0, 0]
    solution = _solve_exactly(matrix[:-1])
    if solution is None:
        return IndexModel(row_count)
    squared_error = matrix[-1, -1] - solution @ matrix[-1, :-1]
    return IndexModel(
        row_count,
        intercept=float(solution[0] / FIXED_POINT_SCALE),
        weights=tuple(map(float, solution[1:])),
        training_rmse=math.sqrt(squared_error / row_count) / FIXED_POINT_SCALE,
    )


def _solve_exactly(normal_equations: np.ndarray) -> np.ndarray | None:
    """Solve by Gauss-Jordan elimination using fractions, so collinear features give a pivot of exactly 0."""
    system = normal_equations * Fraction(1)
    for i in range(len(system)):
        if system[i, i] == 0:
            return None
        pivot_row = system[i] / system[i, i]
        system = system - np.outer(system[:, i], pivot_row)
        system[i] = pivot_row
    return system[:, -1]


def impute_quality_index(quality: DataFrame, model: IndexModel) -> DataFrame:
    """Predict the index for each country that has all eight components, and impute it where missing."""
    observed = when(all_positive(TARGET), col(TARGET).cast("double"))
    predicted = model.prediction()
    return quality.filter(all_positive(*COMPONENTS)).select(
        "country_key",
        predicted.alias("predicted_value"),
        coalesce(observed, predicted).alias("filled_value"),
        observed.isNull().alias("is_imputed"),
    )
