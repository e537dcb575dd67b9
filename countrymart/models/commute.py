"""Commute category classifier, trained on the index values to predict missing categories.

The model uses linear discriminant analysis (LDA): each country is assigned the category with the nearest
class mean over the selected features. Labelled countries are split into folds and get out-of-fold
predictions. All models are fitted from exact sums aggregated in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from countrymart.functions.arrays import array_literal
from countrymart.functions.numbers import all_positive
from countrymart.functions.text import UNRANKED, category_rank
from countrymart.functions.vectors import argmin, dot
from countrymart.models.moments import cross_products, hundredths
from countrymart.schemas import VALUE_COLUMNS

RANKS = range(1, UNRANKED)

# Variance of the error from rounding to hundredths. Adding it prevents a singular matrix when a feature is constant.
_ROUNDING_VARIANCE = 1 / 12


def predict_commute_category(quality: DataFrame, folds: int = 10) -> DataFrame:
    """Return the ``known_rank`` and ``predicted_rank`` of each country that has a commute index.

    Predictions are null if fewer than two countries have a known rank.
    """
    countries = quality.filter(all_positive("traffic_commute_value")).withColumn(
        "known_rank", nullif(category_rank("traffic_commute_category"), lit(UNRANKED))
    )
    is_labelled = col("known_rank").isNotNull()

    # A small dataset can hash entirely into one fold, leaving no training data. Retry with a new salt if so.
    for attempt in count():
        fold = pmod(xxhash64("country_key", lit(attempt)), lit(folds)).cast("int")
        with_folds = countries.withColumn(
            "fold", when(is_labelled, fold).otherwise(folds)
        )
        sums = cross_products(
            with_folds.filter(is_labelled), VALUE_COLUMNS, by=["fold", "known_rank"]
        )
        if sum(matrix[0, 0] for matrix in sums.values()) < 2:
            null_prediction = lit(None).cast("int").alias("predicted_rank")
            return countries.select("country_key", "known_rank", null_prediction)
        if len({fold for fold, _ in sums}) > 1:
            break

    # Unlabelled countries use an extra fold, whose model is trained on all labelled rows.
    models = [_fit(_exclude_fold(sums, fold)).tolist() for fold in range(folds + 1)]
    model = get(array_literal(models, "array<array<array<double>>>"), "fold")
    features = array(lit(1), *map(hundredths, VALUE_COLUMNS))
    scored = with_folds.withColumns({"model": model, "features": features})
    costs = [dot(col("model")[row], "features") for row in range(len(RANKS))]
    return scored.select(
        "country_key",
        "known_rank",
        (argmin(costs) + RANKS.start).alias("predicted_rank"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the out-of-fold accuracy per known rank, plus an overall row with a null rank."""
    is_correct = col("known_rank") == col("predicted_rank")
    return (
        predictions.filter(col("known_rank").isNotNull())
        .select("known_rank", is_correct.cast("int").alias("right"))
        .rollup("known_rank")
        .agg(F.count("*").alias("held_out_rows"), avg("right").alias("accuracy"))
    )


def _exclude_fold(
    sums: Mapping[tuple, np.ndarray], held_out_fold: int
) -> dict[int, np.ndarray]:
    sums_by_rank: dict[int, np.ndarray] = {}
    for (fold, rank), matrix in sorted(sums.items()):
        if fold != held_out_fold:
            sums_by_rank[rank] = sums_by_rank.get(rank, 0) + matrix
    return sums_by_rank


def _scatter_matrix(products: np.ndarray) -> np.ndarray:
    """Return the mean-centred cross products."""
    row_count = products[0, 0]
    totals = products[0, 1:]
    return (
        (row_count * products[1:, 1:] - np.outer(totals, totals)) / row_count
    ).astype(float)


def _fit(sums_by_rank: Mapping[int, np.ndarray]) -> np.ndarray:
    """Fit one row of LDA coefficients per rank. The nearest rank minimizes the dot product with (1, features)."""
    pooled = sum(sums_by_rank.values())
    row_count = pooled[0, 0]
    regularization = np.eye(len(VALUE_COLUMNS)) * row_count * _ROUNDING_VARIANCE
    within_scatter = sum(map(_scatter_matrix, sums_by_rank.values())) + regularization
    selected = _select_features(
        within_scatter, _scatter_matrix(pooled) + regularization, row_count
    )

    model = np.zeros((len(RANKS), 1 + len(VALUE_COLUMNS)))
    model[:, 0] = np.finfo(float).max
    for rank, products in sums_by_rank.items():
        mean = (products[0, 1:] / products[0, 0]).astype(float)[selected]
        weights = np.linalg.solve(within_scatter[np.ix_(selected, selected)], mean)
        row = model[RANKS.index(rank)]
        row[0], row[1:][selected] = weights @ mean / 2, -weights
    return model


def _select_features(
    within_scatter: np.ndarray, total_scatter: np.ndarray, row_count: int
) -> list[int]:
    """Run forward feature selection until the Bayesian information criterion (BIC) stops improving."""

    def compute_bic(indices: list[int]) -> float:
        block = np.ix_(indices, indices)
        log_wilks_lambda = (
            np.linalg.slogdet(within_scatter[block])[1]
            - np.linalg.slogdet(total_scatter[block])[1]
        )
        return row_count * log_wilks_lambda + len(indices) * (
            len(RANKS) - 1
        ) * math.log(row_count)

    selected: list[int] = []
    while len(selected) < len(within_scatter):
        candidate = min(
            ([*selected, i] for i in range(len(within_scatter)) if i not in selected),
            key=compute_bic,
        )
        if selected and compute_bic(candidate) >= compute_bic(selected):
            break
        selected = candidate
    return selected
