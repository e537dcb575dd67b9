"""K-means clustering of countries into peer groups, using their standardized indices.

Initial centroids are sampled from all countries as in Bahmani et al., "Scalable K-Means++" (2012). Several
restarts then run together, sharing one pass over the data per iteration, and the one with the lowest
within-cluster sum of squares is selected.

MLlib's k-means results depend on how the input is partitioned. This implementation is deterministic: sampling
uses a hash of the key, and each pass computes exact fixed-point sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    get,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from countrymart.functions.arrays import array_literal
from countrymart.functions.numbers import all_positive
from countrymart.functions.vectors import argmin, squared_distance
from countrymart.models.imputation import COMPONENTS
from countrymart.models.moments import FIXED_POINT_SCALE, Scaler, hundredths
from countrymart.sources.constants import constant_table

_SEEDING_PASSES = 4
_SEEDS_PER_GROUP = 6

# A restart has converged once at most this fraction of the countries changes cluster in an iteration.
_CONVERGENCE_TOLERANCE = 0.002

_FEATURE_COLUMNS = [f"standard_{name}" for name in COMPONENTS]
_SUM_COLUMNS = [f"sum_{name}" for name in COMPONENTS]
_MEMBERS_SCHEMA = "country_key bigint, cluster_id int, distance double"
_SUMMARY_SCHEMA = "cluster_id int, country_count bigint, " + ", ".join(
    f"mean_{name} double" for name in COMPONENTS
)


@dataclass(frozen=True)
class PeerGroups:
    """Each country's ``cluster_id`` and ``distance`` to its centroid, plus each cluster's size and means."""

    members: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class _Clustering:
    """Cluster statistics after assigning each country to its nearest centroid. Empty clusters are omitted."""

    centres: np.ndarray
    sizes: np.ndarray
    first_keys: np.ndarray
    means: np.ndarray
    moved: int


def find_peer_groups(
    quality: DataFrame, k: int = 5, seed: int = 42, restarts: int = 10
) -> PeerGroups:
    """Group the countries that have all eight component indices into ``k`` non-empty clusters.

    Fewer clusters are returned only if there are fewer than ``k`` distinct profiles. Clusters are
    numbered from 1 in order of their lowest country key.
    """
    complete = quality.filter(all_positive(*COMPONENTS))
    scaler = Scaler.fit(complete, COMPONENTS)
    spark = quality.sparkSession
    if not scaler.count:
        return PeerGroups(
            constant_table(spark, [], _MEMBERS_SCHEMA),
            constant_table(spark, [], _SUMMARY_SCHEMA),
        )
    columns = zip(
        [*scaler.profile(), *map(hundredths, COMPONENTS)],
        [*_FEATURE_COLUMNS, *_SUM_COLUMNS],
        strict=True,
    )
    countries = complete.select(
        "country_key", *(column.alias(name) for column, name in columns)
    )

    def score_clustering(clustering: _Clustering) -> float:
        """Return the between-cluster sum of squares. The total is fixed, so higher means tighter clusters."""
        return clustering.sizes @ np.square(scaler.standardize(clustering.means)).sum(
            axis=1
        )

    initial_centroids = _initialize_centroids(countries, scaler, k, restarts, seed)
    best = max(
        _run_kmeans(countries, scaler, initial_centroids, k, seed), key=score_clustering
    )

    cluster_ids = (best.first_keys.argsort().argsort() + 1).tolist()
    members = countries.withColumn(
        "group", argmin(_squared_distances(best.centres))
    ).select(
        "country_key",
        get(lit(cluster_ids), "group").alias("cluster_id"),
        sqrt(
            get(array(*_squared_distances(scaler.standardize(best.means))), "group")
        ).alias("distance"),
    )
    summary = zip(
        cluster_ids,
        best.sizes.tolist(),
        *(best.means / FIXED_POINT_SCALE).T.tolist(),
        strict=True,
    )
    return PeerGroups(members, constant_table(spark, summary, _SUMMARY_SCHEMA))


def _squared_distances(centroids: np.ndarray) -> list[Column]:
    return [squared_distance(_FEATURE_COLUMNS, centroid) for centroid in centroids]


def _sample_profiles(
    countries: DataFrame, centroids: np.ndarray, sample_size: int, seed: int
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct profiles, weighted by squared distance to the nearest centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        return sum(
            F.pow(col(feature) - centroid[i], 2)
            for i, feature in enumerate(_FEATURE_COLUMNS)
        )

    costs = transform(
        array_literal(centroids.tolist(), "array<array<double>>"), squared_distance_to
    )
    uniform = (
        shiftrightunsigned(xxhash64("country_key", lit(seed)), 11) + 0.5
    ) / 2.0**53
    scored = countries.withColumn(
        "lead", try_divide(coalesce(array_min(costs), lit(1.0)), -log(uniform))
    )
    sample = (
        scored.orderBy(desc("lead"), "country_key")
        .select("lead", *_FEATURE_COLUMNS)
        .head(sample_size)
    )
    return np.unique(
        np.reshape(
            [profile for score, *profile in sample if score],
            (-1, len(_FEATURE_COLUMNS)),
        ),
        axis=0,
    )


def _initialize_centroids(
    countries: DataFrame, scaler: Scaler, k: int, restarts: int, seed: int
) -> list[np.ndarray]:
    """Oversample candidate centroids, weight them by cluster size, and run k-means++ on them for each restart."""
    candidates = np.empty((0, len(_FEATURE_COLUMNS)))
    for pass_number in count(1):
        sample = _sample_profiles(
            countries, candidates, _SEEDS_PER_GROUP * k, seed + pass_number
        )
        candidates = np.vstack([candidates, sample])
        if not len(sample) or (pass_number >= _SEEDING_PASSES and len(candidates) >= k):
            break
    (clustering,) = _assign_clusters(countries, [(candidates, candidates[:1])])
    points = scaler.standardize(clustering.means)
    rng = np.random.default_rng(seed)

    def choose_centroids() -> np.ndarray:
        centroids, costs = [], clustering.sizes
        while len(centroids) < k and costs.any():
            centroids.append(rng.choice(points, p=costs / costs.sum()))
            costs = (
                np.square(points - np.array(centroids)[:, None]).sum(axis=2).min(axis=0)
                * clustering.sizes
            )
        return np.array(centroids)

    return [choose_centroids() for _ in range(restarts)]


def _run_kmeans(
    countries: DataFrame,
    scaler: Scaler,
    initial_centroids: list[np.ndarray],
    k: int,
    seed: int,
) -> Iterator[_Clustering]:
    """Run Lloyd's algorithm for all restarts, yielding each clustering once it converges."""
    active = _assign_clusters(
        countries, [(centroids, centroids) for centroids in initial_centroids]
    )
    while active:
        steps = []
        for clustering in active:
            centroids = scaler.standardize(clustering.means)
            if len(centroids) < min(k, len(initial_centroids[0])):
                centroids = np.vstack(
                    [centroids, _sample_profiles(countries, centroids, 1, seed)]
                )
            steps.append((centroids, clustering.centres))
        previous, active = active, []
        for old, new in zip(previous, _assign_clusters(countries, steps), strict=True):
            if new.moved <= _CONVERGENCE_TOLERANCE * scaler.count and len(
                new.centres
            ) <= len(old.centres):
                yield old
            else:
                active.append(new)


def _assign_clusters(
    countries: DataFrame, steps: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[_Clustering]:
    """Assign clusters and count reassignments for each step's (current, previous) centroids in a single pass."""
    names = ["step", "group", "first_key", "size", "moved", *_SUM_COLUMNS]

    def assign_labels(features: list[np.ndarray], centroids: np.ndarray) -> np.ndarray:
        return sum(
            np.square(x[:, None] - coords) for x, coords in zip(features, centroids.T)
        ).argmin(axis=1)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch["country_key"].to_numpy()
            features = [batch[name].to_numpy() for name in _FEATURE_COLUMNS]
            values = np.column_stack([batch[name].to_numpy() for name in _SUM_COLUMNS])
            rows = []
            for step, (centroids, prev_centroids) in enumerate(steps):
                labels = assign_labels(features, centroids)
                prev_labels = assign_labels(features, prev_centroids)
                for cluster in np.unique(labels):
                    mask = labels == cluster
                    reassigned = (prev_labels[mask] != cluster).sum()
                    rows.append(
                        [
                            step,
                            cluster,
                            keys[mask].min(),
                            mask.sum(),
                            reassigned,
                            *values[mask].sum(axis=0),
                        ]
                    )
            yield pa.record_batch(list(np.array(rows, np.int64).T), names)

    partial_aggregates = countries.mapInArrow(
        aggregate_batches, ", ".join(f"`{name}` bigint" for name in names)
    )
    totals = partial_aggregates.groupBy("step", "group").agg(
        F.min("first_key"), *map(F.sum, names[3:])
    )
    clusterings = []
    for step, rows in groupby(sorted(totals.collect()), key=lambda row: row.step):
        _, cluster, first_keys, sizes, reassigned, *sums = np.array(list(rows)).T
        clusterings.append(
            _Clustering(
                steps[step][0][cluster],
                sizes,
                first_keys,
                (sums / sizes).T,
                reassigned.sum(),
            )
        )
    return clusterings
