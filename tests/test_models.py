"""Tests for the models against NumPy reference results, using sample data and edge cases."""

from decimal import Decimal
from functools import partial

import numpy as np
import pytest

from countrymart.models import commute, imputation, peer_groups, peers, queries
from countrymart.schemas import DIM_QUALITY, VALUE_COLUMNS
from countrymart.session import run_concurrently
from countrymart.sources.scratch import materialize
from countrymart.sources.store import TableStore
from tests.support import read_rows, collect_sorted_rows, settings, create_table_df

LEVELS = ["'Very High'", "'High'", "'Moderate'", "'Low'", "'Very Low'"]


@pytest.fixture(scope="module")
def sample(medium_data):
    return read_rows(medium_data, DIM_QUALITY.name)


def countries(spark, profiles):
    """Build a quality table keyed from 0, filling the leading index columns from ``profiles``."""
    rows = [
        (key, *(value and Decimal(f"{value:.2f}") for value in row))
        for key, row in enumerate(profiles)
    ]
    return materialize(create_table_df(spark, DIM_QUALITY.name, rows), "quality")


def get_complete_cases(sample, columns):
    """Return the keys and values of rows where all ``columns`` are positive, sorted by key."""
    rows = sorted(
        (row for row in sample if all((row[c] or 0) > 0 for c in columns)),
        key=lambda r: r["country_key"],
    )
    return [row["country_key"] for row in rows], np.array(
        [[float(row[c]) for c in columns] for row in rows]
    )


def standardize(values):
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def test_neighbours_are_exact_within_one_block_regardless_of_batch_size(
    spark, medium_data, sample
):
    keys, values = get_complete_cases(sample, VALUE_COLUMNS)
    distance_matrix = distances(standardize(values), standardize(values))
    np.fill_diagonal(distance_matrix, np.inf)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_rows(queries.similar_countries(spark, medium_data))
    assert [row[:2] for row in actual] == [
        (key, rank) for key in keys for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        np.sort(distance_matrix)[:, :5].ravel()
    )


def test_neighbour_recall_is_high_across_blocks_with_many_duplicate_points(spark):
    values = np.random.default_rng(1).normal(100, 15, (3000, 9)).round(2)
    values[::3], values[:, 4] = values[0], 50
    points = standardize(values)
    neighbours_df = peers.similar_countries(countries(spark, values), block_size=200)
    actual = np.array(collect_sorted_rows(neighbours_df)).reshape(3000, 5, 4)
    hits = 0
    for key, neighbours in enumerate(actual):
        neighbour_keys = neighbours[:, 2].astype(int)
        exact_distances = np.linalg.norm(points - points[key], axis=1)
        assert len({key, *neighbour_keys}) == 6
        assert neighbours[:, 3] == pytest.approx(exact_distances[neighbour_keys])
        hits += np.sum(neighbours[:, 3] <= np.partition(exact_distances, 5)[5] + 1e-9)
    assert hits / actual[:, :, 0].size >= 0.95


def test_neighbour_recall_is_high_on_large_input_with_default_settings(spark):
    values = np.random.default_rng(2).uniform(20, 180, (30_000, 9)).round(2)
    points = standardize(values)
    neighbours_df = peers.similar_countries(countries(spark, values))
    actual = collect_sorted_rows(
        neighbours_df.filter("country_key < 300"), "distance", "country_key"
    )
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
        for point in points[:300]
    ]
    assert (
        len(actual) == 1500
        and np.mean([distance <= kth_distances[key] + 1e-9 for distance, key in actual])
        >= 0.95
    )


def test_small_input_returns_all_neighbours_and_breaks_ties_by_lower_key(spark):
    quality_df = countries(spark, [[1] * 9, [1] * 9, [1] * 9, [0] * 9, [1] * 8])
    assert collect_sorted_rows(
        peers.similar_countries(quality_df).filter("country_key = 1")
    ) == [(1, 1, 0, 0), (1, 2, 2, 0)]
    assert peers.similar_countries(countries(spark, [[1] * 9])).isEmpty()


def compute_best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(100):
            labels = distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(labels)
                ]
            )
        costs.append(np.square(distances(points, centroids).min(axis=1)).sum())
    return min(costs)


def test_peer_groups_converge_with_low_cost_and_are_deterministic(
    spark, medium_data, sample, tmp_path
):
    keys, values = get_complete_cases(sample, imputation.COMPONENTS)
    points = standardize(values)
    actual = collect_sorted_rows(
        queries.cluster_quality_profiles(spark, medium_data, str(tmp_path))
    )
    actual_keys, labels, centroid_distances = map(np.array, zip(*actual))
    assert list(actual_keys) == keys
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]

    distance_matrix = distances(
        points,
        np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
        ),
    )
    assert centroid_distances == pytest.approx(
        distance_matrix[np.arange(len(keys)), labels - 1]
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels - 1) >= 0.99
    assert np.square(centroid_distances).sum() <= 1.1 * compute_best_kmeans_cost(points)

    for cluster_id, size, *means in (
        TableStore(spark, tmp_path).read("peer_groups").collect()
    ):
        assert (size, means) == (
            np.sum(labels == cluster_id),
            pytest.approx(values[labels == cluster_id].mean(axis=0)),
        )
    shuffled_df = create_table_df(spark, DIM_QUALITY.name, sample[::-1]).repartition(5)
    assert (
        collect_sorted_rows(peer_groups.find_peer_groups(shuffled_df).members) == actual
    )


def test_rare_profiles_get_own_clusters_and_cluster_count_is_capped_by_distinct_profiles(
    spark,
):
    profiles = [[5] * 8] * 20_000 + [[6] * 8, [5] * 7 + [9], [0] * 8]
    clusters = peer_groups.find_peer_groups(countries(spark, profiles))
    assert collect_sorted_rows(clusters.summary, "cluster_id", "country_count") == [
        (1, 20_000),
        (2, 1),
        (3, 1),
    ]
    assert clusters.members.filter("distance > 0").isEmpty()


def test_outliers_form_their_own_cluster(spark):
    values = np.random.default_rng(3).normal(50, 5, (20_000, 8))
    values[-5:] += 900
    cluster_sizes = collect_sorted_rows(
        peer_groups.find_peer_groups(countries(spark, values)).summary,
        "cluster_id",
        "country_count",
    )
    assert cluster_sizes[-1] == (5, 5)


def test_finds_small_cluster_among_large_ones_regardless_of_partitioning(spark):
    def compute_cluster_sizes(seed, num_partitions):
        rng = np.random.default_rng(seed)
        centroids = rng.uniform(20, 180, (4, 8))
        values = np.repeat(
            [*centroids, centroids.mean(axis=0)], [5000] * 4 + [15], axis=0
        )
        quality_df = countries(spark, rng.normal(values, 0.3)).repartition(
            num_partitions
        )
        return collect_sorted_rows(
            peer_groups.find_peer_groups(quality_df).summary,
            "cluster_id",
            "country_count",
        )

    actual = run_concurrently(
        spark,
        *(
            partial(compute_cluster_sizes, seed, 1 + 2 * (seed % 2))
            for seed in range(10)
        ),
    )
    assert list(actual) == [[(1, 5000), (2, 5000), (3, 5000), (4, 5000), (5, 15)]] * 10


def test_imputation_matches_least_squares(spark, medium_data, sample, tmp_path):
    _, training_data = get_complete_cases(sample, VALUE_COLUMNS)
    design_matrix = np.column_stack(
        [np.ones(len(training_data)), training_data[:, :-1]]
    )
    weights, (squared_error,), *_ = np.linalg.lstsq(design_matrix, training_data[:, -1])
    keys, components = get_complete_cases(sample, imputation.COMPONENTS)
    observed = {
        row["country_key"]: float(row[imputation.TARGET] or 0) for row in sample
    }

    actual = collect_sorted_rows(
        queries.impute_quality_index(spark, medium_data, str(tmp_path))
    )
    for row, key, predicted in zip(
        actual, keys, weights[0] + components @ weights[1:], strict=True
    ):
        assert row == pytest.approx(
            (
                key,
                predicted,
                observed[key] if observed[key] > 0 else predicted,
                observed[key] <= 0,
            )
        )
    model = {
        row.term: row
        for row in TableStore(spark, tmp_path).read("quality_index_model").collect()
    }
    coefficients = [
        model[term].coefficient for term in ("intercept", *imputation.COMPONENTS)
    ]
    assert coefficients == pytest.approx(weights)
    assert model["intercept"].training_rmse == pytest.approx(
        np.sqrt(squared_error / len(training_data))
    )


def test_imputation_predicts_null_for_collinear_features(spark):
    values = np.random.default_rng(2).uniform(1, 99, (50, 9)).round(2)
    values[:, 2] = values[:, 0] + values[:, 1]
    quality_df = countries(spark, [*values, [1] * 8])
    actual = collect_sorted_rows(
        imputation.impute_quality_index(
            quality_df, imputation.fit_index_model(quality_df)
        )
    )
    assert actual == [
        *((key, None, row[8], False) for key, row in enumerate(values)),
        (50, None, None, True),
    ]


def test_commute_holdout_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, medium_data, sample, tmp_path
):
    commute_minutes = dict(zip(*get_complete_cases(sample, ["traffic_commute_value"])))
    actual = collect_sorted_rows(
        queries.predict_commute_category(spark, medium_data, str(tmp_path))
    )
    assert [key for key, *_ in actual] == list(commute_minutes)
    assert {predicted for *_, predicted in actual} <= {1, 2, 3, 4, 5}

    keys, labels, predicted = map(np.array, zip(*(row for row in actual if row[1])))
    values = np.array([commute_minutes[key] for key in keys])
    distance_matrix = distances(
        values, np.array([values[labels == rank].mean(axis=0) for rank in range(1, 6)])
    )
    accuracy = np.mean(predicted == labels)
    assert accuracy >= np.mean(distance_matrix.argmin(axis=1) + 1 == labels) - 0.02
    accuracy_df = (
        TableStore(spark, tmp_path)
        .read("commute_model_accuracy")
        .filter("known_rank IS NULL")
    )
    assert collect_sorted_rows(accuracy_df) == [
        (None, len(keys), pytest.approx(accuracy))
    ]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([None, 2], [None, None]), ([1, 5], [5, 1])]
)
def test_commute_predictions_have_no_label_leakage(spark, labels, predicted):
    rows = [
        {
            "country_key": key,
            "traffic_commute_value": 10 + key,
            "traffic_commute_category": rank and LEVELS[rank - 1],
        }
        for key, rank in enumerate(labels)
    ]
    predictions_df = commute.predict_commute_category(
        create_table_df(spark, DIM_QUALITY.name, [*rows, (9,)])
    )
    assert collect_sorted_rows(predictions_df) == list(zip(range(2), labels, predicted))
