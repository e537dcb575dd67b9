"""Tests for the attention-based quality classifier: gradients, passage attention and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from countrymart.llm import queries
from countrymart.llm.passages import PASSAGE_WORDS, extract_passage_features
from countrymart.llm.quality_classifier import (
    AttentionNetwork,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.made_up import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    documents,
    in_order,
    generate_text,
)
from tests.support import read_rows, collect_sorted_rows, settings

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_document_text(seed, num_passages, corrupted_index=None):
    """Generate synthetic text, optionally corrupting the passage at ``corrupted_index``."""
    passages = [
        generate_text(f"{seed}-{i}", PASSAGE_WORDS) for i in range(num_passages)
    ]
    return " ".join(
        passage.replace(" ", "$$$ ") if i == corrupted_index else passage
        for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (i, generate_document_text(i, 8, None if i % 3 else i % 8)) for i in range(120)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (777, 1),
    ]
    with settings(spark, LARGE_CORPUS_SETTINGS):
        return fit_quality_classifier(
            documents(spark, rows + EDGE_CASE_DOCUMENTS),
            documents(spark, labels, LABEL_SCHEMA),
            steps=400,
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    features = rng.normal(size=(9, 5))
    passage_counts = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionNetwork(rng.normal(size=5), hidden=4, attention=3)
    model.weights["judge"] = rng.normal(size=4)

    def compute_perturbed_loss(weights, index, epsilon):
        weights[index] += epsilon
        scores, _ = model.score(features, passage_counts)
        weights[index] -= epsilon
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, passage_counts, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_delta = compute_perturbed_loss(
                model.weights[name], index, 1e-6
            ) - compute_perturbed_loss(model.weights[name], index, -1e-6)
            assert gradient[index] == pytest.approx(loss_delta / 2e-6, abs=1e-7)


def test_attention_locates_corrupted_passage_even_at_end_of_long_text(spark, network):
    rows = [
        (1, generate_document_text("new", 30)),
        (2, generate_document_text("new", 30, 29)),
        (3, generate_document_text("new", 3, 1)),
    ]
    clean_row, *corrupted_rows = collect_sorted_rows(
        score_quality(documents(spark, rows), network),
        "doc_id",
        "predicted",
        "top_passage",
    )
    assert clean_row[1] == 1 and corrupted_rows == [(2, 0, 29), (3, 0, 1)]


def test_passage_features_are_independent_of_batching():
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    unbatched_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], np.concatenate(unbatched_features)
    )


def test_scores_every_edge_case_document(spark, network):
    predictions = collect_sorted_rows(
        score_quality(documents(spark, EDGE_CASE_DOCUMENTS), network),
        "doc_id",
        "score",
        "predicted",
    )
    assert [row[0] for row in predictions] == [
        row[0] for row in in_order(EDGE_CASE_DOCUMENTS)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in predictions
    )
    assert (
        len({score for doc_id, score, _ in predictions if doc_id in (9001, 9002, 9003)})
        == 1
    )


def test_handles_empty_tables(spark, network):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:4])
    untrained_model = fit_quality_classifier(
        docs_df, documents(spark, [], LABEL_SCHEMA)
    )
    assert set(
        collect_sorted_rows(
            score_quality(docs_df, untrained_model), "score", "predicted"
        )
    ) == {(0.5, 1)}
    assert score_quality(documents(spark, []), network).collect() == []


def test_query_is_accurate_for_both_classes_on_held_out_split(spark, medium_data):
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")
    }
    predictions = queries.classify_quality(spark, medium_data).collect()
    assert len(predictions) == len(read_rows(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
