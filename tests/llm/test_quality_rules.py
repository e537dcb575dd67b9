"""Tests for quality metrics against a Python reference and the likelihood ratio against its definition."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countrymart.llm import queries
from countrymart.llm.quality_rules import (
    NgramRatios,
    fit_ngram_ratios,
    evaluate_documents,
    filter_by_quality,
)
from countrymart.sources.constants import constant_table
from tests.llm.made_up import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    documents,
    in_order,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_sorted_rows,
    settings,
)

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic documents, with and without deliberate corruption.
CLEAN_DOCUMENTS = [(i, generate_text(i, 150)) for i in range(40)]
CORRUPTED_DOCUMENTS = [
    (100 + i, generate_text(-i, 150).upper().replace(" ", "### ")) for i in range(1, 9)
]


def compute_base_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def trusted(spark, doc_ids):
    return constant_table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(4)
    fragments = ["a ", "b ", "a b a ", "\n", "#<c>", "\r\n", "\t", "é "]
    random_rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(300)
    ]
    boundary_rows = [
        (300 + n, "a b c d e " * 2 + " ".join(map(str, range(n)))) for n in (39, 40)
    ]
    rows = random_rows + boundary_rows + EDGE_CASE_DOCUMENTS
    evaluated_df = evaluate_documents(documents(spark, rows), NgramRatios([0]))
    assert collect_sorted_rows(evaluated_df, *BASE_METRIC_COLUMNS) == in_order(
        compute_base_metrics(*row) for row in rows
    )


def test_log_ratio_matches_smoothed_multinomial_likelihoods(spark):
    rows = (
        CLEAN_DOCUMENTS[:6]
        + CORRUPTED_DOCUMENTS[:2]
        + [(50, None), (None, "Alone."), CLEAN_DOCUMENTS[0]]
    )
    num_buckets = 64
    trusted_ids = {0, 1, 2}
    punctuation = re.escape(string.punctuation)

    def extract_ngrams(text):
        tokens = re.findall(rf"[^\s{punctuation}]+|[{punctuation}]+", text or "")
        return [(token,) for token in tokens] + list(zip(tokens, [*tokens[1:], None]))

    tokens_df = constant_table(
        spark,
        {ngram[:1] for _, text in rows for ngram in extract_ngrams(text)},
        "token string",
    )
    hashes = {None: 0, **dict(tokens_df.select("token", F.hash("token")).collect())}
    bucket_by_ngram = {
        ngram: (hashes[ngram[-1]] ^ (hashes[ngram[0]] >> 16 if ngram[1:] else 0))
        % num_buckets
        for _, text in rows
        for ngram in extract_ngrams(text)
    }
    raw_counts = Counter(
        bucket_by_ngram[ngram] for _, text in rows for ngram in extract_ngrams(text)
    )
    target_counts = Counter(
        bucket_by_ngram[ngram]
        for doc_id, text in rows
        if doc_id in trusted_ids
        for ngram in extract_ngrams(text)
    )
    smoothing_weight = 2 * num_buckets / (target_counts.total() + 2 * num_buckets)

    def log_likelihood(counts, text):
        probabilities = (
            counts[bucket_by_ngram[ngram]] / counts.total()
            for ngram in extract_ngrams(text)
        )
        return sum(
            math.log((1 - smoothing_weight) * p + smoothing_weight / num_buckets)
            for p in probabilities
        )

    docs_df = documents(spark, rows)
    with settings(spark, LARGE_CORPUS_SETTINGS):
        ratios = fit_ngram_ratios(
            docs_df, trusted(spark, [*trusted_ids, 0, None, 777]), num_buckets
        )
    for (_, actual), (_, text) in zip(
        collect_sorted_rows(evaluate_documents(docs_df, ratios), "doc_id", "log_ratio"),
        in_order(rows),
    ):
        expected = (
            log_likelihood(target_counts, text) - log_likelihood(raw_counts, text)
        ) / max(len(extract_ngrams(text)), 1)
        assert actual == pytest.approx(expected, abs=1e-6)


def test_filter_drops_corrupted_and_preserves_unlabelled_clean_documents(spark):
    clean_rows = CLEAN_DOCUMENTS + [
        CLEAN_DOCUMENTS[0],
        (None, generate_text("no id", 150)),
    ]
    docs_df = documents(
        spark, clean_rows + CORRUPTED_DOCUMENTS + EDGE_CASE_DOCUMENTS[:5]
    )
    filtered_df = filter_by_quality(
        docs_df, fit_ngram_ratios(docs_df, trusted(spark, range(15)))
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == in_order(clean_rows)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    docs_df = documents(spark, CORRUPTED_DOCUMENTS + EDGE_CASE_DOCUMENTS[:2])
    empty_df = documents(spark, [])
    evaluated_df = evaluate_documents(
        docs_df, fit_ngram_ratios(docs_df, trusted(spark, []))
    )
    assert set(
        collect_sorted_rows(evaluated_df, "base_failed", "kept", "log_ratio")
    ) == {(False, True, 0.0), (True, False, 0.0)}
    assert (
        evaluate_documents(
            empty_df, fit_ngram_ratios(empty_df, trusted(spark, [1]))
        ).collect()
        == []
    )


def test_query_agrees_with_quality_labels(spark, small_data):
    evaluated_rows = queries.apply_quality_rules(spark, small_data).collect()
    expected = [
        compute_base_metrics(row["doc_id"], row["text"])
        for row in read_rows(small_data, "documents")
    ]
    assert_same_rows(
        [row[: len(BASE_METRIC_COLUMNS)] for row in evaluated_rows], expected
    )
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(small_data, "labels")
    }
    is_correct = [
        row.kept == label_by_id[row.doc_id]
        for row in evaluated_rows
        if row.doc_id in label_by_id and not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
