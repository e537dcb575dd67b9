"""Tests for the language ID string kernel and held-out accuracy. Small fixtures use synthetic languages."""

import pytest

from countrymart.llm import queries
from countrymart.llm.language_id import (
    NgramVectorizer,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.made_up import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    in_order,
    generate_text,
)
from tests.support import get_physical_plan, read_rows, collect_sorted_rows, settings

SCHEMA = "doc_id bigint, text string, lang string"
DOCUMENTS_WITHOUT_LETTERS = [
    row for row in EDGE_CASE_DOCUMENTS if not any(map(str.isalpha, row[1] or ""))
]


@pytest.fixture(scope="module")
def model(spark):
    languages = ["south"] * 400 + ["north"] * 30 + ["east"] * 5
    rows = [
        (i, generate_text(i, 60, language), language)
        for i, language in enumerate(languages)
    ]
    edge_cases = [
        (None, generate_text(1, 9), "south"),
        (900, None, "void"),
        (901, "1 2", "void"),
        (902, "text", None),
        rows[0],
    ]
    with settings(spark, LARGE_CORPUS_SETTINGS):
        return fit_language_model(
            documents(spark, rows + edge_cases, SCHEMA), most_documents=80, landmarks=24
        )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    a, b = NgramVectorizer(3).presence(["Banana-Bread", "bandana bar"])
    assert (a @ b, a @ a) == (
        len(extract_ngrams("banana bread") & extract_ngrams("bandana bar")),
        len(extract_ngrams("banana bread")),
    )


def test_vectorizer_does_not_truncate_long_text():
    long_vector, short_vector = NgramVectorizer(4).presence(
        ["a" * (2**19 - 3) + "xyz", "aaaaxyz"]
    )
    assert (long_vector == short_vector).all()


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    rows = [
        (i, generate_text(f"new{i}", 4 + 10 * i, language), language)
        for i, language in enumerate([*SYLLABLES] * 10)
    ]
    predictions_df = identify_languages(documents(spark, rows, SCHEMA), model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, language) for doc_id, _, language in rows
    ]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_returns_prediction_for_every_edge_case_document(spark, model):
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, EDGE_CASE_DOCUMENTS), model)
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert [row for row in predictions if row[1] not in SYLLABLES] == in_order(
        (row[0], "und", 0) for row in DOCUMENTS_WITHOUT_LETTERS
    )


def test_filter_drops_unknown_languages_and_preserves_other_rows(spark, model):
    north_rows = [(1, generate_text("kept", 50, "north"))] * 2
    known_language_rows = [*north_rows, (None, generate_text("kept", 50))]
    docs_df = documents(
        spark,
        [
            *known_language_rows,
            (2, "αυτό είναι ένα άλλο αλφάβητο"),
            *DOCUMENTS_WITHOUT_LETTERS,
        ],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == in_order(known_language_rows)
    assert (
        collect_sorted_rows(
            filter_by_language(docs_df, model, languages=["north"]), "doc_id", "text"
        )
        == north_rows
    )


def test_handles_empty_tables(spark, model):
    untrained_model = fit_language_model(documents(spark, [], SCHEMA))
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert collect_sorted_rows(identify_languages(docs_df, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_split(spark, medium_data):
    language_by_id = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    predictions = queries.identify_languages(spark, medium_data).collect()
    is_correct = [
        row.lang_pred == language_by_id[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert (
        len(predictions) == len(language_by_id)
        and sum(is_correct) >= 0.98 * len(is_correct) > 0
    )
