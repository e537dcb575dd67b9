"""End-to-end pipeline tests on sample documents with injected synthetic cases."""

from pathlib import Path

import pytest

import corpus_pipeline
from countrymart.sources.scratch import materialize
from tests.llm.made_up import documents, replace_random_words
from tests.support import read_rows, collect_sorted_rows, settings

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def large_batches(spark):
    with settings(spark, {BATCH_SETTING: "64m"}):
        yield


def write_documents_folder(docs_df, sample_dir, output_dir):
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    for table in ("labels", "benchmark"):
        (output_dir / f"{table}.parquet").symlink_to(
            Path(sample_dir, f"{table}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def clean_texts(small_data):
    """Return long, high-quality texts by ID that have unique mid-text excerpts and no benchmark contamination."""
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")
    }
    benchmark_items = [row["text"] for row in read_rows(small_data, "benchmark")]
    high_quality_ids = [
        row["doc_id"] for row in read_rows(small_data, "labels") if row["quality"]
    ]
    return {
        doc_id: text
        for doc_id in high_quality_ids
        if len(text := text_by_id[doc_id]) > 1500
        and len(set(text.split("\n"))) == len(text.split("\n"))
        and sum(
            text[700:730] in other or text[900:930] in other
            for other in text_by_id.values()
        )
        == 1
        and not any(item in text for item in benchmark_items)
    }


def test_each_stage_drops_expected_cases_and_clean_documents_are_packed(
    spark, small_data, clean_texts
):
    (first_id, first_text), (_, second_text), (_, third_text) = list(
        clean_texts.items()
    )[:3]
    reversed_text = " ".join(reversed(third_text.split()))
    cases_by_stage = {
        "quality_rules": {
            8001: None,
            8002: "",
            8003: "again and " * 50,
            8004: first_text.replace(" ", "### "),
        },
        "language_id": {8005: " ".join(chr(0x4E00 + i) for i in range(12))},
        "near_duplicates": {
            8006: first_text,
            8007: replace_random_words(second_text, 1, 2),
        },
        "decontamination": {
            8008: f"{reversed_text} {read_rows(small_data, 'benchmark')[0]['text']}"
        },
    }
    rows = [tuple(row.values()) for row in read_rows(small_data, "documents")]
    rows += [row for row in rows if row[0] == first_id]
    rows += [
        (doc_id, text, None, None, None)
        for cases in cases_by_stage.values()
        for doc_id, text in cases.items()
    ]
    docs_df = documents(spark, rows, SCHEMA)
    columns, input_ids = docs_df.columns, {row[0] for row in rows}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, small_data), name)
        output_ids = {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")}
        assert docs_df.columns == columns and {
            doc_id for doc_id in input_ids - output_ids if doc_id > 8000
        } == set(cases_by_stage[name])
        input_ids = output_ids
    assert clean_texts.keys() <= output_ids and docs_df.count() == len(output_ids)
    assert {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            packing_stage(spark, docs_df, small_data), "doc_id"
        )
    } == output_ids


@pytest.mark.parametrize("name", ["language_id", "near_duplicates", "packing"])
def test_python_stages_use_small_arrow_batches(spark, small_data, name):
    dict(corpus_pipeline.STAGES)[name](spark, documents(spark, [], SCHEMA), small_data)
    assert spark.conf.get(BATCH_SETTING) == str(2 << 20)


def test_run_restores_arrow_batch_size(spark, small_data, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.run(spark, small_data)
    assert spark.conf.get(BATCH_SETTING) == "64m"


def test_handles_empty_corpus(spark, small_data, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_documents_folder(documents(spark, [], SCHEMA), small_data, tmp_path),
    )
    assert packed_df.collect() == [] and "token_ids" in packed_df.columns
