"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last are filters: they return rows of ``documents``
unchanged, including any extra columns. Empty input produces empty output.

Stages that run Python code configure the session to use small Arrow batches. Their results are evaluated lazily,
so the setting must stay in effect after the call; :func:`run` restores it once all results are materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countrymart.llm import decontamination, jaccard_join, language_id, quality_rules
from countrymart.llm.queries import packed_pieces, read_table
from countrymart.llm.sampling import held_out
from countrymart.session import small_batches, use_small_batches
from countrymart.sources.scratch import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or dissimilar to those labelled high quality."""
    positive_labels = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return quality_rules.filter_by_quality(
        docs, quality_rules.fit_ngram_ratios(docs, positive_labels)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``lang`` column."""
    use_small_batches(spark)
    return language_id.filter_by_language(
        docs, language_id.fit_language_model(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    use_small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty, and return each chunk with its position and token ids."""
    use_small_batches(spark)
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
