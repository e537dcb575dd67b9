"""Tests that training samples are bounded, balanced and deterministic."""

from collections import Counter

from pyspark.sql.functions import col, lit, when

from countrymart.llm import sampling
from tests.support import collect_sorted_rows


def test_sample_respects_row_and_byte_limits_and_is_independent_of_partitioning(spark):
    lang = when(col("id") % 100 == 0, "rare").otherwise("common").alias("lang")
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("ten bytes.").alias("text"), lang
    )

    def collect_sample(df, max_bytes):
        return collect_sorted_rows(
            sampling.limit_sample(sampling.draw(df, 200, col("lang")), 150, max_bytes),
            "doc_id",
            "lang",
        )

    row_limited = collect_sample(docs_df, 10**6)
    byte_limited = collect_sample(docs_df.repartition(3), 1000)
    assert (len(row_limited), len(byte_limited)) == (150, 100) and set(
        byte_limited
    ) <= set(row_limited)
    assert min(Counter(lang for _, lang in row_limited).values()) >= 50
