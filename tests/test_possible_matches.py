"""Tests that prefiltering rows before a join keeps every match, even when the filter is saturated."""

import pytest
from pyspark.sql.functions import col

from countrymart.operators import joins


@pytest.mark.parametrize(("words", "most_others"), [(1 << 20, 10), (1, 9_000)])
def test_prefilter_does_not_drop_or_duplicate_matches(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    filtered_df = joins.prefilter_by_keys(
        spark.range(-5_000, 5_000), [col("id")], spark.range(-5_000, 5_000, 10)
    )
    candidate_keys = sorted(row.id for row in filtered_df.collect())
    assert [key for key in candidate_keys if key % 10 == 0] == list(
        range(-5_000, 5_000, 10)
    )
    assert len(candidate_keys) <= 1_000 + most_others
