"""Tests that sketch estimates stay within their error bounds of exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from countrymart.analytics import estimates, queries
from countrymart.analytics.plain_sql import EXACT_COUNTRY_COUNTS, SORTED_PER_CAPITA
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_folder


def test_approx_country_counts_are_exact_at_low_cardinality(spark, tmp_path):
    data_dir = write_folder(tmp_path, **generate_messy_tables(seed=4))
    assert_same_rows(
        queries.approx_country_counts(spark, data_dir).collect(),
        run_sql(data_dir, EXACT_COUNTRY_COUNTS)[1],
    )


def test_approx_country_counts_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    feed_df = spark.range(200_000).select(
        col("id").cast("string").alias("country_norm"), lit("2020").alias("year_text")
    )
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            estimates.approx_country_counts({"feed": df}), "approx_countries"
        )
        for df in (feed_df, feed_df.union(feed_df).repartition(3))
    )
    assert counts == counts_with_duplicates == [(pytest.approx(200_000, rel=0.03),)] * 4


def test_approx_quantiles_are_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    approx_rows = collect_sorted_rows(
        queries.approx_per_capita_quantiles(spark, data_dir)
    )
    _, exact_rows = run_sql(data_dir, SORTED_PER_CAPITA)
    for (region, year, count, *values), (*group_key, incomes) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert ([region, year], count, values) == (
            group_key,
            len(incomes),
            sorted(values),
        )
        for quantile, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), values, strict=True):
            min_rank = bisect_left(incomes, value) + 1
            max_rank = bisect_right(incomes, value)
            tolerance = count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
