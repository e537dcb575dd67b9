"""Tests for the distributed operators against brute-force results, with hot keys and many partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from countrymart.operators import constraints, graphs, joins, merging, ordering, reshape
from countrymart.operators.similarity import edit_distance_join
from countrymart.schemas import DIM_COUNTRY, FACT
from countrymart.sources.constants import constant_table
from tests.brute_force import find_connected_components, edit_distance
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_table_df,
)


def skewed_rows(spark):
    """Build a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 1000)
    return spark.range(30_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = skewed_rows(spark)
    lookup_rows = [
        (0, "hot"),
        (0, "twice"),
        (None, "none"),
        *((key, "cold") for key in range(2, 900, 7)),
    ]
    lookup_df = constant_table(spark, lookup_rows, "key int, label string")
    assert collect_sorted_rows(
        joins.lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    joined_df = joins.lookup(skewed_rows(spark), spark.range(1000).toDF("key"), ["key"])
    partition_counts = Counter(
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == 0
    )
    assert max(partition_counts.values()) <= partition_counts.total() / 2


def test_salts_only_hot_keys_in_proportion_to_frequency(spark):
    key = (
        when(col("id") % 3 == 0, -1).when(col("id") % 100 == 1, -2).otherwise(col("id"))
    )
    df = spark.range(300_000).withColumn("key", key)
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert joins.HotKeys(df, ["id"]).by_salts == {}
        salted_df = df.select(
            "key", joins.HotKeys(df, ["key"]).salts().alias("salts")
        ).filter("salts > 1")
    (_, low_skew_salts), (_, high_skew_salts) = collect_sorted_rows(
        salted_df.distinct()
    )
    assert 2 <= low_skew_salts <= 16 and high_skew_salts == 200


def test_lookup_broadcasts_only_within_the_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        small_join_df, large_join_df = (
            joins.lookup(skewed_rows(spark), spark.range(n).toDF("key"), ["key"])
            for n in (9, 999)
        )
        assert "Broadcast" in get_physical_plan(small_join_df)
        assert "Broadcast" not in get_physical_plan(large_join_df)


def test_latest_breaks_ties_by_the_second_order_column(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "nameless"),
    ]
    df = constant_table(spark, rows, "key string, at int, id int, value string")
    assert collect_sorted_rows(ordering.latest(df, ["key"], ["at", "id"])) == [
        rows[3],
        rows[2],
    ]


@pytest.mark.parametrize("size", [0, 1, 5, 5000])
def test_rows_are_numbered_without_gaps_across_segments(spark, as_if_large, size):
    values = random.Random(size).sample(range(-(10**12), 10**12), size)
    numbered_df = ordering.number_rows(
        constant_table(spark, zip(values), "x bigint"), ["x"], "position"
    )
    assert collect_sorted_rows(numbered_df, "position", "x") == list(
        enumerate(sorted(values), start=1)
    )


def test_segments_split_a_hot_key(spark, as_if_large):
    segmented_df = ordering.with_segment(skewed_rows(spark), ["key", "id"])
    assert (
        max(count for _, count in segmented_df.groupBy("segment").count().collect())
        < 30_000 / 4
    )


def test_cumulative_weight_matches_running_sum(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (group, value / 100, rng.randint(1, 9))
        for group in (1, 2)
        for value in rng.sample(range(1, 900), 400)
    ]
    weighted_df = constant_table(spark, rows, "year int, value double, weight int")
    for row in ordering.with_cumulative_weight(
        weighted_df, "year", "value", "weight"
    ).collect():
        year_rows = [
            (value, weight) for year, value, weight in rows if year == row.year
        ]
        assert row.weight_below == sum(
            weight for value, weight in year_rows if value < row.value
        )
        assert row.weight_total == sum(weight for _, weight in year_rows)


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark):
    names_df = constant_table(
        spark, zip([None, *(f"name {i}" for i in range(200))]), "name string"
    )
    sample = collect_sorted_rows(
        ordering.sample_distinct_values(names_df, "name", 10, seed=42)
    )
    assert [position for position, _ in sample] == list(range(1, 11))
    assert (
        collect_sorted_rows(
            ordering.sample_distinct_values(
                names_df.union(names_df).repartition(7), "name", 10, seed=42
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            ordering.sample_distinct_values(names_df, "name", 10, seed=43)
        )
        != sample
    )
    assert (
        ordering.sample_distinct_values(names_df, "name", 500, seed=42).count() == 200
    )


def test_follow_links_resolves_long_chains_and_detects_cycles(spark):
    targets = {f"n{i}": f"n{i + 1}" for i in range(70)}
    targets |= {
        "a": "b",
        "b": "c",
        "c": "a",
        "self": "self",
        "t0": "t1",
        "t1": "a",
        "side": "n60",
    }
    paths_df = graphs.follow_links(
        constant_table(spark, targets.items(), "source string, target string")
    )
    expected = {f"n{i}": ("n70", 70 - i) for i in range(70)} | {"side": ("n70", 11)}
    assert {
        row.source: (row.target, row.hops) for row in paths_df.collect() if row.ended
    } == expected
    assert paths_df.count() == len(targets)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 2000), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 560)), (7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    components_df = graphs.connected_components(
        constant_table(spark, [*edges, (None, 1)], "a int, b int")
    )
    expected = [
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(4)
    alphabet = "abcdefghijklm é🌟"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    originals = {
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 9, 38, 39, 40, 41, 42, 43, 44, 90) * 3
    }
    variants = {
        apply_random_edits(text) for text in sorted(originals) for _ in range(4)
    }
    left_df = constant_table(spark, zip(variants), "a string")
    right_df = constant_table(spark, zip(originals), "b string")
    distances = (
        (a, b, edit_distance(a, b))
        for a in variants
        for b in originals
        if abs(len(a) - len(b)) <= 2
    )
    assert collect_sorted_rows(
        edit_distance_join(left_df, right_df, "a", "b")
    ) == sorted(row for row in distances if row[2] <= 2)


def test_flags_duplicate_keys_in_large_and_small_groups(spark, as_if_large):
    rows = [(1, value) for value in range(9000)] + [
        (2, 1),
        (2, None),
        (3, 1),
        (4, None),
    ]
    flagged_df = constraints.flag_duplicate_keys(
        constant_table(spark, rows, "key int, value int"), ["key"], "shared"
    )
    assert Counter(collect_sorted_rows(flagged_df, "key", "shared")) == {
        (1, True): 9000,
        (2, True): 2,
        (3, False): 1,
        (4, False): 1,
    }


def test_validation_reports_first_rejection_reason_per_row(spark):
    parent_tables = {
        "dim_country": create_table_df(spark, "dim_country", [(1,)]),
        "dim_time": create_table_df(spark, "dim_time", [(2020,)]),
    }
    reason_by_row = {
        (1, 2020, 5, 5, 5): None,
        (1, None, 5, 5, 5): "no_time_key",
        (1, 2021, 5, 5, 5): "shared_key",
        (1, 2021, 5, 6, None): "shared_key",
        (1, 2022, None, 5, 5): "misfit_gdp_usd",
        (2, 2020, 5, 5, 5): "not_in_dim_country",
        (1, 2023, 5, 5, 5): "not_in_dim_time",
    }
    validated_df = constraints.validate_candidates(
        create_table_df(spark, FACT.name, [*reason_by_row, *reason_by_row]),
        FACT,
        parent_tables.get,
    )
    assert Counter(collect_sorted_rows(validated_df)) == Counter(
        (*row, reason) for row, reason in reason_by_row.items()
    )


def test_string_length_limits_count_code_points(spark):
    df = create_table_df(
        spark,
        "dim_country",
        [(1, "🌟" * 100, "ééé"), (2, "x" * 101, "ABC "), (3, None, "ABCD")],
    )
    assert collect_sorted_rows(constraints.count_overflows(df, DIM_COUNTRY)) == [
        ("dim_country", "country_code", 3, 2),
        ("dim_country", "country_name", 3, 1),
    ]


def test_expectations_count_missing_columns_and_violating_rows(spark):
    results_df = constraints.check_expectations(
        spark.range(5), ["id", "absent"], {"small": col("id") < 2}
    )
    assert collect_sorted_rows(results_df) == [
        ("has_columns", 1, False),
        ("not_empty", 0, True),
        ("small", 2, False),
    ]


def test_unpivot_infers_years_from_schema_and_preserves_nulls(spark):
    wide_df = constant_table(
        spark,
        [("a", None, 2.5, "n")],
        "country string, y1999 string, `2031` double, notes string",
    )
    assert collect_sorted_rows(reshape.unpivot_years(wide_df, "cell")) == [
        ("a", "n", 1999, None),
        ("a", "n", 2031, "2.5"),
    ]
    with pytest.raises(ValueError, match="No year columns"):
        reshape.unpivot_years(wide_df.select("country"), "cell")


def test_upsert_updates_and_inserts_by_key(spark):
    target_df = constant_table(
        spark, [(1, "kept"), (2, "old")], "key int, value string"
    )
    changes_df = constant_table(spark, [(None, 2), ("new", 3)], "value string, key int")
    assert collect_sorted_rows(merging.upsert(target_df, changes_df, ["key"])) == [
        (1, "kept"),
        (2, None),
        (3, "new"),
    ]
