"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from countrymart.analytics.statistics import gdp_population_correlation
from countrymart.operators.constraints import validate_candidates
from countrymart.operators.joins import input_bytes
from countrymart.plans import load
from countrymart.registry import all_queries
from countrymart.reports import standard
from countrymart.schemas import DIM_QUALITY
from countrymart.sources.files import decode_files
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import TableStore
from countrymart.warehouse import Warehouse
from tests.support import (
    track_rows_read,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_table_df,
    write_folder,
)

QUERIES = all_queries()


def get_scan_details(plan, table):
    """Return the details of the first Parquet scan of ``table`` in a formatted plan."""
    return next(
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and f"/{table}" in node
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_fact_as_of",
        "cost_vs_purchasing_power",
        "climate_vs_development",
        "commute_categories",
        "quality_by_region",
        "efficiency_matrix",
        "gdp_drilldown",
        "quality_rankings",
        "interpolate_population",
    ],
)
def test_large_inputs_avoid_broadcast_single_partition_cartesian_and_python_nodes(
    spark, small_data, as_if_large, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_foreign_key_check_does_not_broadcast_large_parent_table(spark, tmp_path):
    folder = DataFolder(
        spark,
        write_folder(
            tmp_path, dim_country=[(key, f"Land {key}", "LND") for key in range(500)]
        ),
    )
    candidates_df = create_table_df(
        spark, "dim_quality_of_life", [(7,), (700,)]
    ).select("country_key")
    broadcast_threshold = str(input_bytes(folder.read("dim_country")) - 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        validated_df = validate_candidates(candidates_df, DIM_QUALITY, folder.read)
        assert "Broadcast" not in get_physical_plan(validated_df)
        assert collect_sorted_rows(validated_df, "country_key", "reason") == [
            (7, None),
            (700, "not_in_dim_country"),
        ]


def test_reports_prune_unused_columns(spark, small_data):
    plan = get_physical_plan(QUERIES["cost_vs_purchasing_power"](spark, small_data))
    assert "ReadSchema: struct<country_key:bigint,time_key:bigint>" in get_scan_details(
        plan, "fact_country_metrics"
    )
    assert "safety" not in get_scan_details(plan, "dim_quality_of_life")


@pytest.mark.parametrize(
    "name", ["climate_vs_development", "efficiency_matrix", "default_efficiency_matrix"]
)
def test_year_filter_is_pushed_down_to_fact_scan(spark, small_data, name):
    scan = get_scan_details(
        get_physical_plan(QUERIES[name](spark, small_data)), "fact_country_metrics"
    )
    years = re.search(r"PushedFilters: .*In\(time_key, \[(.*?)\]", scan)[1]
    assert sorted(map(int, years.split(","))) == list(range(2020, 2026))


def test_correlation_reads_fact_table_twice(spark, small_data, as_if_large):
    fact_df = DataFolder(spark, small_data).warehouse().fact
    tracked_df, rows_read = track_rows_read(fact_df)
    gdp_population_correlation(tracked_df).collect()
    assert rows_read.value == 2 * fact_df.count()


def test_cutoff_filter_is_pushed_down_to_both_feeds(spark, small_data):
    plan = get_physical_plan(QUERIES["build_fact_as_of"](spark, small_data))
    assert all(
        "LessThan(published_at" in get_scan_details(plan, feed)
        for feed in ("gdp_long", "population_records")
    )


def test_top_economies_apply_partial_limit_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_economies_by_region"](spark, small_data)
    )


def test_source_files_are_scanned_once_and_csv_decoding_needs_no_python_udf(
    spark, small_data
):
    files_df = DataFolder(spark, small_data).delivery()
    plan = get_physical_plan(decode_files(files_df))
    assert len(re.findall(r"\) Scan parquet|\) ArrowEvalPython", plan)) == 2
    assert "Python" not in get_physical_plan(decode_files(files_df, ["csv"]))


def test_reports_on_table_store_prune_year_partitions(spark, small_data, tmp_path):
    release = load.copy_tables(
        DataFolder(spark, small_data).warehouse().tables(), TableStore(spark, tmp_path)
    )
    for report in (standard.gdp_vs_population, standard.climate_vs_development):
        scan = get_scan_details(
            get_physical_plan(report(Warehouse(release.read))), "fact_country_metrics"
        )
        assert re.search("PartitionFilters: .*(Subquery|2020)", scan)


def test_latest_records_are_selected_per_partition_before_shuffle(spark, small_data):
    assert "row_number(), 1, Partial" in get_physical_plan(
        QUERIES["build_fact_as_of"](spark, small_data)
    )


def test_filters_on_parsed_values_do_not_repeat_parsing(spark, small_data):
    plan = get_physical_plan(QUERIES["forecast_population"](spark, small_data))
    assert not re.search("Condition :.*(RLIKE|regexp)", plan)
