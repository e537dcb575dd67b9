"""Test that the incremental jobs are idempotent and modify only the affected data."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from countrymart.operators.countries import (
    country_codes,
    spelling_keys,
    with_canonical_name,
    with_stored_key,
)
from countrymart.operators.merging import upsert
from countrymart.operators.ordering import latest
from countrymart.plans import dimension_updates, fact_updates, load, queries
from countrymart.schemas import DIM_QUALITY, FACT
from countrymart.sources.store import TableStore
from tests.support import (
    track_rows_read,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_table_df,
    write_folder,
)

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
COUNTRIES = [(1, "Alba", "ALB"), (2, "Brevia", "BRV"), (7, "Alba", "AL2")]
FACTS = [(1, 2010, 5, 1000, 5000), (1, 2020, 10, 1000, 10000), (2, 2020, 8, 0, 0)]


@pytest.fixture
def aliases(spark):
    return create_table_df(spark, "country_aliases", [("old alba", "alba")])


@pytest.fixture
def keys(spark, aliases):
    return spelling_keys(aliases, create_table_df(spark, "dim_country", COUNTRIES))


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    rows_by_table = {
        "dim_country": COUNTRIES,
        FACT.name: FACTS,
        DIM_QUALITY.name: [(1, 50)],
    }
    load.copy_tables(
        {
            name: create_table_df(spark, name, rows_by_table[name])
            for name in rows_by_table
        },
        store,
    )
    return store


def test_gdp_upsert_uses_latest_valid_record(spark, store, keys):
    records = [
        (1, "Old Alba", "2020", "20.005", LATE),
        (2, "Alba", "2020", "15", EARLY),
        (3, "Alba", "2020", "withheld", LATE),
        (4, "Brevia", "2021", "3", EARLY),
        (5, "Nowhere", "2020", "1", EARLY),
        (6, "Alba", "FY20", "1", EARLY),
        (7, "Alba", "1999", "1", EARLY),
        (8, "Alba", "2020", "1e13", LATE),
    ]
    upsert_args = (
        store,
        create_table_df(spark, "gdp_long", records),
        keys,
        create_table_df(spark, "dim_time", [(2020,), (2021,)]),
    )
    merged_rows = collect_sorted_rows(fact_updates.upsert_gdp_revisions(*upsert_args))
    assert merged_rows == [
        (*FACTS[0], "kept"),
        (1, 2020, Decimal("20.01"), 1000, 20005, "updated"),
        (*FACTS[2], "kept"),
        (2, 2021, 3, 0, 0, "inserted"),
    ]
    assert collect_sorted_rows(
        store.read("unusable_gdp_records"), "record_id", "reason"
    ) == [
        (3, "no_number"),
        (5, "unknown_country"),
        (6, "no_year"),
        (7, "not_in_dim_time"),
        (8, "misfit_gdp_usd"),
    ]
    fact_updates.upsert_gdp_revisions(*upsert_args)
    assert collect_sorted_rows(store.read(FACT.name)) == [
        row[:-1] for row in merged_rows
    ]


def test_backfill_fills_only_missing_populations_and_is_idempotent(spark, store, keys):
    records = [
        (1, "Brevia", None, "2020", "2.5", EARLY),
        (2, "Brevia", None, "2020", "0.5", LATE),
    ]
    population_df = create_table_df(
        spark, "population_records", [*records, (3, "Alba", None, "2020", "9", LATE)]
    )
    backfilled_row = (2, 2020, 8, 3, 3200000)
    assert collect_sorted_rows(
        fact_updates.backfill_population(store, population_df, keys)
    ) == [backfilled_row]
    assert fact_updates.backfill_population(store, population_df, keys).isEmpty()
    assert collect_sorted_rows(store.read(FACT.name)) == [*FACTS[:2], backfilled_row]


def test_backfill_ranks_only_records_for_missing_populations(
    spark, store, keys, as_if_large, monkeypatch
):
    ranking_inputs = []
    monkeypatch.setattr(
        fact_updates,
        "latest",
        lambda df, *args: ranking_inputs.append(df) or latest(df, *args),
    )
    country_years = [
        (name, str(year))
        for name in ("Alba", "Brevia", "Nowhere", None)
        for year in range(2000, 2025)
    ]
    records = [
        (i, name, None, year, "4", EARLY)
        for i, (name, year) in enumerate(country_years)
    ]
    population_df = create_table_df(
        spark,
        "population_records",
        [*records, (-1, " BREVIA", None, "2020.0", "8", LATE)],
    )
    assert collect_sorted_rows(
        fact_updates.backfill_population(store, population_df, keys)
    ) == [(2, 2020, 8, 8, 1_000_000)]
    (candidates_df,) = ranking_inputs
    assert "ShuffledHashJoin" in get_physical_plan(candidates_df)
    assert collect_sorted_rows(
        candidates_df, "country_key", "time_key", "population"
    ) == [(2, 2020, 4), (2, 2020, 8)]


def test_backfill_scans_feed_once_and_filters_before_join(
    spark, store, keys, as_if_large, monkeypatch
):
    join_inputs = []
    monkeypatch.setattr(
        fact_updates,
        "with_stored_key",
        lambda df, *args: join_inputs.append(df) or with_stored_key(df, *args),
    )
    country_years = [
        (name, str(year))
        for name in ("Alba", " BREVIA", "Nowhere", None)
        for year in range(2000, 2025)
    ]
    records = [
        (i, name, None, year, "4", EARLY)
        for i, (name, year) in enumerate(country_years)
    ]
    population_df, rows_read = track_rows_read(
        create_table_df(spark, "population_records", records)
    )
    assert collect_sorted_rows(
        fact_updates.backfill_population(store, population_df, keys)
    ) == [(2, 2020, 8, 4, 2_000_000)]
    assert rows_read.value == len(records)
    assert [
        collect_sorted_rows(df, "country_or_area", "year_text") for df in join_inputs
    ] == [[(" BREVIA", "2020")]]


def test_sheet_reload_does_not_rewrite_other_year_partitions(
    spark, store, keys, tmp_path
):
    sheet_df = create_table_df(
        spark,
        "gdp_wide",
        [(1, "Alba", "1"), (2, "Old Alba", "2", "1e13"), (3, "Nowhere")],
    )
    population_df = create_table_df(
        spark, "population_records", [(1, "Alba", None, "2020", "100", EARLY)]
    )
    files_before = sorted(tmp_path.glob("**/time_key=2010/*"))
    for _ in range(2):
        fact_updates.reload_sheet_years(store, sheet_df, population_df, keys)
        zero_filled_rows = [(1, year, 0, 0, 0) for year in range(2022, 2026)]
        assert collect_sorted_rows(store.read(FACT.name)) == [
            FACTS[0],
            (1, 2020, 2, 100, 20000),
            *zero_filled_rows,
        ]
    assert files_before and sorted(tmp_path.glob("**/time_key=2010/*")) == files_before
    assert collect_sorted_rows(store.read("unused_sheet_rows"), "row_id", "reason") == [
        (1, "superseded"),
        (3, "unknown_country"),
    ]
    assert collect_sorted_rows(
        store.read("skipped_sheet_cells"), "time_key", "reason"
    ) == [(2021, "misfit_gdp_usd")]


def test_new_countries_are_inserted_once_with_next_surrogate_keys(
    spark, store, aliases
):
    codes_by_name = {
        "zed": ["ZED"],
        "ırk": ["IRK"],
        "old alba": ["ALB"],
        "twins": ["A", "B"],
        "wordy": ["LONG"],
        "bare": [],
    }
    sheet_df = with_canonical_name(
        create_table_df(spark, "gdp_wide", enumerate(codes_by_name)), "country", aliases
    )
    population_df = create_table_df(
        spark,
        "population_records",
        [(0, name, code) for name in codes_by_name for code in codes_by_name[name]],
    )
    for expected_inserts in ([(8, "Zed", "ZED"), (9, "Irk", "IRK")], []):
        extended_df = dimension_updates.extend_dim_country(
            store, sheet_df, country_codes(population_df, aliases)
        )
        assert (
            collect_sorted_rows(extended_df.filter("is_new").drop("is_new"))
            == expected_inserts
        )
    assert collect_sorted_rows(store.read("dim_country"))[:3] == COUNTRIES
    assert collect_sorted_rows(
        store.read("refused_countries"), "country_norm", "reason"
    ) == [
        ("bare", "no_code"),
        ("twins", "several_codes"),
        ("wordy", "misfit_country_code"),
        ("ırk", "display_name_taken"),
    ]


def survey(spark, *rows):
    columns = ("country", "published_at", "quality_of_life_value")
    return create_table_df(
        spark,
        "quality_survey",
        [{"row_id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)],
    )


def test_survey_merge_overwrites_all_columns_with_latest_valid_record(
    spark, store, keys
):
    survey_df = survey(
        spark,
        ("Alba", EARLY, "7"),
        ("Alba", LATE, "1000"),
        ("Brevia", EARLY, None),
        ("X", LATE, "1"),
    )
    for expected_outcomes in (["updated", "inserted"], ["updated", "updated"]):
        merged_df = dimension_updates.merge_quality_survey(store, survey_df, keys)
        columns = (
            "country_key",
            "purchasing_power_value",
            "quality_of_life_value",
            "outcome",
        )
        assert collect_sorted_rows(merged_df, *columns) == [
            (1, 0, 7, expected_outcomes[0]),
            (2, 0, 0, expected_outcomes[1]),
        ]
    assert collect_sorted_rows(
        store.read("unusable_survey_rows"), "row_id", "reason"
    ) == [
        (1, "misfit_quality_of_life_value"),
        (3, "unknown_country"),
    ]


def test_survey_append_leaves_missing_columns_null_and_does_not_fall_back_to_older_rows(
    spark, store, keys
):
    def append_and_collect(*rows):
        result_df = dimension_updates.append_quality_by_name(
            store, survey(spark, *rows), keys, ["quality_of_life_value"]
        )
        assert result_df.schema == DIM_QUALITY.schema
        return collect_sorted_rows(
            result_df,
            "country_key",
            "purchasing_power_value",
            "quality_of_life_value",
            "safety_category",
        )

    existing_row = (1, 50, None, None)
    assert append_and_collect(("Brevia", EARLY, "7"), ("Brevia", LATE, "1000")) == [
        existing_row
    ]
    assert collect_sorted_rows(store.read("skipped_survey_rows"), "reason") == [
        ("misfit_quality_of_life_value",)
    ]
    for _ in range(2):
        assert append_and_collect(("Brevia", EARLY, ": '7'"), ("Alba", LATE, "9")) == [
            existing_row,
            (2, None, 7, None),
        ]


def test_incremental_load_publishes_once_per_run_and_is_idempotent(spark, tmp_path):
    source_dir = write_folder(
        tmp_path / "source",
        dim_country=COUNTRIES,
        dim_time=[(2020, 2020, True, "Annual")],
        dim_quality_of_life=[],
        fact_country_metrics=FACTS,
        gdp_wide=[(1, "Zed")],
        gdp_long=[(1, "Zed", "2030", "1.004", LATE), (2, "Nowhere", "2031", "1", LATE)],
        population_records=[
            (1, "Zed", "ZED", "2030", "99.5", LATE),
            (2, "Brevia", "BRV", "2020", "62.5", LATE),
        ],
        quality_survey=[
            {
                "row_id": 1,
                "country": "zed",
                "quality_of_life_value": "7",
                "published_at": LATE,
            }
        ],
    )
    expected_counts = {
        "dim_country": (1, 0),
        "dim_time": (1, 0),
        DIM_QUALITY.name: (1, 0),
        FACT.name: (1, 1),
    }
    for release_no in (2, 3):
        assert collect_sorted_rows(
            queries.update_warehouse(spark, source_dir, str(tmp_path / "target"))
        ) == [
            (1, "Alba", "ALB", 2010, None, 5, 1000, 5000, None),
            (1, "Alba", "ALB", 2020, True, 10, 1000, 10000, None),
            (2, "Brevia", "BRV", 2020, True, 8, 63, 128_000, None),
            (8, "Zed", "ZED", 2030, False, 1, 100, 10_040, 7),
        ]
        release = TableStore(spark, tmp_path / "target").current()
        assert release.number == release_no
        assert {
            name: tuple(counts.values())
            for name, counts in release.notes["row_counts"].items()
        } == expected_counts
        expected_counts = dict.fromkeys(expected_counts, (0, 0))


def test_ordered_upsert_preserves_unmatched_duplicates_and_null_keys(spark):
    existing_df = create_table_df(
        spark,
        "dim_country",
        [(3, "kept"), (3, "kept"), (2, "old"), (2, "old"), (None, "old")],
    )
    updates_df = create_table_df(
        spark, "dim_country", [(2, "new"), (1, "new"), (None, "new")]
    )
    merged_df = upsert(existing_df, updates_df, ["country_key"], ordered=True)
    assert [row.country_key for row in merged_df.collect()] == [None, None, 1, 2, 3, 3]
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        upsert(existing_df, updates_df, ["country_key"])
    )


def test_incremental_load_shuffles_fact_table_once_per_merge_and_counts_each_row_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    source_dir = write_folder(
        tmp_path / "source",
        dim_country=COUNTRIES,
        dim_time=[],
        dim_quality_of_life=[],
        fact_country_metrics=[
            *FACTS,
            (2, 2010, None, 1000, None),
            (2, 2011, 1000, 1, None),
            (2, 2012, 1, None, 0),
        ],
        gdp_wide=[],
        gdp_long=[
            (1, "Alba", "2010", "5", LATE),
            (2, "Alba", "2020", "10.004", LATE),
            (3, "Brevia", "2010", "1", LATE),
            (4, "Brevia", "2011", "1000", LATE),
            (5, "Brevia", "2020", "9", LATE),
            (6, "Brevia", "2021", "9", LATE),
        ],
        population_records=[
            (year, "Brevia", "BRV", str(year), "90", LATE)
            for year in (2012, 2020, 2021)
        ],
        quality_survey=[],
    )
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if f"/{FACT.name}/" in path:
            shuffle_counts.append(
                len(re.findall(r"\) Exchange", get_physical_plan(writer._df)))
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    queries.update_warehouse(spark, source_dir, str(tmp_path / "target"))
    assert shuffle_counts == [1, 1, 1]
    row_counts = TableStore(spark, tmp_path / "target").current().notes["row_counts"]
    assert row_counts[FACT.name] == {"added": 1, "changed": 4}


def test_noop_gdp_upsert_does_not_rewrite_partition(spark, store, keys):
    gdp_df = create_table_df(spark, "gdp_long", [(1, "Alba", "2020", "77", LATE)])
    dim_time_df = create_table_df(spark, "dim_time", [(2020, 2020)])
    merged_rows = collect_sorted_rows(
        fact_updates.upsert_gdp_revisions(store, gdp_df, keys, dim_time_df)
    )
    files_before = sorted(store.read(FACT.name).inputFiles())
    assert (
        collect_sorted_rows(
            fact_updates.upsert_gdp_revisions(store, gdp_df, keys, dim_time_df)
        )
        == merged_rows
    )
    assert sorted(store.read(FACT.name).inputFiles()) == files_before


def test_gdp_upsert_keeps_all_existing_rows_with_duplicate_key(spark, keys, tmp_path):
    store = TableStore(spark, tmp_path / "repeats")
    load.copy_tables(
        {
            FACT.name: create_table_df(
                spark, FACT.name, [(1, 2020, 5, 0, 0), (1, 2020, 6, 0, 0)]
            )
        },
        store,
    )
    gdp_df = create_table_df(spark, "gdp_long", [(1, "Alba", "2020", "5", LATE)])
    merged_df = fact_updates.upsert_gdp_revisions(
        store, gdp_df, keys, create_table_df(spark, "dim_time", [(2020, 2020)])
    )
    assert collect_sorted_rows(store.read(FACT.name)) == [(1, 2020, 5, 0, 0)] * 2
    # The result fans out: each of the two rows matches both revisions of its key.
    assert collect_sorted_rows(merged_df) == [(1, 2020, 5, 0, 0, "updated")] * 4


def test_invalid_gdp_records_are_detected_without_shuffling_feed(
    spark, store, monkeypatch
):
    large_lookup_df = spark.range(100_000).selectExpr(
        "concat('land ', id) AS spelling", "id AS country_key"
    )
    country_years = [
        ("Land 1", "2020"),
        ("Land 1", "soon"),
        ("Nowhere", "2020"),
        (" ", "2020"),
        (None, "2020"),
    ]
    gdp_df = create_table_df(
        spark,
        "gdp_long",
        [(i, name, year, "5", LATE) for i, (name, year) in enumerate(country_years)],
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if "/unusable_gdp_records/" in path:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        fact_updates.upsert_gdp_revisions(
            store,
            gdp_df,
            large_lookup_df,
            create_table_df(spark, "dim_time", [(2020, 2020)]),
        )
    assert [") Exchange" in plan for plan in plans] == [False]
    assert collect_sorted_rows(
        store.read("unusable_gdp_records"), "record_id", "reason"
    ) == [
        (1, "no_year"),
        *((record_id, "unknown_country") for record_id in (2, 3, 4)),
    ]
