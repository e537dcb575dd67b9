"""Tests for rejected rows, reruns and recovery in a full refresh, using synthetic landed tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from countrymart.audits.queries import audit_unmatched_rows
from countrymart.plans import load, queries
from countrymart.plans.plain_sql import REFRESH_WAREHOUSE
from countrymart.plans.recovery import LoadStopped
from countrymart.plans.staging import StagedSources
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import TableStore
from countrymart.warehouse import Warehouse
from tests.made_up_files import build_csv, workbook, build_population_xml
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    collect_warehouse_rows,
    track_rows_read,
    collect_sorted_rows,
    run_sql,
    create_table_df,
    write_folder,
)

NOW = datetime(2025, 3, 1)
SHEET = [
    (1, "Sound", "10"),
    (2, "Two Codes", "10"),
    (3, "Revised", "10"),
    (4, "Huge", "1e13", "1"),
    (5, "SOUND", "10.000001"),
    (6, "Codeless", "1"),
    (7, None, "1"),
]
POPULATION = [
    ("Sound", "SND", "2020", "1000"),
    ("Two Codes", "TC1", "2020", "1000"),
    ("Two Codes", "TC2", "2019", "1000"),
    *(("Revised", "REV", "2020", value) for value in ("1000", "2000", "3000", "4000")),
    ("Huge", "HUG", "2019", "1"),
    ("Codeless", None, "2020", "1"),
]
SURVEY = [
    (1, "Sound", "1"),
    (2, "sound", "1.00"),
    (3, "Revised", "1"),
    (4, "Revised", "2"),
    (5, "Two Codes"),
]


def landed(path, sheet=SHEET, population=POPULATION):
    records = [(record_id, *record, NOW) for record_id, record in enumerate(population)]
    return write_folder(
        path, gdp_wide=sheet, population_records=records, quality_survey=SURVEY
    )


def make_interrupt_callback(last_step):
    def on_progress(step):
        if step == last_step:
            raise LoadStopped

    return on_progress


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    source = landed(tmp_path_factory.mktemp("landed"))
    return load.refresh_warehouse(spark, source, tmp_path_factory.mktemp("target"))


def test_every_row_is_loaded_or_rejected_with_a_reason(release):
    assert collect_sorted_rows(load.count_load_outcomes(release)) == [
        ("conflicting_figures", "shared_key", 5),
        ("dim_country", "loaded", 4),
        ("dim_quality_of_life", "loaded", 1),
        ("dim_time", "loaded", 7),
        ("fact_country_metrics", "loaded", 16),
        ("rejected_dim_country", "shared_key", 2),
        ("rejected_dim_quality_of_life", "not_in_dim_country", 1),
        ("rejected_dim_quality_of_life", "shared_key", 2),
        ("rejected_fact_country_metrics", "misfit_gdp_usd", 1),
        ("rejected_fact_country_metrics", "not_in_dim_country", 6),
        ("unmatched_gdp", "no_code", 1),
        ("unmatched_gdp", "no_name", 1),
    ]


def test_audit_counts_rows_before_and_after_key_lookup(spark, tmp_path):
    unmatched_df = audit_unmatched_rows(
        spark, landed(tmp_path), str(tmp_path / "target")
    )
    assert collect_sorted_rows(unmatched_df, "row_id", "reason", "lost_rows") == [
        (6, "no_code", 6),
        (7, "no_name", 6),
    ]
    counts_df = TableStore(spark, tmp_path / "target").read("key_lookup_counts")
    assert collect_sorted_rows(counts_df) == [
        ("gdp_wide", 7, 5),
        ("quality_survey", 5, 5),
    ]


def test_seed_country_listed_in_gdp_sheet_still_requires_a_code(spark, tmp_path):
    source = landed(tmp_path, sheet=[(1, "Kosovo", "1"), (2, "Sound", "1")])
    assert collect_sorted_rows(queries.build_dim_country(spark, source)) == [
        (2, "Sound", "SND")
    ]


def test_staging_preserves_existing_canonical_names(spark, tmp_path):
    folder = DataFolder(spark, landed(tmp_path))
    staged = StagedSources.from_landed(
        lambda name: folder.read(name).withColumn("country_norm", lit("staged")),
        folder.aliases(),
    )
    for df in (staged.gdp, staged.population, staged.quality, staged.codes):
        assert set(collect_sorted_rows(df, "country_norm")) == {("staged",)}


def test_rejected_facts_include_every_row_with_a_duplicate_key(release):
    duplicates_df = load.rejected_facts(release).filter("reason = 'shared_key'")
    assert collect_sorted_rows(duplicates_df, "gdp_usd", "population") == [
        (10, 1000),
        (10, 2000),
        (10, 3000),
        (10, 4000),
    ]


@pytest.mark.parametrize("last_step", ["dimensions", "fact"])
def test_interrupted_refresh_publishes_nothing_and_resumes_from_completed_tables(
    spark, release, tmp_path, last_step
):
    source = landed(tmp_path / "landed")
    target = tmp_path / "target"
    with pytest.raises(LoadStopped):
        load.refresh_warehouse(
            spark, source, target, make_interrupt_callback(last_step)
        )
    assert (target / "fact_country_metrics").exists() == (last_step == "fact")
    assert not any(
        collect_warehouse_rows(Warehouse(TableStore(spark, target).read)).values()
    )

    resumed = load.refresh_warehouse(spark, source, target)
    assert collect_warehouse_rows(Warehouse(resumed.read)) == collect_warehouse_rows(
        Warehouse(release.read)
    )
    assert TableStore(spark, target).unused_folders() == []


def test_refresh_discards_previous_load_and_interrupted_load_with_different_input(
    spark, release, tmp_path
):
    source = landed(tmp_path / "landed")
    target = tmp_path / "target"
    load.copy_tables(Warehouse(release.read).tables(), TableStore(spark, target))
    with pytest.raises(LoadStopped):
        load.refresh_warehouse(
            spark, source, target, make_interrupt_callback("dimensions")
        )
    landed(source, sheet=[(1, "Huge", "1")])
    warehouse = Warehouse(load.refresh_warehouse(spark, source, target).read)
    assert collect_sorted_rows(warehouse.countries) == [
        (1, "Huge", "HUG"),
        (2, "Kosovo", "XKX"),
    ]
    assert (warehouse.fact.count(), warehouse.quality.count()) == (6, 0)


def test_load_from_files_matches_load_from_equivalent_tables(
    spark, tmp_path, as_if_large
):
    data_dir = write_folder(tmp_path, **generate_messy_tables(seed=5))
    _, expected = run_sql(data_dir, REFRESH_WAREHOUSE)
    assert expected
    assert_same_rows(
        queries.etl_files_to_warehouse(spark, data_dir).collect(), expected
    )


def test_hot_key_with_conflicting_values_is_rejected_without_join_explosion(
    spark, tmp_path
):
    sheet = [(i, "Hot", str(i)) for i in range(1000)]
    source = landed(
        tmp_path, sheet, [("Hot", "HOT", "2020", str(1000 + i)) for i in range(1000)]
    )
    release = load.refresh_warehouse(spark, source, None)
    assert release.notes["row_counts"]["conflicting_figures"] == {"shared_key": 2000}
    assert release.read("rejected_fact_country_metrics").count() <= 9


def test_in_range_value_between_two_overflows_is_rejected_as_duplicate_key(
    spark, tmp_path
):
    source = landed(
        tmp_path, [(1, "Sound", "-1e14"), (2, "Sound", "5"), (3, "Sound", "1e14")]
    )
    rejected_df = load.rejected_facts(load.refresh_warehouse(spark, source, None))
    assert collect_sorted_rows(rejected_df, "gdp_usd", "reason") == [
        (None, "shared_key"),
        (5, "shared_key"),
    ]


def test_load_reads_population_records_once(spark, tmp_path, as_if_large):
    folder = DataFolder(spark, landed(tmp_path))
    population_df, rows_read = track_rows_read(folder.read("population_records"))
    sources = StagedSources(
        folder.read("gdp_wide"),
        population_df,
        folder.read("quality_survey"),
        folder.aliases(),
    )
    load.load_warehouse(sources, TableStore(spark, None))
    assert rows_read.value == len(POPULATION)


def test_load_reads_aliases_once(spark, tmp_path):
    published_at = datetime(2025, 1, 1)
    aliases_df, rows_read = track_rows_read(
        create_table_df(spark, "country_aliases", [("old alba", "alba")])
    )
    sources = StagedSources(
        create_table_df(spark, "gdp_wide", [(1, "Old Alba", "2")]),
        create_table_df(
            spark,
            "population_records",
            [(1, " old alba", "ALB", "2020", "100", published_at)],
        ),
        create_table_df(
            spark,
            "quality_survey",
            [{"row_id": 1, "country": "OLD ALBA", "published_at": published_at}],
        ),
        aliases_df,
    )
    warehouse = Warehouse(
        load.load_warehouse(sources, TableStore(spark, tmp_path), seeds={}).read
    )
    assert rows_read.value == 1
    assert collect_sorted_rows(
        warehouse.star().filter("time_key = 2020"), "country_name", "gdp_per_capita"
    ) == [("Alba", 20000)]


def test_missing_columns_stay_null_and_fact_lineage_lists_source_files(spark, tmp_path):
    short_header = ["country", "Quality of Life Value"]
    sheet = workbook(
        [
            ["Country", 2020, "Notes"],
            ["Alba", 5, "x"],
            ["Bora", ".."],
            ["Cora", 1],
            ["cora", 2],
        ]
    )
    population = [
        ("Alba", "ALB", 2020, 100),
        ("ALBA", "ALB", "2020.0", 100),
        ("Bora", "BOR", 2020, None),
    ]
    files = [
        (1, "xlsx", "gdp", sheet),
        (
            2,
            "xml",
            "people",
            build_population_xml(
                [*population, ("Cora", "COR", 2020, 100), ("Alba", "ALB", 2019, 1)]
            ),
        ),
        (
            3,
            "csv",
            "short",
            build_csv([short_header, ["Alba", "1"], ["Bora", "2"], ["Cora", "3"]]),
        ),
        (
            4,
            "csv",
            "long",
            build_csv(
                [
                    [*short_header, "Safety Value"],
                    ["Bora", "2", ""],
                    ["Cora", "3", "5000"],
                ]
            ),
        ),
        (5, "xlsx", "again", sheet),
    ]
    lineage_df = queries.trace_fact_sources(
        spark, write_folder(tmp_path, source_files=files), str(tmp_path / "target")
    )
    assert collect_sorted_rows(lineage_df) == [
        (1, 2020, 1, "xlsx", "gdp", 1, 1),
        (1, 2020, 2, "xml", "people", 2, 2),
        (1, 2020, 5, "xlsx", "again", 1, 1),
        (2, 2020, 1, "xlsx", "gdp", 1, 0),
        (2, 2020, 2, "xml", "people", 1, 0),
        (2, 2020, 5, "xlsx", "again", 1, 0),
    ]
    quality_df = TableStore(spark, tmp_path / "target").read("dim_quality_of_life")
    assert collect_sorted_rows(
        quality_df,
        "country_key",
        "quality_of_life_value",
        "safety_value",
        "safety_category",
    ) == [(1, 1, None, None)]
