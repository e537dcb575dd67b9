"""Test a full load and every report on three small synthetic files against hand-calculated results."""

from decimal import Decimal as D

import pytest

from countrymart.plans import load
from countrymart.reports import adhoc, dashboard, standard
from countrymart.sources.constants import built_in_aliases, built_in_regions
from countrymart.warehouse import Warehouse
from tests.made_up_files import workbook, build_population_xml
from tests.support import collect_warehouse_rows, collect_sorted_rows

GDP = workbook(
    [
        ["Country", 2023, 2024, 2025],
        ["Vietnam", 400000, 450000, 500000],
        ["Atlantis", 10, 10, 10],
        [" IVORY COAST ", 80000, None, 90000],
        ["Greenland", 3000, 3300, "unknown"],
    ]
)
POPULATION = build_population_xml(
    [
        ("Viet Nam", "VNM", 2022, 99000000),
        ("Viet Nam", "VNM", 2023, 100000000),
        ("Viet Nam", "VNM", 2024, 100000000),
        ("Cote d'Ivoire", "CIV", 2023, 32000000),
        ("Cote d'Ivoire", "CIV", 2024, 32000000),
        ("Greenland", "GRL", 2023, 60000),
        ("Greenland", "GRL", 2024, None),
        ("World", "WLD", 2024, 8000000000),
    ]
)
SURVEY = b"""\
country,Purchasing Power Value,Cost of Living Value,Climate Value,Quality of Life Value,\
Traffic Commute Time Category
Vietnam,40.00,25.00,80.00,: '120.50','Low'
Ivory Coast,,45.00,'70.00',0.0,'Very High'
Greenland,100.00,100.50,10.00,'150.00',
Kosovo (Disputed Territory),50.00,30.00,75.00,130.25,'Very Low'
Narnia,1,1,1,1,'High'
"""
FILES = {"survey.csv": SURVEY, "gdp.xlsx": GDP, "population.xml": POPULATION}


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    source_dir = write_files(tmp_path_factory.mktemp("files"), FILES)
    return load.load_files(
        spark, source_dir, tmp_path_factory.mktemp("warehouse"), built_in_aliases(spark)
    )


@pytest.fixture(scope="module")
def warehouse(release):
    return Warehouse(release.read)


def test_country_keys_follow_sheet_order_with_gap_and_seed_row(warehouse):
    assert collect_sorted_rows(warehouse.countries) == [
        (1, "Viet Nam", "VNM"),
        (3, "Cote D'Ivoire", "CIV"),
        (4, "Greenland", "GRL"),
        (5, "Kosovo", "XKX"),
    ]


def test_time_dimension_includes_years_from_both_sources(warehouse):
    assert collect_sorted_rows(warehouse.years) == [
        (year, year, year < 2025, "Annual") for year in range(2022, 2026)
    ]


def test_quality_values_are_cleaned_and_categories_filled(warehouse):
    columns = (
        "purchasing_power_value",
        "climate_value",
        "quality_of_life_value",
        "traffic_commute_category",
    )
    assert collect_sorted_rows(warehouse.quality, "country_key", *columns) == [
        (1, 40, 80, D("120.50"), "'Low'"),
        (3, 0, 0, 0, "'Very High'"),
        (4, 100, 10, 0, "None"),
        (5, 50, 75, D("130.25"), "'Very Low'"),
    ]


def test_fact_table_has_one_row_per_gdp_cell_of_known_countries(warehouse):
    assert collect_sorted_rows(warehouse.fact) == [
        (1, 2023, 400000, 100000000, 4000),
        (1, 2024, 450000, 100000000, 4500),
        (1, 2025, 500000, 0, 0),
        (3, 2023, 80000, 32000000, 2500),
        (3, 2024, 0, 32000000, 0),
        (3, 2025, 90000, 0, 0),
        (4, 2023, 3000, 60000, 50000),
        (4, 2024, 3300, 0, 0),
        (4, 2025, 0, 0, 0),
    ]


def test_unmatched_rows_are_stored_with_reason(release):
    unmatched_gdp_rows = collect_sorted_rows(
        release.read("unmatched_gdp"), "country_name", "reason"
    )
    assert unmatched_gdp_rows == [("Atlantis", "not_in_population")] * 3
    assert collect_sorted_rows(
        release.read("unmatched_quality"), "country", "reason"
    ) == [("Narnia", "not_in_gdp")]
    assert release.notes["row_counts"]["fact_country_metrics"] == {"loaded": 9}


def test_cost_report_sorts_totals_first_and_rounds_half_up(warehouse):
    total = (None, D("56.833333"), D("46.666667"), D("1.22"))
    yearly_rows = [
        (*total, 1),
        ("Cote D'Ivoire", 45, 0, None, 0),
        ("Greenland", D("100.5"), 100, D("1.01"), 0),
        ("Viet Nam", 25, 40, D("0.63"), 0),
    ]
    expected = [
        (None, *total, 2),
        *((year, *row) for year in (2023, 2024, 2025) for row in yearly_rows),
    ]
    assert standard.cost_vs_purchasing_power(warehouse).collect() == expected


def test_climate_report_is_filtered_by_year_and_sorted(warehouse):
    assert standard.climate_vs_development(warehouse, years=(2024, 2025)).collect() == [
        ("Cote D'Ivoire", 2024, 0, 0, None),
        ("Greenland", 2024, 10, 3300, 330),
        ("Viet Nam", 2024, 80, 450000, 5625),
        ("Cote D'Ivoire", 2025, 0, 90000, None),
        ("Greenland", 2025, 10, 0, 0),
        ("Viet Nam", 2025, 80, 500000, 6250),
    ]


def test_commute_report_is_sorted_by_rank(warehouse):
    assert standard.commute_categories(warehouse).collect() == [
        ("'Very High'", D("833.333333"), 64000000, 1),
        ("'Low'", D("2833.333333"), 200000000, 4),
        ("None", D("16666.666667"), 60000, 6),
    ]


def test_regions_are_sorted_by_quality_and_unmapped_countries_use_default_region(
    spark, warehouse
):
    assert standard.quality_by_region(warehouse, built_in_regions(spark)).collect() == [
        ("Europe", D("130.25")),
        ("Asia", D("120.50")),
        ("Africa", 0),
        ("Antarctica", 0),
    ]


def test_cost_chart_filters_to_selection_and_counts_all_countries(spark, warehouse):
    chart_df = dashboard.cost_comparison(
        warehouse, dashboard.create_selection(spark, ["Viet Nam", "viet nam"])
    )
    assert collect_sorted_rows(
        chart_df, "year_value", "country_name", "available_countries"
    ) == [(year, "Viet Nam", 3) for year in (2023, 2024, 2025)]
    assert dashboard.cost_comparison(
        warehouse, dashboard.create_selection(spark, None)
    ).isEmpty()


def test_heatmap_excludes_countries_and_years_without_ratio(warehouse):
    assert collect_sorted_rows(dashboard.default_efficiency_matrix(warehouse)) == [
        ("Greenland", None, None, None, 300, 330, 0),
        ("Viet Nam", None, None, None, 5000, 5625, 6250),
    ]


def test_adhoc_sql_resolves_table_names_and_binds_parameters(warehouse):
    sql = """
        SELECT sum(gdp_usd) FROM fact_country_metrics JOIN dim_country USING (country_key)
        WHERE country_code = :code
    """
    assert collect_sorted_rows(
        adhoc.query_warehouse(warehouse, sql, {"code": "GRL"})
    ) == [(6300,)]


def test_duplicate_corrupt_and_notes_files_affect_only_reject_tables(
    spark, warehouse, tmp_path
):
    extra_files = {f"z-{name}": content for name, content in FILES.items()}
    extra_files |= {
        "z-cut.xml": POPULATION[:-9],
        "z-notes.xlsx": workbook([["Country", "Notes"], ["Viet Nam", "ok"]]),
    }
    source_dir = write_files(tmp_path / "files", FILES | extra_files)
    release = load.load_files(
        spark, source_dir, tmp_path / "target", built_in_aliases(spark)
    )
    assert collect_warehouse_rows(Warehouse(release.read)) == collect_warehouse_rows(
        warehouse
    )
    assert collect_sorted_rows(release.read("unreadable_files"), "file_name") == [
        ("z-cut.xml",)
    ]
    assert collect_sorted_rows(
        release.read("rejected_fact_country_metrics"), "country_key", "reason"
    ) == [(1, "no_time_key")]


def test_load_exports_matches_load_files(spark, warehouse, tmp_path):
    source_dir = write_files(tmp_path / "files", FILES)
    paths = [f"{source_dir}/{name}" for name in FILES]
    exports_warehouse = Warehouse(
        load.load_exports(
            spark, *paths, tmp_path / "target", built_in_aliases(spark)
        ).read
    )
    assert collect_warehouse_rows(exports_warehouse) == collect_warehouse_rows(
        warehouse
    )
