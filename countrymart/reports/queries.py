"""Report and dashboard queries over the tables in a data folder.

Published output is written to the ``target`` store, or to a temporary one by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from countrymart.plans.load import preview_warehouse
from countrymart.plans.staging import StagedSources
from countrymart.reports import adhoc, dashboard, standard
from countrymart.sources.database import Database
from countrymart.sources.folder import DataFolder
from countrymart.sources.scratch import scratch_path


def gdp_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's GDP and population for the latest year with usable data."""
    return standard.gdp_vs_population(DataFolder(spark, data_dir).warehouse())


def cost_vs_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost of living and purchasing power by year and country, with subtotals and a grand total."""
    return standard.cost_vs_purchasing_power(DataFolder(spark, data_dir).warehouse())


def climate_vs_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of GDP to climate index by country and year, from 2020 to 2025."""
    return standard.climate_vs_development(DataFolder(spark, data_dir).warehouse())


def commute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean GDP per capita and total person-years by traffic commute category."""
    return standard.commute_categories(DataFolder(spark, data_dir).warehouse())


def quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quality-of-life index by world region, in descending order."""
    folder = DataFolder(spark, data_dir)
    return standard.quality_by_region(folder.warehouse(), folder.regions())


def sources_to_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost-of-living report on a warehouse preview built from the landed sources."""
    sources = StagedSources.from_folder(DataFolder(spark, data_dir))
    return standard.cost_vs_purchasing_power(preview_warehouse(sources))


def query_warehouse_sql(
    spark: SparkSession, data_dir: str, sql: str = adhoc.RICH_WITH_LOW_QUALITY_SQL
) -> DataFrame:
    """Run SQL on the four warehouse tables. The default query finds rich countries with a low quality of life."""
    return adhoc.query_warehouse(DataFolder(spark, data_dir).warehouse(), sql)


def selectable_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries available for each dashboard chart, with their list positions."""
    return dashboard.selectable_countries(DataFolder(spark, data_dir).warehouse())


def sample_default_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten countries for the default cost chart."""
    return dashboard.sample_default_countries(DataFolder(spark, data_dir).warehouse())


def cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost chart data for each saved country selection."""
    folder = DataFolder(spark, data_dir)
    return dashboard.cost_comparison(
        folder.warehouse(), folder.read("country_selections")
    )


def default_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default cost chart data: all years for the ten sampled countries."""
    return dashboard.default_cost_comparison(DataFolder(spark, data_dir).warehouse())


def cost_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost chart's two bar series for each saved selection, one row per bar segment."""
    folder = DataFolder(spark, data_dir)
    return dashboard.cost_chart_series(
        folder.warehouse(), folder.read("country_selections")
    )


def efficiency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-by-year heatmap data for each saved country selection."""
    folder = DataFolder(spark, data_dir)
    return dashboard.efficiency_matrix(
        folder.warehouse(), folder.read("country_selections")
    )


def default_efficiency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default heatmap data: the first fifteen countries by name."""
    return dashboard.default_efficiency_matrix(DataFolder(spark, data_dir).warehouse())


def commute_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and colour value of each tile in the commute category treemap."""
    return dashboard.commute_treemap(DataFolder(spark, data_dir).warehouse())
