"""Entry points that run each analysis on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countrymart.analytics import estimates, olap, series, statistics
from countrymart.schemas import FACT
from countrymart.sources.folder import DataFolder


def gdp_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly GDP, population and GDP per capita at world, region and country level."""
    folder = DataFolder(spark, data_dir)
    return olap.gdp_drilldown(folder.warehouse(), folder.regions())


def top_economies_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest economies per region and year."""
    folder = DataFolder(spark, data_dir)
    return olap.top_economies(folder.warehouse(), folder.regions())


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest usable year by safety, pollution and cost category, with all subtotals."""
    return olap.category_cube(DataFolder(spark, data_dir).warehouse())


def all_category_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population and mean GDP per capita by category and year for all nine metrics."""
    return olap.category_summaries(DataFolder(spark, data_dir).warehouse())


def regional_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and population-weighted mean of each index per region."""
    folder = DataFolder(spark, data_dir)
    return olap.regional_quality_profile(folder.warehouse(), folder.regions())


def quality_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries on each index, worldwide and within their region."""
    folder = DataFolder(spark, data_dir)
    return olap.quality_rankings(folder.warehouse(), folder.regions())


def gdp_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between GDP and population for each year."""
    return statistics.gdp_population_correlation(
        DataFolder(spark, data_dir).read(FACT.name)
    )


def quality_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the nine indices and GDP per capita."""
    return statistics.quality_correlations(DataFolder(spark, data_dir).warehouse())


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted Gini index and median of GDP per capita for each year."""
    return statistics.income_inequality(DataFolder(spark, data_dir).read(FACT.name))


def country_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year GDP and population growth and five-year GDP CAGR per country."""
    return series.growth_rates(DataFolder(spark, data_dir).read(FACT.name))


def per_capita_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita, forward-filling population for years where it is missing."""
    return series.per_capita_last_known(DataFolder(spark, data_dir).read(FACT.name))


def flag_gdp_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored GDP values that deviate sharply from the country's nearby years, such as unit errors."""
    return series.gdp_outliers(DataFolder(spark, data_dir).read(FACT.name))


def interpolate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in each country's population series by linear interpolation."""
    records = DataFolder(spark, data_dir).read_named("population_records")
    return series.interpolate_population(records)


def forecast_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's growth trend and project its population to 2025."""
    records = DataFolder(spark, data_dir).read_named("population_records")
    return series.forecast_population(records)


def approx_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries in each feed, per year and overall."""
    folder = DataFolder(spark, data_dir)
    feeds = {
        name: folder.read_named(name) for name in ("gdp_long", "population_records")
    }
    return estimates.approx_country_counts(feeds)


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of GDP per capita in each region and year."""
    folder = DataFolder(spark, data_dir)
    return estimates.approx_per_capita_quantiles(folder.warehouse(), folder.regions())
