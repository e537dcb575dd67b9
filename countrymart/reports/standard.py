"""The five standard reports.

Missing values are stored as 0 and included in every mean. GDP is in millions of US dollars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, lit, lower

from countrymart.defaults import REPORT_YEARS
from countrymart.functions.aggregates import exact_mean, fast_sum, mean_from_sum
from countrymart.functions.numbers import safe_ratio
from countrymart.functions.text import category_rank
from countrymart.operators.countries import with_region
from countrymart.schemas import INDEX_TYPE, PER_CAPITA_TYPE
from countrymart.warehouse import Warehouse, filter_to_latest_usable_year

# The output columns of each report that downstream consumers depend on.
REPORT_COLUMNS = {
    "gdp_vs_population": ("country_name", "population", "gdp_usd", "time_key"),
    "cost_vs_purchasing_power": (
        "year_value",
        "country_name",
        "avg_cost_of_living",
        "avg_purchasing_power",
        "avg_inflation_pressure_ratio",
        "rollup_level",
    ),
    "climate_vs_development": (
        "country_name",
        "year_value",
        "climate_quality_2025",
        "total_gdp_usd",
        "development_efficiency_ratio",
    ),
    "commute_categories": (
        "traffic_commute_category",
        "avg_gdp_per_capita",
        "total_population",
        "sort_order",
    ),
    "quality_by_region": ("region", "avg_quality_of_life_index"),
}

_COST_METRICS = ("cost_of_living", "purchasing_power")


def _index_mean(metric: str) -> Column:
    return exact_mean(f"{metric}_value", INDEX_TYPE)


def gdp_vs_population(warehouse: Warehouse) -> DataFrame:
    """Return each country's GDP and population for the latest usable year, including zeros."""
    latest_year_df = filter_to_latest_usable_year(warehouse.fact).join(
        warehouse.countries, "country_key"
    )
    return latest_year_df.select(*REPORT_COLUMNS["gdp_vs_population"])


def _cost_sums(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.star()
        .groupBy("year_value", "country_name")
        .agg(
            *(
                fast_sum(f"{metric}_value", INDEX_TYPE).alias(f"{metric}_sum")
                for metric in _COST_METRICS
            ),
            *(
                count(f"{metric}_value").alias(f"{metric}_count")
                for metric in _COST_METRICS
            ),
        )
    )


def _with_cost_means(df: DataFrame, *extra_cols: str) -> DataFrame:
    means = (
        mean_from_sum(col(f"{m}_sum"), col(f"{m}_count"), INDEX_TYPE).alias(f"avg_{m}")
        for m in _COST_METRICS
    )
    ratio = safe_ratio(
        col("avg_cost_of_living"), col("avg_purchasing_power"), "decimal(12,2)"
    )
    return df.select("year_value", "country_name", *means, *extra_cols).withColumn(
        "avg_inflation_pressure_ratio", ratio
    )


def cost_by_country_year(warehouse: Warehouse) -> DataFrame:
    """Return the detail rows of :func:`cost_vs_purchasing_power`, unsorted and without totals."""
    return _with_cost_means(_cost_sums(warehouse))


def cost_vs_purchasing_power(warehouse: Warehouse) -> DataFrame:
    """Compare cost of living and purchasing power, sorted by year and country.

    ``rollup_level`` is 0 for a country and year, 1 for a yearly subtotal and 2 for the grand total.
    Totals are rolled up from the detail sums and counts, so they are means over fact rows, not means of means.
    """
    detail_df = _cost_sums(warehouse)
    sum_exprs = [F.sum(name).alias(name) for name in detail_df.columns[2:]]
    yearly_df = detail_df.groupBy("year_value").agg(*sum_exprs)
    totals_df = yearly_df.rollup("year_value").agg(
        *sum_exprs, (grouping("year_value") + 1).alias("rollup_level")
    )
    rollup_df = detail_df.withColumn("rollup_level", lit(0)).unionByName(
        totals_df, allowMissingColumns=True
    )
    # A global sort evaluates its input twice (once to sample it), so apply the expensive division afterwards.
    report_df = _with_cost_means(
        rollup_df.orderBy("year_value", "country_name", desc("rollup_level")),
        "rollup_level",
    )
    return report_df.select(*REPORT_COLUMNS["cost_vs_purchasing_power"])


def _climate_totals(warehouse: Warehouse, years: tuple[int, int]) -> DataFrame:
    return (
        warehouse.in_years(*years)
        .star()
        .groupBy("country_name", "year_value")
        .agg(
            _index_mean("climate").alias("climate_quality_2025"),
            F.sum("gdp_usd").alias("total_gdp_usd"),
        )
    )


def _with_efficiency_ratio(totals_df: DataFrame) -> DataFrame:
    # Narrowing the dividend gives the quotient a scale of 12, enough to avoid double-rounding errors at scale 2.
    gdp = col("total_gdp_usd").cast("decimal(22,2)")
    ratio = safe_ratio(gdp, col("climate_quality_2025"), "decimal(32,2)")
    return totals_df.withColumn("development_efficiency_ratio", ratio)


def climate_by_country_year(
    warehouse: Warehouse, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Return the rows of :func:`climate_vs_development`, unsorted."""
    return _with_efficiency_ratio(_climate_totals(warehouse, years))


def climate_vs_development(
    warehouse: Warehouse, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Return the ratio of GDP to climate index for the inclusive ``years`` range, sorted by year and country.

    The quality dimension is a single snapshot, so a country's index is the same in every year.
    """
    return _with_efficiency_ratio(
        _climate_totals(warehouse, years).orderBy("year_value", "country_name")
    )


def commute_categories(warehouse: Warehouse) -> DataFrame:
    """Return mean GDP per capita and total population by commute category, from very high to very low.

    All years are included, so ``total_population`` is in person-years. Grouping is case-insensitive.
    """
    category_col = "traffic_commute_category"
    country_totals_df = warehouse.fact.groupBy("country_key").agg(
        F.sum("gdp_per_capita").alias("per_capita_sum"),
        count("gdp_per_capita").alias("per_capita_count"),
        F.sum("population").alias("population"),
    )
    return (
        country_totals_df.join(warehouse.quality, "country_key")
        .groupBy(lower(category_col))
        .agg(
            F.min(category_col).alias(category_col),
            mean_from_sum(
                F.sum("per_capita_sum"), F.sum("per_capita_count"), PER_CAPITA_TYPE
            ).alias("avg_gdp_per_capita"),
            F.sum("population").alias("total_population"),
        )
        .withColumn("sort_order", category_rank(category_col))
        .select(*REPORT_COLUMNS["commute_categories"])
        .orderBy("sort_order", category_col)
    )


def quality_by_region(warehouse: Warehouse, regions_df: DataFrame) -> DataFrame:
    """Return the mean quality-of-life index by region, in descending order. Countries are weighted equally."""
    mean_index = F.round(_index_mean("quality_of_life"), 2).alias(
        "avg_quality_of_life_index"
    )
    return (
        warehouse.quality.join(
            with_region(warehouse.countries, regions_df), "country_key"
        )
        .groupBy("region")
        .agg(mean_index)
        .orderBy(desc("avg_quality_of_life_index"), "region")
    )
