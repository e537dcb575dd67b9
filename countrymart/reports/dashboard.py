"""Datasets for the dashboard's cost chart, heatmap and treemap.

``selections`` has a ``selection_id`` and a ``countries`` array of user-selected names. Names are
matched exactly; duplicate, null and unknown names are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_distinct,
    explode,
    grouping,
    lit,
    when,
    zeroifnull,
)

from countrymart.defaults import REPORT_YEARS
from countrymart.operators.joins import lookup
from countrymart.operators.ordering import (
    first_distinct_values,
    members,
    number_rows,
    sample_distinct_values,
)
from countrymart.operators.reshape import pivot_years, union_all, year_columns
from countrymart.reports.standard import (
    climate_by_country_year,
    commute_categories,
    cost_by_country_year,
)
from countrymart.schemas import INPUT_SCHEMAS
from countrymart.sources.constants import constant_table
from countrymart.warehouse import Warehouse

_COST_SERIES = ["avg_cost_of_living", "avg_purchasing_power"]


def create_selection(spark: SparkSession, countries: Sequence[str] | None) -> DataFrame:
    """Create a single-row ``selections`` DataFrame from a list of countries."""
    return constant_table(spark, [(1, countries)], INPUT_SCHEMAS["country_selections"])


def _cost_rows(warehouse: Warehouse) -> DataFrame:
    cost_df = cost_by_country_year(warehouse).filter(col("country_name").isNotNull())
    return cost_df.dropna(subset=_COST_SERIES)


def _heatmap_rows(
    warehouse: Warehouse, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    climate_df = climate_by_country_year(warehouse, years).filter(
        col("country_name").isNotNull()
    )
    return climate_df.dropna(subset=["climate_quality_2025", "total_gdp_usd"])


def _explode_selections(selections: DataFrame) -> DataFrame:
    return selections.select(
        "selection_id", explode(array_distinct("countries")).alias("country_name")
    )


def selectable_countries(warehouse: Warehouse) -> DataFrame:
    """Return the countries available for each ``chart``, numbered in code-point order."""
    chart_dfs = {"cost": _cost_rows(warehouse), "heatmap": _heatmap_rows(warehouse)}
    countries_df = union_all(
        members(df, "country_name").withColumn("chart", lit(chart))
        for chart, df in chart_dfs.items()
    )
    numbered_df = number_rows(countries_df, ["chart", "country_name"], "position")
    chart_stats_df = numbered_df.groupBy("chart").agg(
        F.min("position").alias("start"), F.count("*").alias("available_countries")
    )
    # Safe to broadcast: one row per chart.
    return numbered_df.join(broadcast(chart_stats_df), "chart").select(
        "chart",
        "country_name",
        (col("position") - col("start") + 1).alias("list_position"),
        "available_countries",
    )


def sample_default_countries(
    warehouse: Warehouse, count: int = 10, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of countries for the default cost chart."""
    countries_df = members(_cost_rows(warehouse), "country_name")
    sample_df = sample_distinct_values(countries_df, "country_name", count, seed)
    return sample_df.withColumn(
        "available_countries", countries_df.agg(F.count("*")).scalar()
    )


def cost_comparison(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Return cost chart data by selection, country and year, with the number of available countries."""
    cost_df = _cost_rows(warehouse)
    country_count = cost_df.agg(count_distinct("country_name")).scalar()
    selected_df = lookup(
        _explode_selections(selections), cost_df, ["country_name"], "inner"
    )
    return selected_df.select(
        "selection_id", *cost_df.columns, country_count.alias("available_countries")
    )


def default_cost_comparison(
    warehouse: Warehouse, count: int = 10, seed: int = 42
) -> DataFrame:
    """Return the default cost chart data: all years for the countries in :func:`sample_default_countries`."""
    sample = sample_default_countries(warehouse, count, seed).collect()
    names = [row.country_name for row in sample]
    country_count = sample[0].available_countries if sample else 0
    cost_df = _cost_rows(warehouse).filter(col("country_name").isin(names))
    return cost_df.withColumn("available_countries", lit(country_count).cast("bigint"))


def cost_chart_series(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Unpivot :func:`cost_comparison` to one row per ``metric`` for a grouped bar chart."""
    return cost_comparison(warehouse, selections).unpivot(
        ["selection_id", "country_name", "year_value"],
        _COST_SERIES,
        "metric",
        "index_value",
    )


def _ratio_matrix(df: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Pivot non-null efficiency ratios to one row per country and one column per year."""
    ratio_col = "development_efficiency_ratio"
    start_year, end_year = years
    non_null_df = df.filter(col(ratio_col).isNotNull())
    return pivot_years(
        non_null_df, "country_name", ratio_col, range(start_year, end_year + 1)
    )


def _fill_charted_years(matrix_df: DataFrame, chart_window: WindowSpec) -> DataFrame:
    """Fill nulls with 0, except in years that are all null within the window, which the chart omits."""
    return matrix_df.withColumns(
        {
            year: when(F.count(year).over(chart_window) > 0, zeroifnull(year))
            for year in year_columns(matrix_df)
        }
    )


def efficiency_matrix(
    warehouse: Warehouse, selections: DataFrame, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Return heatmap data for each selection: the ratio of GDP to climate index by country and year."""
    matrix_df = _ratio_matrix(_heatmap_rows(warehouse, years), years)
    selected_df = lookup(
        _explode_selections(selections), matrix_df, ["country_name"], "inner"
    )
    # Each window partition is bounded by the size of one selection's countries array.
    chart_window = Window.partitionBy("selection_id")
    return _fill_charted_years(
        selected_df.select("selection_id", *matrix_df.columns), chart_window
    )


def default_efficiency_matrix(
    warehouse: Warehouse, count: int = 15, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Return the default heatmap data: the first ``count`` countries by name."""
    heatmap_df = _heatmap_rows(warehouse, years)
    # The broadcast table and the unpartitioned window each hold at most ``count`` rows.
    selected_df = heatmap_df.join(
        broadcast(first_distinct_values(heatmap_df, "country_name", count)),
        "country_name",
    )
    return _fill_charted_years(_ratio_matrix(selected_df, years), Window.partitionBy())


def commute_treemap(warehouse: Warehouse) -> DataFrame:
    """Return one treemap tile per commute category with a positive population, plus an ``is_root`` tile.

    A tile's area is its ``population_share`` and its colour is its mean GDP per capita. The root
    uses the population-weighted mean of the categories.
    """
    population = col("total_population")
    tiles_df = (
        commute_categories(warehouse)
        .filter(population > 0)
        .withColumn(
            "weight",
            when(col("avg_gdp_per_capita").isNotNull(), population.cast("double")),
        )
        .rollup("traffic_commute_category")
        .agg(
            (grouping("traffic_commute_category") == 1).alias("is_root"),
            F.sum(population).alias("total_population"),
            (F.sum(col("avg_gdp_per_capita") * col("weight")) / F.sum("weight")).alias(
                "colour_value"
            ),
        )
    )
    return tiles_df.withColumn(
        "population_share", population / tiles_df.agg(F.max(population)).scalar()
    )
