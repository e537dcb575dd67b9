"""Drill-downs, cubes and rankings by region and category.

Region and year are low-cardinality keys with large partitions, so no window here scans a full one.
Totals are pre-aggregated and joined back; their row count does not grow with the number of countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    get,
    lit,
    percentile,
    posexplode_outer,
    row_number,
    transform,
    try_divide,
)

from countrymart.functions.aggregates import exact_mean
from countrymart.functions.numbers import all_positive, per_capita_double
from countrymart.functions.text import category_rank
from countrymart.operators.countries import with_region
from countrymart.operators.joins import lookup
from countrymart.operators.reshape import stack_rows, union_all
from countrymart.schemas import CATEGORY_COLUMNS, METRICS, PER_CAPITA_TYPE
from countrymart.sources.scratch import materialize
from countrymart.warehouse import Warehouse, filter_to_latest_usable_year

_REGION_YEAR = ["region", "time_key"]


def _share(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )


def _join_regions(df: DataFrame, warehouse: Warehouse, regions: DataFrame) -> DataFrame:
    return df.join(with_region(warehouse.countries, regions), "country_key")


def gdp_drilldown(warehouse: Warehouse, regions: DataFrame) -> DataFrame:
    """Roll up yearly GDP and population by country (level 0), region (1) and world (2).

    ``parent_share`` is a row's share of its parent's GDP. Only fact rows with positive GDP and
    population are included.
    """
    valid_facts = warehouse.fact.filter(all_positive("gdp_usd", "population"))
    countries = _join_regions(valid_facts, warehouse, regions).select(
        *_REGION_YEAR, "country_key", "gdp_usd", "population"
    )
    sums = [F.sum(measure).alias(measure) for measure in ("gdp_usd", "population")]
    region_totals = materialize(
        countries.groupBy(*_REGION_YEAR).agg(*sums), "regional_gdp"
    )
    parent_totals = region_totals.select(
        *_REGION_YEAR, col("gdp_usd").cast("double").alias("parent_gdp")
    )
    levels = (
        lookup(countries, parent_totals, _REGION_YEAR),
        region_totals.withColumn(
            "parent_gdp", F.sum("gdp_usd").over(Window.partitionBy("time_key"))
        ),
        region_totals.groupBy("time_key").agg(*sums),
    )
    rollup = union_all(
        df.withColumn("rollup_level", lit(i)) for i, df in enumerate(levels)
    )
    return rollup.select(
        "rollup_level",
        "time_key",
        "region",
        "country_key",
        col("gdp_usd").cast("decimal(25,2)").alias("total_gdp_usd"),
        col("population").alias("total_population"),
        per_capita_double("gdp_usd", "population").alias("gdp_per_head"),
        _share("gdp_usd", "parent_gdp").alias("parent_share"),
    )


def top_economies(
    warehouse: Warehouse, regions: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` economies per region and year, with their cumulative share of regional GDP."""
    economies = _join_regions(
        warehouse.fact.filter(all_positive("gdp_usd")), warehouse, regions
    )
    region_totals = economies.groupBy(*_REGION_YEAR).agg(
        F.sum("gdp_usd").alias("region_gdp")
    )
    gdp_window = Window.partitionBy(*_REGION_YEAR).orderBy(
        desc("gdp_usd"), "country_key"
    )
    # Spark also pushes the row_number limit down into each task before the shuffle.
    ranked = economies.withColumn("gdp_rank", row_number().over(gdp_window))
    return (
        ranked.filter(col("gdp_rank") <= count)
        .withColumn("running_gdp", F.sum("gdp_usd").over(gdp_window))
        .join(region_totals, _REGION_YEAR)
        .select(
            *_REGION_YEAR,
            "gdp_rank",
            "country_key",
            "country_name",
            "gdp_usd",
            _share("running_gdp", "region_gdp").alias("cumulative_share"),
        )
    )


def _category_measures() -> list[Column]:
    return [
        F.sum("population").alias("total_population"),
        exact_mean("gdp_per_capita", PER_CAPITA_TYPE).alias("avg_gdp_per_capita"),
    ]


def category_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate the latest usable year by safety, pollution and cost category, with all subtotals."""
    ranks = {
        "safety_rank": category_rank("safety_category"),
        "pollution_rank": category_rank("pollution_category"),
        "cost_rank": category_rank("cost_of_living_category"),
    }
    return (
        filter_to_latest_usable_year(warehouse.fact)
        .join(warehouse.quality.withColumns(ranks), "country_key")
        .cube(*ranks)
        .agg(
            F.count("*").alias("country_count"),
            F.sum("gdp_usd").alias("total_gdp_usd"),
            *_category_measures(),
        )
    )


def category_summaries(warehouse: Warehouse) -> DataFrame:
    """Compute population and mean GDP per capita by metric, year and category rank (``sort_order``)."""
    ranks = transform(array(*CATEGORY_COLUMNS), category_rank)
    country_ranks = warehouse.quality.select("country_key", ranks.alias("ranks"))
    return (
        warehouse.fact.join(country_ranks, "country_key")
        .select("*", posexplode_outer("ranks").alias("metric", "sort_order"))
        .groupBy("metric", "time_key", "sort_order")
        .agg(F.count("*").alias("country_count"), *_category_measures())
        .withColumn("metric", get(lit(list(METRICS)), "metric"))
    )


def _unpivot_index_values(quality: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per ``metric``, keeping only rows with a non-missing (positive) ``index_value``."""
    values = {metric: {"index_value": col(f"{metric}_value")} for metric in METRICS}
    return quality.select(*id_cols, stack_rows("metric", values)).filter(
        all_positive("index_value")
    )


def regional_quality_profile(warehouse: Warehouse, regions: DataFrame) -> DataFrame:
    """Compute the mean, exact median and population-weighted mean per region and metric.

    Missing values are excluded. An index has fewer than 100,000 possible values, so the median is
    computed from a bounded histogram.
    """
    latest_population = filter_to_latest_usable_year(warehouse.fact).filter(
        all_positive("population")
    )
    countries = _join_regions(warehouse.quality, warehouse, regions).join(
        latest_population, "country_key", "left"
    )
    histogram = (
        _unpivot_index_values(countries, "region", "population")
        .groupBy("region", "metric", "index_value")
        .agg(
            F.count("*").alias("countries"),
            F.sum(col("population").cast("double")).alias("people"),
        )
    )

    def weighted_mean(weight_col: str) -> Column:
        return _share(F.sum(col("index_value") * col(weight_col)), F.sum(weight_col))

    return histogram.groupBy("region", "metric").agg(
        F.sum("countries").alias("country_count"),
        weighted_mean("countries").alias("mean_value"),
        percentile(col("index_value").cast("double"), 0.5, col("countries")).alias(
            "median_value"
        ),
        weighted_mean("people").alias("weighted_mean"),
    )


def quality_rankings(warehouse: Warehouse, regions: DataFrame) -> DataFrame:
    """Rank countries on each non-missing index, worldwide and within their region. Ties share a rank.

    An index has fewer than 100,000 possible values, so ranks are computed on a bounded histogram
    and joined back. This avoids sorting the country rows.
    """
    quality_with_region = _join_regions(warehouse.quality, warehouse, regions)
    index_values = _unpivot_index_values(quality_with_region, "country_key", "region")
    join_keys = ["metric", "region", "index_value"]

    def count_higher_ranked(*partition_cols: str) -> Column:
        rank_window = Window.partitionBy(*partition_cols).orderBy(desc("index_value"))
        ties_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
        return F.sum("count").over(rank_window) - F.sum("count").over(ties_window)

    total_count = F.sum("count").over(Window.partitionBy("metric"))
    ranks = (
        index_values.groupBy(*join_keys)
        .count()
        .select(
            *join_keys,
            (count_higher_ranked("metric") + 1).alias("world_rank"),
            (count_higher_ranked("metric", "region") + 1).alias("region_rank"),
            ((total_count - count_higher_ranked("metric")) / total_count).alias(
                "world_percentile"
            ),
        )
    )
    return lookup(index_values, materialize(ranks, "index_ranks"), join_keys).select(
        "metric",
        "country_key",
        "region",
        "index_value",
        "world_rank",
        "region_rank",
        "world_percentile",
    )
