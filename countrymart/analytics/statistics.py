"""Correlations and inequality across countries. Stored zeros represent missing values and are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    log,
    regr_slope,
    sequence,
    struct,
    when,
)

from countrymart.functions.aggregates import (
    pearson,
    sum_population,
    has_multiple_values,
)
from countrymart.functions.numbers import all_positive
from countrymart.operators.joins import HotKeys, lookup
from countrymart.operators.ordering import with_cumulative_weight
from countrymart.operators.reshape import fill_missing_labels, stack_rows
from countrymart.schemas import METRICS
from countrymart.sources.constants import constant_table
from countrymart.sources.scratch import materialize
from countrymart.warehouse import Warehouse, filter_to_latest_usable_year

# Wide enough to represent any GDP or population value without loss of precision.
_RANKED_TYPE = "decimal(21,2)"


def _compute_average_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Materialize the ``rank`` of each ``value`` per ``measure`` and year, using the average rank for ties."""
    unpivot_expr = stack_rows(
        "measure", {name: {"value": col(name).cast(_RANKED_TYPE)} for name in measures}
    )
    histogram = (
        df.select("time_key", unpivot_expr)
        .groupBy("time_key", "measure", "value")
        .count()
    )
    cumulative = with_cumulative_weight(
        histogram.withColumn("series", struct("time_key", "measure")),
        "series",
        "value",
        "count",
    )
    rank = col("weight_below") + (col("count") + 1) / 2
    return materialize(
        cumulative.select(*histogram.columns, rank.alias("rank")), "ranks"
    )


def gdp_population_correlation(fact: DataFrame) -> DataFrame:
    """Compute yearly Pearson, log-log and Spearman correlations of GDP and population, plus elasticity.

    The fact table is scanned twice: once to rank both measures, which also identifies hot keys,
    and once to compute the correlations.
    """
    measures = ("gdp_usd", "population")
    join_keys = ["time_key", "value"]
    ranked = fact.filter(all_positive(*measures))
    ranks = _compute_average_ranks(ranked, measures)
    for measure in measures:
        measure_ranks = ranks.filter(col("measure") == measure)
        with_join_key = ranked.withColumn("value", col(measure).cast(_RANKED_TYPE))
        rank_lookup = measure_ranks.select(
            *join_keys, col("rank").alias(f"{measure}_rank")
        )
        ranked = lookup(
            with_join_key,
            rank_lookup,
            join_keys,
            hot=HotKeys(measure_ranks, join_keys, "count"),
        )

    log_gdp = log("gdp_usd")
    log_population = log("population")
    statistics = {
        "pearson": pearson("gdp_usd", "population"),
        "log_pearson": pearson(log_gdp, log_population),
        "spearman": pearson("gdp_usd_rank", "population_rank"),
        "elasticity": regr_slope(log_gdp, log_population),
    }
    both_have_variance = has_multiple_values("gdp_usd") & has_multiple_values(
        "population"
    )
    return ranked.groupBy("time_key").agg(
        count("*").alias("country_count"),
        *(
            when(both_have_variance, value).alias(name)
            for name, value in statistics.items()
        ),
    )


def quality_correlations(warehouse: Warehouse) -> DataFrame:
    """Compute pairwise correlations among the nine indices and the latest usable GDP per capita.

    Missing values are excluded pairwise: each correlation uses all countries that have both variables.
    """
    columns = {metric: f"{metric}_value" for metric in METRICS} | {
        "gdp_per_capita": "gdp_per_capita"
    }
    variables = sorted(columns)
    pairs = list(combinations(variables, 2))

    def get_pair_value(position: int) -> Column:
        variable_indices = lit([variables.index(pair[position]) for pair in pairs])
        return get("values", get(variable_indices, "pair"))

    values = array(*(col(columns[variable]).cast("double") for variable in variables))
    correlations = (
        warehouse.quality.join(
            filter_to_latest_usable_year(warehouse.fact), "country_key", "left"
        )
        .select(values.alias("values"))
        .withColumn("pair", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .select("pair", get_pair_value(0).alias("a"), get_pair_value(1).alias("b"))
        .filter(all_positive("a", "b"))
        .groupBy("pair")
        .agg(
            count("*").alias("country_count"),
            when(
                has_multiple_values("a") & has_multiple_values("b"), pearson("a", "b")
            ).alias("pearson"),
        )
    )
    pair_labels = constant_table(
        correlations.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair int, variable_a string, variable_b string",
    )
    return fill_missing_labels(pair_labels, correlations, ["country_count"]).drop(
        "pair"
    )


def income_inequality(fact: DataFrame) -> DataFrame:
    """Compute the population-weighted mean, median and Gini index of GDP per capita for each year.

    The sum of pairwise differences is derived from cumulative weights to avoid a self-join. Each
    income is weighted by the population below it minus the population above it.
    """
    income_levels = (
        fact.filter(all_positive("gdp_per_capita", "population"))
        .groupBy("time_key", "gdp_per_capita")
        .agg(
            count("*").alias("countries"), sum_population("population").alias("people")
        )
    )
    weight_below = col("weight_below")
    population = col("people")
    weight_above = col("weight_total") - weight_below - population
    income = col("gdp_per_capita").cast("double") * population
    at_or_above_median = weight_below + population >= weight_above
    return (
        with_cumulative_weight(income_levels, "time_key", "gdp_per_capita", "people")
        .groupBy("time_key")
        .agg(
            F.sum("countries").alias("country_count"),
            (F.sum(income) / F.sum(population)).alias("weighted_mean"),
            F.min(when(at_or_above_median, col("gdp_per_capita"))).alias(
                "weighted_median"
            ),
            (
                F.sum(income * (weight_below - weight_above))
                / (F.sum(income) * F.sum(population))
            ).alias("gini"),
        )
    )
