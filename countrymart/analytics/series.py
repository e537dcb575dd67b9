"""Per-country time series analyses.

Windows are partitioned by country with one row per year, so the number of years bounds the partition
size. Feeds are deduplicated to one observation per country-year before any window is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    get,
    last,
    lead,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)

from countrymart.defaults import CURRENT_YEAR
from countrymart.functions.numbers import all_positive, per_capita_double, parse_float
from countrymart.operators.constraints import first_rejection_reason
from countrymart.plans.staging import latest_figures, population_figures


def _country_year_window() -> WindowSpec:
    return Window.partitionBy("country_key").orderBy("time_key")


def _positive_or_null(measure: str) -> Column:
    """Return the measure if positive, otherwise null. Values of 0 or less represent missing data."""
    return when(all_positive(measure), col(measure))


def growth_rates(fact: DataFrame) -> DataFrame:
    """Compute year-over-year GDP and population growth and five-year GDP CAGR.

    A rate is null if the value for its start or end year is missing.
    """

    def growth_rate(measure: str, years: int) -> Column:
        current = _positive_or_null(measure).cast("double")
        prior = F.max(current).over(_country_year_window().rangeBetween(-years, -years))
        return (current / prior) ** (1 / years) - 1

    return fact.select(
        "country_key",
        "time_key",
        growth_rate("gdp_usd", 1).alias("gdp_growth"),
        growth_rate("population", 1).alias("population_growth"),
        growth_rate("gdp_usd", 5).alias("gdp_growth_5y"),
    )


def per_capita_last_known(fact: DataFrame) -> DataFrame:
    """Compute GDP per capita for every year with GDP, forward-filling missing population values."""
    fill_window = _country_year_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    population_year = when(all_positive("population"), col("time_key"))
    filled_cols = {
        "population_year": last(population_year, ignorenulls=True).over(fill_window),
        "population_used": last(_positive_or_null("population"), ignorenulls=True).over(
            fill_window
        ),
    }
    per_capita = per_capita_double("gdp_usd", "population_used").alias("gdp_per_head")
    with_gdp = fact.withColumns(filled_cols).filter(all_positive("gdp_usd"))
    return with_gdp.select("country_key", "time_key", *filled_cols, per_capita)


def gdp_outliers(
    fact: DataFrame, window_radius: int = 3, max_ratio: int = 5, min_neighbours: int = 3
) -> DataFrame:
    """Find GDP values that differ from their neighbours' median by more than a factor of ``max_ratio``.

    Neighbours are the country's other values within ``window_radius`` years. At least
    ``min_neighbours`` are required to flag an outlier.
    """
    preceding = collect_list("gdp_usd").over(
        _country_year_window().rangeBetween(-window_radius, -1)
    )
    following = collect_list("gdp_usd").over(
        _country_year_window().rangeBetween(1, window_radius)
    )
    count = col("neighbour_count")
    median = col("neighbour_median")
    gdp = col("gdp_usd")
    lower, upper = (
        get("neighbours", shiftright(position, 1)) for position in (count - 1, count)
    )
    direction = first_rejection_reason(
        {"high": gdp > median * max_ratio, "low": gdp * max_ratio < median}
    )
    return (
        fact.filter(all_positive("gdp_usd"))
        .select(
            "country_key",
            "time_key",
            "gdp_usd",
            concat(preceding, following).alias("neighbours"),
        )
        .withColumns(
            {
                "neighbours": sort_array("neighbours"),
                "neighbour_count": size("neighbours"),
            }
        )
        .filter(count >= min_neighbours)
        .withColumn("neighbour_median", ((lower + upper) / 2).cast("decimal(16,3)"))
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .drop("neighbours")
    )


def _observed_population(records: DataFrame) -> DataFrame:
    """Return the latest positive population value per canonical country name and year."""
    observations = population_figures(records, parse_float).filter(
        all_positive("population")
    )
    return latest_figures(observations, "population")


def interpolate_population(records: DataFrame) -> DataFrame:
    """Return each staged country's population for every year from its first observation to its last.

    Missing years are linearly interpolated and flagged with ``is_filled``.
    """
    year_window = Window.partitionBy("country_norm").orderBy("year_value")
    year = col("year_value")
    population = col("population")
    step = col("step")
    segments = _observed_population(records).withColumns(
        {
            "years": coalesce(lead(year).over(year_window) - year, lit(1)),
            "rise": zeroifnull(lead(population).over(year_window) - population),
        }
    )
    exploded = segments.withColumn("step", explode(sequence(lit(0), col("years") - 1)))
    return exploded.select(
        "country_norm",
        (year + step).alias("year_value"),
        (population + col("rise") * step / col("years")).alias("population"),
        (step > 0).alias("is_filled"),
    )


def forecast_population(
    records: DataFrame, target_year: int = CURRENT_YEAR
) -> DataFrame:
    """Project each staged country's population to ``target_year`` at its fitted constant growth rate.

    Uses least-squares regression of log population on year, and requires at least three earlier years.
    """
    log_population = log("population")
    year_offset = col("year_value") - target_year
    return (
        _observed_population(records)
        .filter(year_offset < 0)
        .groupBy("country_norm")
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.max("year_value").alias("last_year"),
            exp(regr_slope(log_population, year_offset)).alias("growth_factor"),
            exp(regr_intercept(log_population, year_offset)).alias(
                f"forecast_{target_year}"
            ),
        )
        .filter(col("years_used") >= 3)
    )
