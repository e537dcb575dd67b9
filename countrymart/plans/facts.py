"""Build the country-year fact table. GDP determines which rows exist; population only enriches them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    min_by,
    nullif,
    when,
)

from countrymart.functions.numbers import coalesce_zero, per_capita, round_to_bigint
from countrymart.operators.countries import with_canonical_name
from countrymart.operators.joins import lookup
from countrymart.operators.reshape import union_all
from countrymart.plans.dimensions import country_keys, country_roster
from countrymart.plans.staging import (
    COUNTRY_YEAR,
    StagedSources,
    gdp_figures,
    latest_figures,
    population_figures,
)
from countrymart.schemas import GDP_TYPE
from countrymart.session import run_concurrently
from countrymart.sources.scratch import materialize

# Sentinel for a GDP cell with no year, so that the row is rejected later rather than dropped by a join.
_NO_YEAR = 0

# A key rejected for one of these reasons can have any number of source values.
CONFLICT_REASONS = ("shared_key", "no_time_key")


def fact_measures() -> list[Column]:
    """Return the three measure columns, computed from the unrounded ``gdp`` and ``population``.

    Missing values default to 0. A measure that overflows its column type is null.
    """
    gdp = coalesce_zero("gdp")
    population = coalesce_zero("population")
    return [
        gdp.try_cast(GDP_TYPE).alias("gdp_usd"),
        round_to_bigint(population).alias("population"),
        per_capita(gdp, population).alias("gdp_per_capita"),
    ]


def time_key() -> Column:
    """Derive ``time_key`` from ``year_value``. The key is the year itself, so no dimension lookup is needed."""
    return nullif("year_value", lit(_NO_YEAR)).cast("bigint").alias("time_key")


def yearly_figures(sources: StagedSources) -> DataFrame:
    """Materialize the fact table's inputs as a union of rows with either ``gdp`` or ``population``.

    Missing or unparseable values become 0, so null always means that the row came from the other source.
    """
    parsed_gdp = gdp_figures(sources.gdp).fillna(_NO_YEAR, subset=["year_value"])
    gdp_rows = parsed_gdp.select(*COUNTRY_YEAR, coalesce_zero("gdp").alias("gdp"))
    population_rows = population_figures(
        sources.population.filter(sources.in_gdp_years)
    ).select(*COUNTRY_YEAR, coalesce_zero("population").alias("population"))
    return materialize(union_all([gdp_rows, population_rows]), "figures")


def materialize_figures_and_roster(sources: StagedSources) -> tuple[DataFrame, ...]:
    """Materialize :func:`yearly_figures` and the country roster concurrently."""
    return run_concurrently(
        sources.gdp.sparkSession,
        lambda: yearly_figures(sources),
        lambda: materialize(country_roster(sources.gdp, sources.codes), "roster"),
    )


def build_fact(figures: DataFrame, roster: DataFrame) -> DataFrame:
    """Build all distinct fact rows from :func:`yearly_figures`.

    Conflicts are preserved rather than resolved: a country-year with several distinct values
    produces several rows.
    """
    gdp_rows = figures.filter(col("gdp").isNotNull())
    joined = _with_populations(
        lookup(gdp_rows, country_keys(roster), ["country_norm"], "inner"), figures
    )
    return joined.select("country_key", time_key(), *fact_measures()).distinct()


def _with_populations(gdp_rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Join each GDP row to every population for its country-year, deduplicating both sides first.

    Country-years with no population get a default of 0 before the join, because only an inner join
    can split a skewed key on either side.
    """
    populations = (
        figures.filter(col("population").isNotNull())
        .select(*COUNTRY_YEAR, "population")
        .distinct()
    )
    record_counts = figures.groupBy(*COUNTRY_YEAR).agg(
        count("population").alias("records")
    )
    defaults = record_counts.filter(col("records") == 0).select(
        *COUNTRY_YEAR, lit(0).alias("population")
    )
    return lookup(
        populations.unionByName(defaults),
        gdp_rows.drop("population").distinct(),
        COUNTRY_YEAR,
        "inner",
    )


def fact_candidates(figures: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the subset of :func:`build_fact` rows needed for validation, using a single aggregation.

    A load accepts a country-year only if all its rows are equal. Every measure is monotonic in GDP and in
    positive population, and overflows last for the GDP nearest to 0. So all rows are equal if and only if
    the rows for that value and for the extremes are equal. The result is partitioned by country, which all
    downstream checks reuse. Each country's row count is bounded by the number of calendar years.
    """

    def boundary_values(measure: str, *interior_values: Column) -> Column:
        min_value = F.min(measure)
        max_value = F.max(measure)
        values = array(
            min_value,
            *(coalesce(value, min_value) for value in interior_values),
            max_value,
        )
        return (
            when(min_value < max_value, values)
            .otherwise(array(min_value))
            .alias(measure)
        )

    min_positive = F.min(when(col("population") > 0, col("population")))
    nearest_zero = min_by("gdp", F.abs("gdp"))
    return (
        figures.groupBy(*COUNTRY_YEAR)
        .agg(
            count("gdp").alias("cells"),
            boundary_values("gdp", nearest_zero),
            boundary_values("population", min_positive),
        )
        .filter(col("cells") > 0)
        .join(country_keys(roster), "country_norm")
        .withColumn("gdp", explode_outer("gdp"))
        .withColumn("population", explode_outer("population"))
        .select("country_key", time_key(), *fact_measures())
        .repartition("country_key")
    )


def conflicting_figures(
    rejected: DataFrame, figures: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the distinct source values and rejection ``reason`` for each conflicting key in ``rejected``.

    A key with m GDP values and n populations produces m + n rows, rather than the m * n fact rows.
    """
    year = coalesce("time_key", lit(_NO_YEAR)).cast("int").alias("year_value")
    keys = (
        rejected.filter(col("reason").isin(*CONFLICT_REASONS))
        .select("country_key", year, "reason")
        .distinct()
    )
    return lookup(
        figures, keys.join(country_keys(roster), "country_key"), COUNTRY_YEAR, "inner"
    ).distinct()


def all_rejected_rows(rejected: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Reconstruct every rejected :func:`build_fact` row by joining the values in :func:`conflicting_figures`."""
    joined = _with_populations(conflicts.filter(col("gdp").isNotNull()), conflicts)
    conflicting_rows = joined.select(
        "country_key", time_key(), *fact_measures(), "reason"
    ).distinct()
    return rejected.filter(~col("reason").isin(*CONFLICT_REASONS)).unionByName(
        conflicting_rows
    )


def build_fact_as_of(
    gdp_feed: DataFrame,
    population_feed: DataFrame,
    aliases: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Build a point-in-time snapshot of the latest values published before ``cutoff``, by canonical name and year.

    The latest record is used even if its value is not numeric; there is no fallback to an older record.
    """
    before_cutoff = col("published_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    gdp = with_canonical_name(gdp_feed.filter(before_cutoff), "country_name", aliases)
    population = with_canonical_name(
        population_feed.filter(before_cutoff), "country_or_area", aliases
    )
    joined = latest_figures(gdp_figures(gdp), "gdp").join(
        latest_figures(population_figures(population), "population"),
        list(COUNTRY_YEAR),
        "left",
    )
    return joined.select(*COUNTRY_YEAR, *fact_measures())
