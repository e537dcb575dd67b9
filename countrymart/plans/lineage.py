"""File-level lineage from fact rows back to their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from countrymart.operators.joins import lookup
from countrymart.plans.dimensions import country_keys
from countrymart.plans.facts import time_key
from countrymart.plans.load import ROSTER_TABLE
from countrymart.plans.staging import gdp_figures, population_figures
from countrymart.schemas import FACT
from countrymart.sources.scratch import materialize
from countrymart.sources.store import Release


def trace_fact_sources(release: Release, files: DataFrame) -> DataFrame:
    """For each fact row loaded from ``files``, list the files with GDP or population rows for its country-year.

    ``source_rows`` counts those rows and ``number_rows`` counts the ones with a numeric value. This shows which
    facts a bad file affects, and which stored zeros are defaults for missing values.
    """

    def select_lineage_columns(figures: DataFrame, measure: str) -> DataFrame:
        return figures.select(
            "country_norm", time_key(), "file_id", col(measure).alias("figure")
        )

    gdp = select_lineage_columns(gdp_figures(release.read("gdp")), "gdp")
    population = select_lineage_columns(
        population_figures(release.read("population")), "population"
    )
    source_counts = (
        gdp.union(population)
        .groupBy("country_norm", "time_key", "file_id")
        .agg(count("*").alias("source_rows"), count("figure").alias("number_rows"))
    )
    facts = release.read(FACT.name).join(
        country_keys(release.read(ROSTER_TABLE)), "country_key"
    )
    lineage = lookup(
        materialize(source_counts, "source_counts"),
        facts,
        ["country_norm", "time_key"],
        "inner",
    )
    return lineage.join(files, "file_id").select(
        *FACT.primary_key,
        "file_id",
        "file_kind",
        "file_name",
        "source_rows",
        "number_rows",
    )
