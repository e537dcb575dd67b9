"""Data quality audits for a loaded warehouse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, lower, try_divide

from countrymart.defaults import DEFAULT_REGION
from countrymart.functions.numbers import per_capita
from countrymart.operators.constraints import find_orphan_keys
from countrymart.operators.countries import with_region
from countrymart.operators.joins import lookup
from countrymart.operators.ordering import members
from countrymart.operators.reshape import stack_rows, union_all
from countrymart.schemas import FACT, VALUE_COLUMNS, WAREHOUSE_TABLES
from countrymart.warehouse import Warehouse


def check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Return each foreign key missing from its dimension table, with its orphan row count."""
    tables = warehouse.tables()
    return union_all(
        find_orphan_keys(
            tables[child.name], tables[parent.name], parent.primary_key
        ).select(
            lit(child.name).alias("child_table"),
            lit(parent.name).alias("parent_table"),
            col(parent.primary_key[0]).alias("missing_key"),
            "orphan_rows",
        )
        for child in WAREHOUSE_TABLES
        for parent in child.parents
    )


def find_stale_per_capita(fact_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return fact rows whose stored GDP per capita is inconsistent with their GDP and population.

    The difference must exceed both one cent and the relative ``tolerance``, which allows for GDP
    rounding. A null on only one side also counts as a mismatch.
    """
    stored = col("gdp_per_capita")
    expected = col("expected_per_capita")
    max_diff = greatest(
        F.abs(expected) * lit(Decimal(str(tolerance))), lit(Decimal("0.01"))
    )
    recomputed_df = fact_df.withColumn(
        "expected_per_capita", per_capita(col("gdp_usd"), col("population"))
    )
    return recomputed_df.filter(
        (stored.isNull() != expected.isNull()) | (F.abs(stored - expected) > max_diff)
    )


def zero_fill_impact(warehouse: Warehouse, regions_df: DataFrame) -> DataFrame:
    """Compute the mean per region and measure, with and without the zeros used to fill missing values."""
    country_regions_df = with_region(warehouse.countries, regions_df)

    def build_aggregates(measure: str) -> dict[str, Column]:
        return {
            "value_count": count(measure),
            "zero_count": count_if(col(measure) == 0),
            "total": F.sum(col(measure).cast("decimal(21,2)")).cast("double"),
        }

    totals_df = union_all(
        df.join(country_regions_df, "country_key")
        .groupBy("region")
        .agg(
            stack_rows(
                "measure_name",
                {measure: build_aggregates(measure) for measure in measures},
            )
        )
        for df, measures in (
            (warehouse.fact, FACT.measures),
            (warehouse.quality, VALUE_COLUMNS),
        )
    )
    value_count = col("value_count")
    means = {
        "mean_with_zeros": col("total") / value_count,
        "mean_without_zeros": try_divide("total", value_count - col("zero_count")),
    }
    return totals_df.filter(value_count > 0).withColumns(means).drop("total")


def audit_region_lists(dim_country_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Find countries with no region mapping and region mappings that match no country."""
    countries_df = dim_country_df.withColumn("name", lower("country_name"))
    mappings_df = regions_df.withColumn("name", lower("country_name"))
    unlisted_df = lookup(
        countries_df, members(mappings_df, "name"), ["name"], "left_anti"
    ).select(
        lit("unlisted").alias("finding"),
        "country_key",
        "country_name",
        lit(DEFAULT_REGION).alias("region"),
    )
    unused_df = lookup(
        mappings_df, members(countries_df, "name"), ["name"], "left_anti"
    ).select(
        lit("unused").alias("finding"),
        "country_name",
        col("region_name").alias("region"),
    )
    return union_all([unlisted_df, unused_df])
