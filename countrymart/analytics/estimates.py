"""Approximate aggregations using fixed-size sketches, which keep shuffles small at any data volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from countrymart.functions.numbers import all_positive, parse_year
from countrymart.operators.countries import with_region
from countrymart.operators.reshape import union_all
from countrymart.warehouse import Warehouse

# A sketch retains the 2^14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def approx_country_counts(
    feeds: Mapping[str, DataFrame], total_label: str = "both"
) -> DataFrame:
    """Estimate distinct countries by year, per staged feed and across all feeds (``total_label``).

    A null year marks the total over all years. Unlike Spark's HLL sketches, Theta sketches depend
    only on the set of names, so duplicates and row order do not affect the estimates.
    """
    country_years = union_all(
        df.select(
            lit(name).alias("source_name"),
            parse_year("year_text").alias("year_value"),
            "country_norm",
        )
        for name, df in feeds.items()
    )
    sketches = (
        country_years.dropna()
        .groupBy("source_name", "year_value")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("country_norm", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES))
    return (
        sketches.cube("source_name", "year_value")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("approx_countries"))
        .fillna(total_label, subset=["source_name"])
    )


def approx_per_capita_quantiles(
    warehouse: Warehouse,
    regions: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of GDP per capita in each region and year, as columns like ``p50``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        warehouse.fact.filter(all_positive("gdp_per_capita"))
        .join(with_region(warehouse.countries, regions), "country_key")
        .groupBy("region", "time_key")
        .agg(
            count("*").alias("country_count"),
            percentile_approx(
                "gdp_per_capita", probabilities, _PERCENTILE_ACCURACY
            ).alias("values"),
        )
        .withColumns(
            {
                f"p{percentile}": get("values", i)
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("values")
    )
