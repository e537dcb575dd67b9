"""A single interface to the star schema for reports and analyses."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from countrymart.functions.numbers import all_positive
from countrymart.operators.joins import lookup
from countrymart.schemas import (
    DIM_COUNTRY,
    DIM_QUALITY,
    DIM_TIME,
    FACT,
    WAREHOUSE_TABLES,
)


class Warehouse:
    """The three dimension tables and the fact table, each loaded lazily on first access.

    ``read_table`` returns a table by name, for example ``DataFolder.read`` or ``Release.read``.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = cache(read_table)

    @property
    def countries(self) -> DataFrame:
        return self._read_table(DIM_COUNTRY.name)

    @property
    def years(self) -> DataFrame:
        return self._read_table(DIM_TIME.name)

    @property
    def quality(self) -> DataFrame:
        return self._read_table(DIM_QUALITY.name)

    @property
    def fact(self) -> DataFrame:
        return self._read_table(FACT.name)

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables keyed by name, in load order."""
        return {spec.name: self._read_table(spec.name) for spec in WAREHOUSE_TABLES}

    def in_years(self, start_year: int, end_year: int) -> Warehouse:
        """Filter to an inclusive year range, collecting its few time keys for predicate pushdown on the fact table."""
        years_df = self.years.filter(col("year_value").between(start_year, end_year))
        fact_df = self.fact.filter(
            col("time_key").isin(
                [key for (key,) in years_df.select("time_key").collect()]
            )
        )
        return Warehouse(
            (self.tables() | {DIM_TIME.name: years_df, FACT.name: fact_df}).__getitem__
        )

    def dated_fact(self) -> DataFrame:
        """Inner join the fact table to the time dimension. Every year is a hot join key."""
        return lookup(self.fact, self.years, ["time_key"], "inner")

    def star(self) -> DataFrame:
        """Inner join the fact table to all three dimensions, keeping every dimension column.

        Each country has at most one fact row per year, so the joins on the country key are not skewed.
        """
        return (
            self.dated_fact()
            .join(self.countries, "country_key")
            .join(self.quality, "country_key")
        )


def filter_to_latest_usable_year(fact_df: DataFrame) -> DataFrame:
    """Return all fact rows for the latest year that has a row with both positive GDP and population."""
    latest_year_df = fact_df.filter(all_positive("gdp_usd", "population")).agg(
        F.max("time_key")
    )
    return fact_df.filter(col("time_key") == latest_year_df.scalar())
