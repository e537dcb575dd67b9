"""Build the country, time and quality dimensions from staged sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    transform,
    when,
)

from countrymart.defaults import CURRENT_YEAR, MISSING_CATEGORY, SEED_COUNTRIES
from countrymart.functions.numbers import index_text, coalesce_zero, parse_number
from countrymart.functions.text import title_case
from countrymart.operators.constraints import first_rejection_reason, rejected_rows
from countrymart.operators.joins import HotKeys, lookup
from countrymart.operators.ordering import number_rows
from countrymart.operators.reshape import compute_once, union_all, year_columns
from countrymart.plans.staging import extract_source_years
from countrymart.schemas import (
    ABSENT_COLUMNS,
    CATEGORY_COLUMNS,
    INDEX_TYPE,
    VALUE_COLUMNS,
)
from countrymart.session import run_concurrently
from countrymart.sources.constants import constant_table
from countrymart.sources.scratch import materialize


def list_countries(
    gdp: DataFrame, seeds: Mapping[str, str] = SEED_COUNTRIES
) -> DataFrame:
    """Return the countries to load: those in the GDP source, plus the seeds.

    ``first_row`` is each canonical name's minimum GDP ``row_id``. Seeds missing from GDP get a ``seed_code``.
    """
    gdp_countries_df = gdp.filter(col("country_norm").isNotNull()).select(
        "country_norm", "row_id"
    )
    seeds_df = constant_table(
        gdp.sparkSession, seeds.items(), "country_norm string, seed_code string"
    )
    first_row = F.min("row_id")
    return (
        union_all([gdp_countries_df, seeds_df])
        .groupBy("country_norm")
        .agg(
            first_row.alias("first_row"),
            when(first_row.isNull(), F.max("seed_code")).alias("seed_code"),
        )
    )


def attach_codes(countries_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return one row per country and ``country_code``; seeded countries use only their seed code.

    ``in_population`` indicates whether the row matched a population record.
    """
    codes_df = codes_df.withColumnRenamed("country_norm", "_coded_name")
    join_condition = (col("country_norm") == col("_coded_name")) & isnull("seed_code")
    return (
        countries_df.join(codes_df, join_condition, "left")
        .withColumn("country_code", coalesce("seed_code", "country_code"))
        .withColumn("in_population", col("_coded_name").isNotNull())
        .drop("first_row", "seed_code", "_coded_name")
    )


def country_roster(
    gdp: DataFrame, codes_df: DataFrame, seeds: Mapping[str, str] = SEED_COUNTRIES
) -> DataFrame:
    """Assign surrogate keys in order of first appearance, with seeds last, and attach country codes.

    A country without a code consumes a ``country_key`` but is not loaded into the warehouse.
    """
    sort_keys = [asc_nulls_last("first_row"), "country_norm"]
    keyed_df, codes_df = run_concurrently(
        gdp.sparkSession,
        partial(number_rows, list_countries(gdp, seeds), sort_keys, "country_key"),
        partial(materialize, codes_df, "codes"),
    )
    return attach_codes(keyed_df, codes_df)


def country_keys(roster: DataFrame) -> DataFrame:
    """Return the ``country_key`` for each canonical name that has at least one code."""
    with_code_df = roster.filter(col("country_code").isNotNull())
    return with_code_df.groupBy("country_norm").agg(
        F.min("country_key").alias("country_key")
    )


def unmatched_rows(
    staged_df: DataFrame, roster: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the staged rows dropped from a load for lack of a country key, with the rejection ``reason``."""
    country_status_df = roster.groupBy("country_norm").agg(
        bool_or("in_population").alias("_in_population"),
        (count("country_code") > 0).alias("_coded"),
    )
    reason = first_rejection_reason(
        {
            "no_name": isnull("country_norm"),
            "not_in_gdp": isnull("_coded"),
            "not_in_population": ~col("_coded") & ~col("_in_population"),
            "no_code": ~col("_coded"),
        }
    )
    joined_df = lookup(staged_df, country_status_df, ["country_norm"], hot=hot)
    return rejected_rows(joined_df.select(*staged_df.columns, reason.alias("reason")))


def build_dim_country(roster: DataFrame) -> DataFrame:
    """Build the country dimension with one row per country and code; a country's rows share one key."""
    return roster.filter(col("country_code").isNotNull()).select(
        "country_key", title_case("country_norm").alias("country_name"), "country_code"
    )


def build_dim_time(
    gdp: DataFrame, population: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the time dimension from the years in either source plus the current year. Gaps are not filled."""
    static_years = [(year,) for year in (current_year, *year_columns(gdp).values())]
    source_years_df = extract_source_years(
        *(df for df in (gdp, population) if "year_text" in df.columns)
    )
    return build_time_rows(
        source_years_df.unionByName(
            constant_table(gdp.sparkSession, static_years, "year_value int")
        ),
        current_year,
    )


def build_time_rows(years_df: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Build one time dimension row for each distinct ``year_value``."""
    return (
        years_df.select("year_value")
        .distinct()
        .select(
            col("year_value").cast("bigint").alias("time_key"),
            "year_value",
            (col("year_value") < current_year).alias("is_historical"),
            lit("Annual").alias("period_type"),
        )
    )


def clean_survey(survey: DataFrame) -> DataFrame:
    """Parse index values and fill missing categories for the columns present in ``survey``.

    Missing or unparseable values become 0, and values that overflow the column type become null.
    Columns absent from a row's source file remain null.
    """
    value_cols = [name for name in VALUE_COLUMNS if name in survey.columns]
    category_cols = [name for name in CATEGORY_COLUMNS if name in survey.columns]
    # Apply one parser over an array; nine separate parsers would generate code too large for the JVM to compile.
    parsed_indices = transform(
        array(*map(index_text, value_cols)),
        lambda text: coalesce_zero(parse_number(text)).try_cast(INDEX_TYPE),
    )
    cleaned_df = (
        compute_once(survey, {"_indices": parsed_indices})
        .withColumns({name: get("_indices", i) for i, name in enumerate(value_cols)})
        .drop("_indices")
        .fillna(MISSING_CATEGORY, subset=category_cols)
    )
    if ABSENT_COLUMNS not in survey.columns:
        return cleaned_df
    return cleaned_df.withColumns(
        {
            name: when(~array_contains(ABSENT_COLUMNS, name), col(name))
            for name in value_cols + category_cols
        }
    )


def build_dim_quality(
    survey: DataFrame, roster: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join staged survey rows to their ``country_key`` and clean them, dropping unmatched rows."""
    return clean_survey(
        lookup(survey, country_keys(roster), ["country_norm"], "inner", hot)
    )
