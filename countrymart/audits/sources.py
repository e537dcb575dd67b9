"""Pre-load profiling and data quality audits for source files and landed tables.

``landed_tables`` maps each landed table name to its raw DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnull,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from countrymart.functions.numbers import index_text, coalesce_zero, parse_float
from countrymart.functions.text import is_blank, title_case
from countrymart.operators.countries import (
    count_spellings,
    resolve_spellings,
    stored_keys,
)
from countrymart.operators.joins import lookup
from countrymart.operators.reshape import fill_missing_labels, stack_rows, union_all
from countrymart.plans.staging import gdp_figures, population_figures
from countrymart.schemas import METRICS
from countrymart.session import small_batches
from countrymart.sources.constants import constant_table
from countrymart.sources.files import content_digest, parse_files
from countrymart.sources.scratch import materialize

_ROW_COUNT_COLUMNS = {
    "quality_survey": "quality_rows",
    "gdp_wide": "gdp_wide_rows",
    "gdp_long": "gdp_long_rows",
    "population_records": "population_rows",
}


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report whether each source file is readable, its row count, and the file it duplicates, if any."""
    content_keys = ["file_kind", "digest"]
    with small_batches(files_df.sparkSession):
        audited_df = materialize(
            parse_files(files_df).select(
                "file_id",
                "file_kind",
                isnull("problem").alias("readable"),
                "row_count",
                length("file_bytes").cast("bigint").alias("byte_count"),
                content_digest().alias("digest"),
            ),
            "audited_files",
        )
    originals_df = audited_df.groupBy(*content_keys).agg(
        F.min("file_id").alias("original")
    )
    duplicate_of = nullif("original", "file_id").alias("copy_of")
    return (
        lookup(audited_df, originals_df, content_keys)
        .select(*audited_df.columns, duplicate_of)
        .drop("digest")
    )


def source_summary(
    landed_tables: Mapping[str, DataFrame], aliases_df: DataFrame
) -> DataFrame:
    """Count the rows, distinct raw names and distinct countries per source, including empty sources."""
    row_count = col("row_count")
    totals_df = (
        resolve_spellings(count_spellings(landed_tables), aliases_df)
        .groupBy("source_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("country_norm"), row_count)).alias("nameless_rows"),
            F.sum(when(col("via_alias"), row_count)).alias("aliased_rows"),
            F.count("raw_name").alias("spelling_count"),
            count_distinct("country_norm").alias("country_count"),
        )
    )
    sources_df = constant_table(
        aliases_df.sparkSession, zip(landed_tables), "source_name string"
    )
    return fill_missing_labels(sources_df, totals_df, counts=totals_df.columns[1:])


def name_crosswalk(
    landed_tables: Mapping[str, DataFrame], aliases_df: DataFrame
) -> DataFrame:
    """Map each raw country name in the sources to its canonical and display names."""
    name_counts_df = count_spellings(landed_tables, by=()).filter(
        col("raw_name").isNotNull()
    )
    return resolve_spellings(name_counts_df, aliases_df).select(
        "raw_name",
        "country_norm",
        title_case("country_norm").alias("display_name"),
        "via_alias",
        "row_count",
    )


def country_coverage(
    landed_tables: Mapping[str, DataFrame],
    aliases_df: DataFrame,
    dim_country_df: DataFrame,
) -> DataFrame:
    """Report row counts per source, country codes and the stored key, if any, for each canonical name."""
    name_counts_df = count_spellings(landed_tables, by=("source_name", "country_code"))
    row_counts = [
        F.sum(when(col("source_name") == source, col("row_count")).otherwise(0)).alias(
            name
        )
        for source, name in _ROW_COUNT_COLUMNS.items()
    ]
    return (
        resolve_spellings(name_counts_df, aliases_df)
        .filter(col("country_norm").isNotNull())
        .groupBy("country_norm")
        .agg(
            *row_counts,
            count_distinct("country_code").alias("code_count"),
            F.min("country_code").alias("first_code"),
        )
        .join(stored_keys(dim_country_df), "country_norm", "left")
        .withColumnRenamed("country_key", "stored_key")
    )


def find_ambiguous_codes(codes_df: DataFrame) -> DataFrame:
    """Return the (canonical name, country code) pairs that are not one-to-one.

    A load rejects a name with multiple codes. A code with multiple names may indicate a missing alias.
    """
    pairs_df = materialize(codes_df.filter(col("country_code").isNotNull()), "codes")
    codes_per_name_df = pairs_df.groupBy("country_norm").agg(
        F.count("*").alias("codes_of_name")
    )
    names_per_code_df = pairs_df.groupBy("country_code").agg(
        F.count("*").alias("names_of_code")
    )
    counts_df = lookup(pairs_df, names_per_code_df, ["country_code"]).join(
        codes_per_name_df, "country_norm"
    )
    ambiguous_df = counts_df.filter(
        (col("codes_of_name") > 1) | (col("names_of_code") > 1)
    )
    return ambiguous_df.select(*pairs_df.columns, "codes_of_name", "names_of_code")


def _value_profile_counts(**conditions: Column) -> list[Column]:
    """Build profiling aggregates over the raw ``text`` and parsed ``number`` columns."""
    is_unparsed = isnull("number")
    conditions = {
        "missing_cells": is_unparsed & is_blank("text"),
        "invalid_cells": is_unparsed & ~is_blank("text"),
        **conditions,
    }
    return [
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    ]


def year_coverage(
    gdp_wide_df: DataFrame, gdp_long_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Count countries and usable values for each staged numeric source and year."""
    sources = {
        "gdp_wide": (gdp_figures(gdp_wide_df, parse_float), "gdp"),
        "gdp_long": (gdp_figures(gdp_long_df, parse_float), "gdp"),
        "population_records": (
            population_figures(population_df, parse_float),
            "population",
        ),
    }
    values_df = union_all(
        df.select(
            lit(source).alias("source_name"),
            "year_value",
            "country_norm",
            col(f"{measure}_text").alias("text"),
            col(measure).alias("number"),
        )
        for source, (df, measure) in sources.items()
    )
    return values_df.groupBy("source_name", "year_value").agg(
        F.count("*").alias("cell_count"),
        count_distinct("country_norm").alias("country_count"),
        *_value_profile_counts(positive_cells=col("number") > 0),
    )


def profile_survey_values(survey_df: DataFrame) -> DataFrame:
    """Count missing, invalid, negative, zero and positive raw values for each metric."""
    columns_by_metric = {
        metric: {"text": col(f"{metric}_value"), "bare": index_text(f"{metric}_value")}
        for metric in METRICS
    }
    number = col("number")
    agg_exprs = _value_profile_counts(
        negative_cells=number < 0, zero_cells=number == 0, positive_cells=number > 0
    )
    profile_df = (
        survey_df.select(stack_rows("metric", columns_by_metric))
        .withColumn("number", parse_float("bare"))
        .groupBy("metric")
        .agg(*agg_exprs)
    )
    metrics_df = constant_table(survey_df.sparkSession, zip(METRICS), "metric string")
    return fill_missing_labels(
        metrics_df,
        profile_df,
        [name for name in profile_df.columns if name.endswith("_cells")],
    )


def preview_survey_cleaning(survey_df: DataFrame, count: int = 15) -> DataFrame:
    """Return the raw and cleaned quality-of-life index for the first ``count`` rows.

    ``positive_total`` counts positive values across the whole survey.
    """
    cleaned_df = survey_df.select(
        "row_id",
        "country",
        col("quality_of_life_value").alias("raw_value"),
        coalesce_zero(parse_float(index_text("quality_of_life_value"))).alias(
            "cleaned_value"
        ),
    )
    positive_count_df = cleaned_df.agg(count_if(col("cleaned_value") > 0))
    return (
        cleaned_df.orderBy("row_id")
        .limit(count)
        .withColumn("positive_total", positive_count_df.scalar())
    )


def population_series_gaps(
    population_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Find year ranges with no positive population within each country's landed time series."""
    valid_df = population_figures(population_df).filter(col("population") > 0)
    # collect_set is bounded: each name has at most 9,999 distinct years, regardless of record count.
    years_by_name_df = valid_df.groupBy(col("country_or_area").alias("raw_name")).agg(
        collect_set("year_value").alias("years")
    )
    series_df = (
        resolve_spellings(years_by_name_df, aliases_df)
        .filter(col("country_norm").isNotNull())
        .select("country_norm", explode("years").alias("year_value"))
        .groupBy("country_norm")
        .agg(sort_array(collect_set("year_value")).alias("years"))
    )
    candidate_gaps = transform(
        "years",
        lambda year, index: struct(
            (year + 1).alias("gap_start"),
            (get("years", index + 1) - 1).alias("gap_end"),
        ),
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap["gap_start"] <= gap["gap_end"])
    return series_df.select("country_norm", inline(gaps)).withColumn(
        "gap_years", col("gap_end") - col("gap_start") + 1
    )
