"""Resolve raw country names to canonical names, warehouse keys and regions.

A *canonical name* (``country_norm``) is a raw name that has been trimmed, lowercased and looked up
once in the alias table; it is null for a blank name. Its *stored key* is the minimum ``country_key``
whose lowercased name matches it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from countrymart.defaults import DEFAULT_REGION
from countrymart.functions.text import normalize_name
from countrymart.operators.joins import HotKeys, lookup
from countrymart.operators.reshape import union_all
from countrymart.schemas import RAW_NAME_COLUMNS


def _lookup_by_spelling(
    df: DataFrame,
    raw_name_col: str,
    lookup_df: DataFrame,
    join_key: str,
    skew_reference_df: DataFrame | None,
) -> DataFrame:
    key_exprs = {join_key: normalize_name(raw_name_col)}
    hot_keys = (
        None
        if skew_reference_df is None
        else HotKeys(skew_reference_df.withColumns(key_exprs), [join_key])
    )
    return lookup(df.withColumns(key_exprs), lookup_df, [join_key], hot=hot_keys)


def with_canonical_name(
    df: DataFrame,
    raw_name_col: str,
    aliases_df: DataFrame,
    skew_reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``country_norm`` unless an earlier staging step already added it.

    If ``df`` is streaming or expensive to compute, pass a ``skew_reference_df`` with a similar name
    distribution to use for hot key detection.
    """
    if "country_norm" in df.columns:
        return df
    joined_df = _lookup_by_spelling(
        df, raw_name_col, aliases_df, "alias_name", skew_reference_df
    )
    canonical_name = coalesce("target_name", "alias_name")
    return joined_df.withColumn("country_norm", canonical_name).drop(
        "alias_name", "target_name"
    )


def stored_keys(dim_country_df: DataFrame) -> DataFrame:
    """Return one row per ``country_norm`` in the dimension, with its minimum ``country_key``."""
    named_df = dim_country_df.filter(col("country_name").isNotNull())
    grouped_by_name = named_df.groupBy(lower("country_name").alias("country_norm"))
    return grouped_by_name.agg(F.min("country_key").alias("country_key"))


def spelling_keys(aliases_df: DataFrame, dim_country_df: DataFrame) -> DataFrame:
    """Map each resolvable normalized ``spelling`` to its stored key, directly or through an alias.

    Combining the two lookups up front means the much larger source feed is joined only once.
    """
    keys_df = stored_keys(dim_country_df)
    alias_matches_df = lookup(
        aliases_df.withColumnRenamed("target_name", "country_norm"),
        keys_df,
        ["country_norm"],
        "inner",
    )
    direct_matches_df = keys_df.withColumnRenamed("country_norm", "alias_name").join(
        aliases_df, "alias_name", "left_anti"
    )
    combined_df = alias_matches_df.drop("country_norm").unionByName(direct_matches_df)
    return combined_df.withColumnRenamed("alias_name", "spelling")


def with_stored_key(
    df: DataFrame,
    raw_name_col: str,
    keys_df: DataFrame,
    skew_reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``country_key`` from :func:`spelling_keys`; it is null for an unknown name."""
    return _lookup_by_spelling(
        df, raw_name_col, keys_df, "spelling", skew_reference_df
    ).drop("spelling")


def with_region(
    df: DataFrame,
    regions_df: DataFrame,
    name: str = "country_name",
    default_region: str = DEFAULT_REGION,
) -> DataFrame:
    """Add ``region`` using a case-insensitive name match, with no other normalization.

    Names listed in several regions get the minimum region name; unmatched names get ``default_region``.
    """
    region_lookup_df = regions_df.groupBy(
        lower("country_name").alias("_listed_name")
    ).agg(F.min("region_name").alias("region"))
    joined_df = lookup(
        df.withColumn("_listed_name", lower(name)), region_lookup_df, ["_listed_name"]
    )
    return joined_df.withColumn("region", coalesce("region", lit(default_region))).drop(
        "_listed_name"
    )


def count_spellings(
    sources: Mapping[str, DataFrame], by: Sequence[str] = ("source_name",)
) -> DataFrame:
    """Return the ``row_count`` for each ``raw_name`` in the landed sources, including null.

    ``by`` lists additional grouping columns: ``source_name`` or columns present in at least one source.
    """
    combined_df = union_all(
        source_df.withColumns(
            {
                "source_name": lit(source_name),
                "raw_name": col(RAW_NAME_COLUMNS[source_name]),
            }
        )
        for source_name, source_df in sources.items()
    )
    return combined_df.groupBy(*by, "raw_name").agg(count("*").alias("row_count"))


def resolve_spellings(spellings_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Add ``country_norm`` and ``via_alias`` to rows already grouped by ``raw_name``.

    Grouping has removed any key skew, so the join needs no salting.
    """
    return (
        spellings_df.withColumn("alias_name", normalize_name("raw_name"))
        .join(aliases_df, "alias_name", "left")
        .withColumn("country_norm", coalesce("target_name", "alias_name"))
        .withColumn("via_alias", col("target_name").isNotNull())
        .drop("alias_name", "target_name")
    )


def country_codes(
    population_df: DataFrame, aliases_df: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (canonical name, code) pairs in population records; the code can be null.

    If ``country_norm`` is missing, records are deduplicated by raw name and code before resolving aliases.
    """
    if "country_norm" not in population_df.columns:
        spellings_df = population_df.select(
            col("country_or_area").alias("raw_name"), "country_code"
        )
        population_df = resolve_spellings(spellings_df.distinct(), aliases_df)
    named_df = population_df.filter(col("country_norm").isNotNull())
    return named_df.select("country_norm", "country_code").distinct()
