"""Record linkage between sheet countries that have no stored key and existing warehouse countries.

Neither name nor GDP is sufficient alone: different countries can have near-identical names, and in a large
dataset some have near-identical GDP. Candidate pairs come from two equi-joins on composite blocking keys: a
similar token plus a GDP band, and three identical GDP values. Frequent blocking keys are never dropped, so a
match does not depend on which other countries are present. In both cases the GDP series must also agree.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    median,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from countrymart.functions.arrays import array_literal
from countrymart.functions.numbers import all_positive
from countrymart.functions.text import decompose_unicode
from countrymart.operators.countries import stored_keys
from countrymart.operators.joins import lookup
from countrymart.operators.ordering import latest
from countrymart.operators.reshape import year_columns
from countrymart.operators.similarity import edit_distance_join
from countrymart.plans.facts import time_key
from countrymart.plans.staging import gdp_figures
from countrymart.schemas import GDP_TYPE
from countrymart.session import run_concurrently
from countrymart.sources.scratch import materialize
from countrymart.warehouse import Warehouse

# Number of years with identical GDP (to the cent) needed to match two countries regardless of name.
IDENTICAL_YEARS = 3

_PAIR_KEYS = ["country_norm", "country_key"]


def link_renamed_countries(
    sheet: DataFrame,
    warehouse: Warehouse,
    min_name_similarity: float = 0.5,
    max_gdp_gap: float = 0.05,
) -> DataFrame:
    """Return one row per canonical name in the staged wide ``sheet`` that has no stored key.

    ``country_key`` and ``country_name`` identify the best match, or are null if none meets the thresholds.
    The match metrics are ``name_similarity`` (0 to 1), ``shared_years`` (years with GDP on both sides), and
    ``gdp_gap`` (the median relative difference over those years). ``link_score`` (0 to 1) weights name
    and GDP similarity equally.
    """
    unmatched = latest(
        sheet.filter(col("country_norm").isNotNull()), ["country_norm"], ["row_id"]
    )
    unmatched = unmatched.join(
        stored_keys(warehouse.countries), "country_norm", "left_anti"
    )
    stored = warehouse.countries.select("country_key", "country_name")
    unmatched, stored = run_concurrently(
        sheet.sparkSession,
        partial(
            materialize,
            unmatched.withColumn("words", _tokenize_name("country_norm")),
            "unkeyed",
        ),
        partial(
            materialize,
            stored.withColumn("words", _tokenize_name("country_name")),
            "stored",
        ),
    )
    new_gdp = (
        gdp_figures(unmatched)
        .select(
            "country_norm", time_key(), col("gdp").try_cast(GDP_TYPE).alias("gdp_usd")
        )
        .filter(all_positive("gdp_usd"))
    )
    in_sheet_years = col("time_key").isin(*year_columns(sheet).values())
    old_gdp = warehouse.fact.filter(in_sheet_years & all_positive("gdp_usd"))

    new_terms, old_terms = run_concurrently(
        sheet.sparkSession,
        partial(_build_blocking_terms, unmatched, "country_norm", min_name_similarity),
        partial(_build_blocking_terms, stored, "country_key", min_name_similarity),
    )
    candidates = _match_by_name_and_gdp(
        new_terms, old_terms, new_gdp, old_gdp, max_gdp_gap
    ).union(
        _match_by_identical_gdp(new_gdp, old_gdp, list(year_columns(sheet).values()))
    )
    similarity = col("name_similarity")
    gap = col("gdp_gap")
    links = (
        _compare_series(candidates.distinct(), new_gdp, old_gdp)
        .filter(gap <= max_gdp_gap)
        .join(
            unmatched.select("country_norm", col("words").alias("new_words")),
            "country_norm",
        )
        .join(stored, "country_key")
        .withColumn("name_similarity", _trigram_overlap("new_words", "words"))
        .filter(
            (similarity >= min_name_similarity)
            | (col("identical_years") >= IDENTICAL_YEARS)
        )
        .withColumn("link_score", (similarity + 1 - gap / max_gdp_gap) / 2)
    )
    link_columns = [
        "country_key",
        "country_name",
        "name_similarity",
        "shared_years",
        "gdp_gap",
    ]
    best_links = links.groupBy("country_norm").agg(
        min_by(
            struct(*link_columns, "link_score"),
            struct(-col("link_score"), "country_key"),
        ).alias("link")
    )
    return unmatched.join(best_links, "country_norm", "left").select(
        "country_norm", "link.*"
    )


def _tokenize_name(column: str) -> Column:
    """Split a name into lowercase tokens, stripping accents and punctuation."""
    unaccented = regexp_replace(decompose_unicode(lower(column)), r"\p{M}+", "")
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{Nd}]+"), 0)


def _build_blocking_terms(
    countries: DataFrame, key: str, min_similarity: float
) -> DataFrame:
    """Return one row per country and blocking ``term``: each name token, plus all tokens concatenated.

    A name's most frequent tokens cannot by themselves make it match a longer name while they cover less than
    ``min_similarity`` of its length. All other terms are flagged as discriminative in the ``telling`` column.
    """
    tokens = countries.select(key, explode(array_distinct("words")).alias("term"))
    token_counts = lookup(tokens, tokens.groupBy("term").count(), ["term"], "inner")
    country_window = Window.partitionBy(key)
    length_sum = F.sum(length("term"))
    frequency_window = country_window.orderBy(desc("count"), length("term"), "term")
    is_discriminative = length_sum.over(
        frequency_window
    ) >= min_similarity * length_sum.over(country_window)
    full_names = countries.filter(size("words") > 1).select(
        key, array_join("words", ""), lit(True)
    )
    return materialize(
        token_counts.select(key, "term", is_discriminative.alias("telling")).union(
            full_names
        ),
        "terms",
    )


def _match_by_name_and_gdp(
    new_terms: DataFrame,
    old_terms: DataFrame,
    new_gdp: DataFrame,
    old_gdp: DataFrame,
    max_gap: float,
) -> DataFrame:
    """Return candidate pairs with similar terms and GDP in the same or adjacent bands in at least one year.

    Terms are similar within two edits and at most one edit per three characters; at least one of the two
    must be discriminative. Bands are ``max_gap`` wide, because a pair whose median gap is within ``max_gap``
    has at least one year within it too.
    """
    new_vocab, old_vocab = (
        materialize(df.select("term").distinct(), "vocabulary")
        for df in (new_terms, old_terms)
    )
    similar_terms = edit_distance_join(
        new_vocab, old_vocab.toDF("old_term"), "term", "old_term"
    )
    similar_terms = materialize(
        similar_terms.filter(3 * col("edit_distance") <= length("term")), "alike"
    )
    band = floor(log("gdp_usd") / -math.log1p(-max_gap))
    new_blocks = (
        lookup(new_terms, similar_terms, ["term"], "inner")
        .join(new_gdp, "country_norm")
        .withColumn("band", explode(sequence(band - 1, band + 1)))
    )
    join_flags = explode(
        when(col("telling"), lit([True, False])).otherwise(lit([True]))
    )
    old_blocks = old_terms.join(old_gdp, "country_key").select(
        "country_key",
        col("term").alias("old_term"),
        join_flags.alias("telling"),
        "time_key",
        band.alias("band"),
    )
    return (
        new_blocks.hint("merge")
        .join(old_blocks, ["old_term", "telling", "time_key", "band"])
        .select(*_PAIR_KEYS)
    )


def _match_by_identical_gdp(
    new_gdp: DataFrame, old_gdp: DataFrame, years: list[int]
) -> DataFrame:
    """Return candidate pairs with identical GDP in at least ``IDENTICAL_YEARS`` of the sheet's ``years``."""
    year_combinations = array_literal(
        list(combinations(years, IDENTICAL_YEARS)), "array<array<bigint>>"
    )
    gdp_columns = [
        try_element_at("series", col("years")[i]).alias(f"figure_{i}")
        for i in range(IDENTICAL_YEARS)
    ]

    def explode_combinations(gdp: DataFrame, key: str) -> DataFrame:
        series = map_from_entries(collect_list(struct("time_key", "gdp_usd"))).alias(
            "series"
        )
        exploded = (
            gdp.groupBy(key).agg(series).withColumn("years", explode(year_combinations))
        )
        return exploded.select(key, "years", *gdp_columns)

    new_df = explode_combinations(new_gdp, "country_norm")
    old_df = explode_combinations(old_gdp, "country_key")
    return new_df.hint("merge").join(old_df, new_df.columns[1:]).select(*_PAIR_KEYS)


def _compare_series(
    pairs: DataFrame, new_gdp: DataFrame, old_gdp: DataFrame
) -> DataFrame:
    """Compute GDP agreement metrics per pair. The median is robust to a year entered in the wrong unit."""
    new_value = col("new_gdp").cast("double")
    old_value = col("gdp_usd").cast("double")
    return (
        pairs.join(new_gdp.withColumnRenamed("gdp_usd", "new_gdp"), "country_norm")
        .join(old_gdp, ["country_key", "time_key"])
        .groupBy(*_PAIR_KEYS)
        .agg(
            count("*").alias("shared_years"),
            count_if(new_value == old_value).alias("identical_years"),
            median(F.abs(new_value - old_value) / greatest(new_value, old_value)).alias(
                "gdp_gap"
            ),
        )
    )


def _trigram_overlap(left_tokens: str, right_tokens: str) -> Column:
    """Return the overlap coefficient of two names' character trigram sets.

    Dividing by the smaller set's size makes the score tolerant of added titles and truncated names.
    """

    def extract_trigrams(tokens: str) -> Column:
        padded = concat(lit("  "), array_join(tokens, ""), lit("  "))
        return array_distinct(regexp_extract_all(padded, lit("(?=(...))."), 1))

    left = extract_trigrams(left_tokens)
    right = extract_trigrams(right_tokens)
    return array_size(array_intersect(left, right)) / least(size(left), size(right))
