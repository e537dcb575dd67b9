"""Incremental updates to the stored fact table.

Each job reads the fact table from a store, overwrites only the affected year partitions, and publishes them
atomically with its rejected rows. A failed job publishes nothing, so it is safe to retry.

``keys`` is the result of :func:`countrymart.operators.countries.spelling_keys`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from countrymart.functions.numbers import (
    coalesce_zero,
    parse_year,
    per_capita,
    round_to_bigint,
)
from countrymart.functions.text import normalize_name
from countrymart.operators.constraints import (
    accepted_rows,
    first_rejection_reason,
    overflow_rules,
    rejected_rows,
)
from countrymart.operators.countries import with_stored_key
from countrymart.operators.joins import lookup, prefilter_by_keys, hint_shuffle_if_large
from countrymart.operators.merging import upsert, with_outcome
from countrymart.operators.ordering import latest, members
from countrymart.operators.reshape import year_columns
from countrymart.plans.dimensions import build_time_rows
from countrymart.plans.facts import fact_measures, time_key
from countrymart.plans.staging import (
    RELEASE_ORDER,
    gdp_figures,
    in_gdp_years,
    population_figures,
)
from countrymart.schemas import DIM_TIME, FACT, GDP_TYPE
from countrymart.session import run_concurrently
from countrymart.sources.scratch import materialize
from countrymart.sources.store import Draft, TableStore

_KEY = list(FACT.primary_key)


def upsert_gdp_revisions(
    store: TableStore, feed: DataFrame, keys: DataFrame, dim_time: DataFrame | None
) -> DataFrame:
    """Upsert the latest valid GDP record for each country-year into the fact table.

    Returns the full fact table with each row's ``outcome``: ``inserted``, ``updated`` or ``kept``. Upserted rows
    are also written to ``gdp_revisions``, with their unrounded ``gdp`` and a ``differs`` flag marking changes
    from the stored values. Invalid records are written to ``unusable_gdp_records``.
    Only years in ``dim_time`` are valid. If it is None, all years are valid and new ones are appended to the
    store's time dimension.
    """
    draft = store.draft()
    validated = _validate_gdp(
        with_stored_key(feed, "country_name", keys), isnull("country_key"), dim_time
    )
    latest_records = latest(
        accepted_rows(validated).select(*_KEY, *RELEASE_ORDER, "gdp"),
        _KEY,
        RELEASE_ORDER,
    )

    gdp_measures = struct("gdp_usd", "gdp_per_capita")
    stored = draft.read(FACT.name).withColumn("_stored", lit(True))
    revisions = latest_records.join(stored, _KEY, "left").select(
        *_KEY,
        col("gdp").cast(GDP_TYPE).alias("gdp_usd"),
        when(col("_stored"), col("population")).otherwise(0).alias("population"),
        per_capita(col("gdp"), col("population")).alias("gdp_per_capita"),
        when(col("_stored"), "updated").otherwise("inserted").alias("outcome"),
        "gdp",
        gdp_measures.alias("_before"),
    )
    # Stored rows with a duplicate key are replaced together or not at all.
    differs = F.max(col("_before") != gdp_measures).over(Window.partitionBy(*_KEY))
    revisions = revisions.withColumn("differs", differs).drop("_before")
    revisions, _ = run_concurrently(
        store.spark,
        partial(draft.replace, "gdp_revisions", revisions),
        lambda: draft.replace(
            "unusable_gdp_records", _rejected_gdp_records(feed, keys, dim_time)
        ),
    )
    if dim_time is None:
        time_rows = build_time_rows(
            revisions.select(col("time_key").cast("int").alias("year_value"))
        )
        draft.append(
            DIM_TIME.name,
            time_rows.join(draft.read(DIM_TIME.name), "time_key", "left_anti"),
        )
    _upsert_fact(draft, revisions.filter("differs"))
    return with_outcome(draft.publish().read(FACT.name), revisions, _KEY)


def backfill_population(
    store: TableStore,
    feed: DataFrame,
    keys: DataFrame,
    revisions: DataFrame | None = None,
) -> DataFrame:
    """Backfill zero or null populations from the latest record with a population of at least 1.

    Returns the updated fact rows, which are also written to ``population_backfill``. For rows in the GDP
    ``revisions``, GDP per capita is computed to match what rerunning that upsert would produce.
    """
    draft = store.draft()
    gaps = (
        draft.read(FACT.name)
        .filter(coalesce_zero("population") == 0)
        .select(*_KEY, "gdp_usd")
    )
    records = _find_backfill_records(feed, keys, gaps)
    valid_records = records.filter(col("population") >= 1).select(
        "country_key", time_key(), *RELEASE_ORDER, "population"
    )
    filled = gaps.join(latest(valid_records, _KEY, RELEASE_ORDER), _KEY)
    population = round_to_bigint("population")
    gdp_per_capita = per_capita(col("gdp_usd"), col("population"))
    if revisions is not None:
        filled = filled.join(revisions.select(*_KEY, "gdp"), _KEY, "left")
        gdp_per_capita = when(isnull("gdp"), gdp_per_capita).otherwise(
            per_capita(col("gdp"), population)
        )
    filled = filled.select(
        *_KEY,
        "gdp_usd",
        population.alias("population"),
        gdp_per_capita.alias("gdp_per_capita"),
    )
    filled = draft.replace("population_backfill", filled)
    _upsert_fact(draft, filled)
    return draft.publish().read(FACT.name).join(filled, _KEY, "left_semi")


def reload_sheet_years(
    store: TableStore, sheet: DataFrame, population_feed: DataFrame, keys: DataFrame
) -> DataFrame:
    """Overwrite the year partitions covered by a wide GDP sheet, leaving other partitions untouched.

    Returns control totals for every year in the fact table. Superseded and unmatched sheet rows are written to
    ``unused_sheet_rows``, and values that overflow their column type to ``skipped_sheet_cells``.
    """
    years = list(year_columns(sheet).values())
    keyed_sheet = with_stored_key(sheet, "country", keys)
    deduplicated = _deduplicate_sheet_rows(keyed_sheet)
    population_records = population_figures(population_feed.filter(in_gdp_years(sheet)))
    population = with_stored_key(population_records, "country_or_area", keys).select(
        "country_key", time_key(), *RELEASE_ORDER, "population"
    )
    validated = (
        gdp_figures(deduplicated)
        .select("country_key", time_key(), "row_id", "gdp")
        .join(latest(population, _KEY, RELEASE_ORDER), _KEY, "left")
        .select(*_KEY, "row_id", *fact_measures())
        .withColumn(
            "reason", first_rejection_reason(overflow_rules(FACT, FACT.measures))
        )
    )
    unused_rows = keyed_sheet.join(deduplicated, "row_id", "left_anti").withColumn(
        "reason", when(isnull("country_key"), "unknown_country").otherwise("superseded")
    )

    validated = materialize(validated, "sheet_cells")
    draft = store.draft()
    run_concurrently(
        store.spark,
        partial(draft.replace_years, FACT.name, accepted_rows(validated), years),
        partial(draft.replace, "skipped_sheet_cells", rejected_rows(validated)),
        partial(draft.replace, "unused_sheet_rows", unused_rows),
    )
    return (
        draft.publish()
        .read(FACT.name)
        .groupBy("time_key")
        .agg(
            count("*").alias("row_count"),
            *(F.sum(measure).alias(f"total_{measure}") for measure in FACT.measures),
            col("time_key").isin(years).alias("reloaded"),
        )
    )


def diff_gdp_with_warehouse(
    fact: DataFrame, sheet: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the GDP values that reloading a wide sheet would add, remove or change."""
    amount_type = "decimal(22,2)"
    new = gdp_figures(
        _deduplicate_sheet_rows(with_stored_key(sheet, "country", keys))
    ).select(
        "country_key",
        time_key(),
        coalesce_zero("gdp").cast(amount_type).alias("new_gdp"),
    )
    old = fact.filter(col("time_key").isin(*year_columns(sheet).values())).select(
        *_KEY, col("gdp_usd").alias("old_gdp"), lit(True).alias("_stored")
    )
    change_kind = first_rejection_reason(
        {
            "added": isnull("_stored"),
            "removed": isnull("new_gdp"),
            "changed": ~col("old_gdp").eqNullSafe(col("new_gdp")),
        }
    )
    return (
        old.join(new, _KEY, "full")
        .select(
            *_KEY,
            change_kind.alias("change_kind"),
            "old_gdp",
            "new_gdp",
            (col("new_gdp") - col("old_gdp")).cast(amount_type).alias("difference"),
        )
        .filter(col("change_kind").isNotNull())
    )


def _validate_gdp(
    records: DataFrame, is_unknown_country: Column, dim_time: DataFrame | None
) -> DataFrame:
    """Parse GDP records and add a rejection ``reason``, which is null for valid records."""
    records = gdp_figures(records).select("*", time_key())
    rules = {"unknown_country": is_unknown_country, "no_year": isnull("time_key")}
    if dim_time is not None:
        records = lookup(
            records,
            dim_time.select("time_key", lit(True).alias("_known_year")),
            ["time_key"],
        )
        rules["not_in_dim_time"] = isnull("_known_year")
    rules |= {
        "no_number": isnull("gdp"),
        "misfit_gdp_usd": isnull(col("gdp").try_cast(GDP_TYPE)),
    }
    return records.withColumn("reason", first_rejection_reason(rules))


def _rejected_gdp_records(
    feed: DataFrame, keys: DataFrame, dim_time: DataFrame | None
) -> DataFrame:
    """Return rejected GDP records. The feed is joined only to unmatched names, which usually avoids a shuffle."""
    names = members(feed, "country_name").withColumn(
        "spelling", normalize_name("country_name")
    )
    keyed_names = names.join(hint_shuffle_if_large(keys), "spelling", "left")
    unknown_names = keyed_names.filter(isnull("country_key")).select(
        "country_name", lit(True).alias("_unknown")
    )
    records = lookup(
        feed, materialize(unknown_names, "unknown_names"), ["country_name"]
    )
    validated = _validate_gdp(
        records, isnull("country_name") | col("_unknown"), dim_time
    )
    return rejected_rows(validated).select(*feed.columns, "reason")


def _find_backfill_records(
    feed: DataFrame, keys: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return parsed population records, with country keys, for the country-years in ``gaps``.

    The feed is scanned once and prefiltered before the join, so few irrelevant records are shuffled and none are
    sorted. The set collected for each country is bounded by the number of calendar years.
    """
    gap_years = gaps.groupBy("country_key").agg(
        collect_set("time_key").alias("_gap_years")
    )
    gap_keys = materialize(
        hint_shuffle_if_large(keys).join(gap_years, "country_key"), "gap_years"
    )
    spelling_and_year = [
        normalize_name("country_or_area"),
        parse_year("year_text").cast("bigint"),
    ]
    records = feed.select(
        "country_or_area", "year_text", "population_text", *RELEASE_ORDER
    )
    candidates = prefilter_by_keys(
        records, spelling_and_year, gap_keys.select("spelling", explode("_gap_years"))
    )
    candidates = materialize(candidates, "likely_records")
    keyed_records = with_stored_key(
        candidates, "country_or_area", hint_shuffle_if_large(gap_keys, "shuffle_hash")
    )
    return (
        population_figures(keyed_records)
        .filter(array_contains("_gap_years", time_key()))
        .drop("_gap_years")
    )


def _deduplicate_sheet_rows(keyed_sheet: DataFrame) -> DataFrame:
    """Keep the last sheet row for each country, dropping rows without a country key."""
    return latest(
        keyed_sheet.filter(col("country_key").isNotNull()), ["country_key"], ["row_id"]
    )


def _upsert_fact(draft: Draft, changes: DataFrame) -> None:
    """Upsert ``changes`` by rewriting the affected year partitions. Only the years are collected to the driver."""
    years = [row.time_key for row in members(changes, "time_key").collect()]
    if years:
        existing_rows = draft.read(FACT.name).filter(col("time_key").isin(years))
        merged = upsert(
            existing_rows, changes, ["time_key", "country_key"], ordered=True
        )
        draft.replace_years(FACT.name, merged, years, ordered=True)
