"""Streaming jobs whose results are independent of duplicates, batch boundaries and arrival order.

Late records must not be dropped, so the jobs use no watermarks. Feeds go through idempotent,
order-independent streaming aggregations (max or bitwise OR). Spark partially aggregates these before
the shuffle, and a micro-batch only touches the state of its own keys. Each invalid record forms its own
grouping key, so a feed is read and validated once and quarantined records are deduplicated.

``every`` is the trigger interval of :func:`~countrymart.streaming.sinks.publish_batches`, and ``country_keys``
is the result of :func:`~countrymart.operators.countries.spelling_keys`. Each job needs its own store.
Streams cannot be sampled, so skewed names are detected from ``landed``, the records available at startup.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from countrymart.functions.numbers import (
    coalesce_zero,
    parse_number,
    parse_year,
    round_to_bigint,
)
from countrymart.operators.constraints import first_rejection_reason
from countrymart.operators.countries import (
    with_canonical_name,
    with_region,
    with_stored_key,
)
from countrymart.operators.ordering import latest
from countrymart.operators.reshape import compute_once
from countrymart.plans.facts import fact_measures
from countrymart.plans.staging import (
    COUNTRY_YEAR,
    QUARANTINE_TABLE,
    RELEASE_ORDER,
    STAGED_NAME_COLUMNS,
    gdp_figures,
    latest_figures,
    population_figures,
    write_staging,
)
from countrymart.schemas import FACT
from countrymart.sources.files import HIDDEN_FILE, content_digest, passed_over_files
from countrymart.sources.folder import DataFolder
from countrymart.sources.scratch import materialize
from countrymart.sources.store import Draft, TableStore
from countrymart.streaming.feeds import read_delivery_stream
from countrymart.streaming.sinks import KeyedTable, RunningTotals, publish_batches

SKIPPED_FILES = "passed_over_files"
SEEN_FILES = KeyedTable("seen_files", ("file_kind", "digest"))
CURRENT_POPULATION = KeyedTable("current_population", COUNTRY_YEAR)
CURRENT_FACT = KeyedTable("current_fact", FACT.primary_key)
REGIONAL_GDP = RunningTotals(
    "regional_gdp",
    ("region", "year_value"),
    detail=KeyedTable("current_gdp", COUNTRY_YEAR, "year_value"),
)
DAILY_COUNTS = RunningTotals(
    "daily_counts",
    ("release_day",),
    detail=KeyedTable("seen_records", ("release_day", "id_block"), "release_day"),
)

# Each block of 2^6 consecutive record IDs is tracked in one bigint bitmap.
_ID_BLOCK_BITS = 6


def stage_arriving_files(
    files: DataFrame, aliases: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming files and append them to the staging tables or the quarantine table.

    ``SEEN_FILES`` tracks content digests across batches, so duplicates are detected without comparing files.
    """
    dedup_columns = list(SEEN_FILES.key)

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        hashed_df = batch_df.withColumn("digest", content_digest())
        deduped_df = (
            hashed_df.groupBy(*dedup_columns)
            .agg(F.min("file_id").alias("file_id"))
            .persist()
        )
        try:
            is_first_batch = SEEN_FILES.name not in draft.tables
            unseen_df = (
                deduped_df
                if is_first_batch
                else deduped_df.join(
                    SEEN_FILES.read(draft, deduped_df), dedup_columns, "left_anti"
                )
            )
            new_files_df = SEEN_FILES.upsert(draft, unseen_df)
        finally:
            deduped_df.unpersist()
        write_staging(
            draft,
            batch_df.join(new_files_df, "file_id", "left_semi"),
            aliases,
            append=True,
        )
        for table in (*STAGED_NAME_COLUMNS, QUARANTINE_TABLE):
            draft.compact(table)

    return publish_batches(files, store, "staging", apply_batch, every)


def stage_arriving_delivery(
    folder: DataFolder, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Run :func:`stage_arriving_files` on a data folder.

    The stream defers empty and hidden files because they may still be being written. Files that are empty or
    hidden at startup are recorded in ``SKIPPED_FILES``.
    """
    if not folder.has("source_files"):
        reason = (
            when(isnull("file_bytes"), HIDDEN_FILE)
            .otherwise("it is empty")
            .alias("reason")
        )
        store.replace(
            {
                SKIPPED_FILES: passed_over_files(folder.spark, folder.root).select(
                    "path", reason
                )
            }
        )
    return stage_arriving_files(
        read_delivery_stream(folder), folder.aliases(), store, every
    )


def _build_quarantine_record(
    columns: list[str], rejection_rules: dict[str, Column]
) -> Column:
    """Return a struct of the record and its ``reason`` if any rejection rule matches, otherwise null."""
    reason = first_rejection_reason(rejection_rules)
    return when(reason.isNotNull(), struct(*columns, reason.alias("reason"))).alias(
        "unusable"
    )


def maintain_population(
    feed: DataFrame,
    aliases: DataFrame,
    store: TableStore,
    every: str | None = None,
    landed: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert the latest release for each canonical country name and year into ``CURRENT_POPULATION``."""
    quarantine_record = _build_quarantine_record(
        feed.columns,
        {"no_name": isnull("country_norm"), "no_year": isnull("year_value")},
    )
    parsed_df = population_figures(
        with_canonical_name(feed, "country_or_area", aliases, landed)
    )
    population = round_to_bigint(coalesce_zero("population")).alias("population")
    records_df = parsed_df.select(
        *COUNTRY_YEAR, *RELEASE_ORDER, "country_code", population, quarantine_record
    )
    latest_df = latest(records_df, [*COUNTRY_YEAR, "unusable"], RELEASE_ORDER)
    return publish_batches(
        latest_df, store, "population", CURRENT_POPULATION.upsert_or_quarantine, every
    )


def maintain_fact(
    gdp_feed: DataFrame,
    population_feed: DataFrame,
    country_keys: DataFrame,
    store: TableStore,
    every: str | None = None,
    landed: tuple[DataFrame, DataFrame] | None = None,
) -> StreamingQuery:
    """Maintain ``CURRENT_FACT`` from the GDP and population feeds, regardless of arrival order.

    The state for each country-year holds the latest record from each feed. A population record is buffered
    until the matching GDP record arrives, and an update from either feed recomputes only that fact row.
    """

    def normalize_feed(feed: DataFrame, measure: str, name_column: str) -> DataFrame:
        return feed.select(
            lit(measure).alias("measure"),
            *RELEASE_ORDER,
            col(name_column).alias("raw_name"),
            "year_text",
            col(f"{measure}_text").alias("figure_text"),
        )

    def get_latest_record(measure: str) -> Column:
        record = struct(*RELEASE_ORDER, "figure_text")
        return F.max(when(col("measure") == measure, record)).alias(measure)

    def union_feeds(gdp_df: DataFrame, population_df: DataFrame) -> DataFrame:
        return normalize_feed(gdp_df, "gdp", "country_name").union(
            normalize_feed(population_df, "population", "country_or_area")
        )

    combined_df = union_feeds(gdp_feed, population_feed)
    measures = ("gdp", "population")
    quarantine_record = _build_quarantine_record(
        combined_df.columns,
        {"unknown_country": isnull("country_key"), "no_year": isnull("time_key")},
    )
    keyed_df = with_stored_key(
        combined_df,
        "raw_name",
        materialize(country_keys, "keys"),
        landed and union_feeds(*landed),
    )
    fact_df = (
        compute_once(keyed_df, {"time_key": parse_year("year_text").cast("bigint")})
        .groupBy(*FACT.primary_key, quarantine_record)
        .agg(*map(get_latest_record, measures))
        .filter(isnotnull("gdp") | isnotnull("unusable"))
        .withColumns(
            {measure: parse_number(f"{measure}.figure_text") for measure in measures}
        )
        .select(*FACT.primary_key, *fact_measures(), "unusable")
    )
    return publish_batches(
        fact_df, store, "fact", CURRENT_FACT.upsert_or_quarantine, every
    )


def monitor_population_feed(
    feed: DataFrame,
    country_keys: DataFrame,
    store: TableStore,
    every: str | None = None,
    landed: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain distinct record counts and data quality metrics per release day in ``DAILY_COUNTS``.

    Each record sets its bit in the bitmap of every metric it matches, so duplicates are counted once.
    This uses up to 64 times less state than storing IDs, and duplicates are merged before the shuffle.
    """
    metric_conditions = {
        "record_count": lit(True),
        "unmatched_records": isnull("country_key"),
        "bad_years": isnull("year_value"),
        "bad_figures": isnull("population"),
        "codeless_records": isnull("country_code"),
    }
    bit_position = pmod("record_id", lit(1 << _ID_BLOCK_BITS)).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    records_df = population_figures(
        with_stored_key(
            feed, "country_or_area", materialize(country_keys, "keys"), landed
        )
    )
    bitmaps_df = records_df.groupBy(
        col("published_at").cast("date").alias("release_day"),
        shiftright("record_id", _ID_BLOCK_BITS).alias("id_block"),
    ).agg(
        *(
            bit_or(when(condition, bitmask).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    sum_exprs = {name: bit_count(name).cast("bigint") for name in metric_conditions}
    apply_batch = partial(DAILY_COUNTS.upsert, terms=sum_exprs)
    return publish_batches(bitmaps_df, store, "monitor", apply_batch, every)


def maintain_regional_gdp(
    feed: DataFrame,
    aliases: DataFrame,
    regions: DataFrame,
    store: TableStore,
    every: str | None = None,
    landed: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain ``REGIONAL_GDP`` as the sum of each country's latest GDP value by region and year."""
    parsed_df = gdp_figures(with_canonical_name(feed, "country_name", aliases, landed))
    latest_df = latest_figures(parsed_df.filter(col("gdp").isNotNull()), "gdp")
    with_region_df = with_region(latest_df, regions, name="country_norm")
    sum_exprs = {
        "country_count": lit(1).cast("bigint"),
        "total_gdp_usd": col("gdp").cast("decimal(32,2)"),
    }
    apply_batch = partial(REGIONAL_GDP.upsert, terms=sum_exprs)
    return publish_batches(with_region_df, store, "regional_gdp", apply_batch, every)
