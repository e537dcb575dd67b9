"""Backfill queries that run the streaming jobs on a data folder's landed tables.

Each query replays its feeds as several micro-batches into a temporary store and returns the final table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countrymart.plans.staging import summarize_staging
from countrymart.session import run_concurrently
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import TableStore
from countrymart.streaming import feeds, jobs


def stream_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage incoming files, then count the staged rows by country."""
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, None)
    files = feeds.replay(folder, "source_files")
    jobs.stage_arriving_files(files, folder.aliases(), store).awaitTermination()
    return summarize_staging(store.current()).drop("spelling_count")


def stream_latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest population values from a feed with duplicates, revisions and late-arriving records."""
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, None)
    feed = feeds.replay(folder, "population_records")
    jobs.maintain_population(
        feed, folder.aliases(), store, landed=folder.read("population_records")
    ).awaitTermination()
    return jobs.CURRENT_POPULATION.read(store.current()).drop("published_at")


def stream_fact_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current country-year facts built from the GDP and population feeds."""
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, None)
    tables = ("gdp_long", "population_records")
    gdp_feed, population_feed = run_concurrently(
        spark, *(partial(feeds.replay, folder, table) for table in tables)
    )
    jobs.maintain_fact(
        gdp_feed,
        population_feed,
        folder.keys(),
        store,
        landed=tuple(map(folder.read, tables)),
    ).awaitTermination()
    return jobs.CURRENT_FACT.read(store.current())


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the population feed's records, unparseable values and unmatched records per release day."""
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, None)
    feed = feeds.replay(folder, "population_records")
    landed = folder.read("population_records")
    jobs.monitor_population_feed(
        feed, folder.keys(), store, landed=landed
    ).awaitTermination()
    return store.read(jobs.DAILY_COUNTS.name)


def stream_regional_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP totals by region and year, with revisions replacing earlier values."""
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, None)
    feed = feeds.replay(folder, "gdp_long")
    landed = folder.read("gdp_long")
    jobs.maintain_regional_gdp(
        feed, folder.aliases(), folder.regions(), store, landed=landed
    ).awaitTermination()
    return store.read(jobs.REGIONAL_GDP.name)
