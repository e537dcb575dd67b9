"""Simulate failure recovery to show that an interrupted refresh does not affect readers and is safe to rerun."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from countrymart.operators.reshape import union_all
from countrymart.plans.load import refresh_warehouse
from countrymart.schemas import WAREHOUSE_TABLES
from countrymart.sources.store import Release, TableStore


class LoadStopped(Exception):
    """Raised from a progress callback to deliberately interrupt a load."""


def stop_after_dimensions(step: str) -> None:
    """Interrupt a load before it writes the fact table. Used as a progress callback."""
    if step == "dimensions":
        raise LoadStopped


def count_warehouse_rows(release: Release) -> DataFrame:
    """Count each warehouse table's rows and the distinct values of its first primary key column."""
    return union_all(
        release.read(spec.name).select(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(spec.primary_key[0]).alias("distinct_keys"),
        )
        for spec in WAREHOUSE_TABLES
    )


def simulate_restart(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Interrupt a refresh between the dimension and fact writes, then rerun it.

    Returns the row and key counts visible to readers of ``target`` in each ``phase``: ``stopped`` and ``resumed``.
    """
    store = TableStore(spark, target)
    with suppress(LoadStopped):
        refresh_warehouse(spark, source, target, on_progress=stop_after_dimensions)
    releases_by_phase = {"stopped": store.current()}
    refresh_warehouse(spark, source, target)
    releases_by_phase["resumed"] = store.current()
    return union_all(
        count_warehouse_rows(release).select(lit(phase).alias("phase"), "*")
        for phase, release in releases_by_phase.items()
    )
