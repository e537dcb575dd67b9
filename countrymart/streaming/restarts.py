"""Restart long-running streaming queries when their lookup tables change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from countrymart.sources.folder import DataFolder

LOOKUP_TABLES = ("country_aliases", "country_regions", "dim_country")


def run_with_current_lookups(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFolder], StreamingQuery],
    poll_seconds: int = 30,
) -> None:
    """Run the query from ``start_query`` until it terminates, restarting it whenever a lookup table changes.

    Spark lists a static table's files only once, so a running query would never pick up a new country. The
    jobs resume exactly where they stopped, so a restart is safe at any time. Records processed before the
    restart are not reprocessed with the updated lookups.
    """
    while True:
        folder = DataFolder(spark, data_dir)
        initial_fingerprint = folder.fingerprint(*LOOKUP_TABLES)
        query = start_query(folder)
        try:
            while not query.awaitTermination(poll_seconds):
                if (
                    DataFolder(spark, data_dir).fingerprint(*LOOKUP_TABLES)
                    != initial_fingerprint
                ):
                    break
            else:
                return
        finally:
            query.stop()
