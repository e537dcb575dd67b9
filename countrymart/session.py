"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, not query results.
START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load runs more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
QUERY_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep one state row per country-year, so use RocksDB to store it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The master defaults to the one set by ``spark-submit``.

    Query defaults apply only to keys not already set by ``settings`` or ``spark-submit``.
    """
    builder = SparkSession.builder.appName("countrymart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**START_UP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in QUERY_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers in this session. Oversized rows are not split.

    The JVM and the worker each hold a batch, and the worker also holds its output. With binary files or long
    strings, Spark's default batch size can use hundreds of megabytes of off-heap memory.
    """
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`use_small_batches` within this block and restore the previous setting on exit."""
    previous_limit = spark.conf.get(_BATCH_SETTING)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs and returns their results in submission order, or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return tuple(future.result() for future in futures)
