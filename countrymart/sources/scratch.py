"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from countrymart.sources.locations import Location

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_application_folders: dict[tuple[str, str], str] = {}


def runs_locally(spark: SparkSession) -> bool:
    """Return True if Spark is in local mode, with all tasks running in a single process."""
    return bool(_LOCAL_MASTER.fullmatch(spark.sparkContext.master))


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access and that is deleted when the application exits."""
    shared_dir = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        app_dir = Location(spark, shared_dir).new_temporary_folder("countrymart")
        _application_folders[cache_key] = app_dir.path
    return f"{_application_folders[cache_key]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read the result back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the result has
    accurate size statistics for join planning and supports column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Run :func:`materialize` and compute ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{i}") for i, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(rows.observe(observation, *metrics), label)
    return materialized_df, tuple(
        observation.get[f"measure_{i}"] for i in range(len(metrics))
    )
