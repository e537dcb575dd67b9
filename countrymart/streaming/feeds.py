"""Streaming sources with explicit schemas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64

from countrymart.schemas import INPUT_SCHEMAS
from countrymart.sources.files import kind_of_file
from countrymart.sources.folder import DataFolder
from countrymart.sources.scratch import scratch_path

# Limits the micro-batch size regardless of the backlog.
FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _parquet_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_table_stream(
    folder: DataFolder, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a landed table's directory."""
    return _parquet_stream(folder.spark, table, folder.path(table), files_per_batch)


def read_delivery_stream(
    folder: DataFolder, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``source_files`` table, falling back to the non-empty raw files that land in the folder.

    For raw files, ``file_id`` is a hash of the path.
    """
    if folder.has("source_files"):
        return read_table_stream(folder, "source_files", files_per_batch)
    files_df = folder.spark.readStream.load(
        folder.root,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        kind_of_file("path").alias("file_kind"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def replay(folder: DataFolder, table: str, batches: int = 3) -> DataFrame:
    """Replay a landed table as a stream of roughly ``batches`` or more micro-batches, for backfills.

    Micro-batches consume whole files, so a table with too few is first copied into enough files to use every core.
    """
    spark = folder.spark
    df = folder.read(table)
    path = folder.path(table)
    if len(df.inputFiles()) < batches:
        path = scratch_path(spark, table)
        rows_per_file = math.ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = min(math.ceil(len(df.inputFiles()) / batches), FILES_PER_BATCH)
    return _parquet_stream(spark, table, path, files_per_batch)
