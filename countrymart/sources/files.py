"""Ingest deliveries of survey CSV files, GDP workbooks and population XML files.

A delivery is either a DataFrame with ``file_id``, ``file_kind``, ``file_name`` and ``file_bytes``
columns, or the path to a directory of source files. All file types are parsed on the executors in a
single pass. Each file is accepted or rejected as a whole, and a corrupt file never fails the job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    url_decode,
    when,
)

from countrymart.operators.constraints import first_rejection_reason
from countrymart.operators.joins import repartition_if_small
from countrymart.operators.ordering import number_rows
from countrymart.schemas import ABSENT_COLUMNS
from countrymart.session import small_batches
from countrymart.sources.constants import constant_table
from countrymart.sources.gdp_workbook import parse_gdp_file
from countrymart.sources.locations import Location
from countrymart.sources.population_xml import parse_population_file
from countrymart.sources.scratch import materialize
from countrymart.sources.survey_csv import parse_survey_file

_PARSERS = {
    "csv": parse_survey_file,
    "xlsx": parse_gdp_file,
    "xml": parse_population_file,
}

# Spark skips a file if its name, or the name of a parent directory, matches this pattern.
_HIDDEN_NAME = re.compile(r"(?!_(?:common_)?metadata)(?:\..*|_[^=]*|.*\._COPYING_)")
HIDDEN_FILE = "its name, or its folder's, hides it from Spark"


def kind_of_file(file_name: Column | str) -> Column:
    """Return the lowercase extension of a file name."""
    return lower(regexp_extract(file_name, r"\.([^./]+)\z", 1))


def content_digest() -> Column:
    """Return the SHA-256 hash of ``file_bytes``, used to find duplicates without shuffling file contents."""
    return sha2("file_bytes", 256)


def passed_over_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty and hidden files under ``folder`` that Spark skips. Hidden files have null bytes.

    The directory is traversed only if Spark skipped files, and only those entries are kept in memory.
    """
    root = Location(spark, str(folder))
    skipped_files = []
    if root.file_count() > _read_file_contents(spark, folder).count():
        root_depth = urlsplit(root.uri()).path.rstrip("/").count("/") + 1
        for uri, size in root.walk():
            segments = urlsplit(uri).path.split("/")
            if not size or any(
                map(
                    _HIDDEN_NAME.fullmatch,
                    segments[min(root_depth, len(segments) - 1) :],
                )
            ):
                skipped_files.append((uri, None if size else b""))
    return _key_by_path(
        constant_table(spark, skipped_files, "uri string, file_bytes binary")
    )


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as a delivery, assigning ``file_id`` in path order.

    Empty and hidden files are included so that they can be quarantined.
    """
    files_df = _key_by_path(_read_file_contents(spark, folder)).union(
        passed_over_files(spark, folder)
    )
    numbered_df = files_df.join(
        number_rows(files_df.select("path"), ["path"], "file_id"), "path"
    )
    name = url_decode(replace(substring_index("path", "/", -1), lit("+"), lit("%2B")))
    return numbered_df.select(
        "file_id",
        kind_of_file(name).alias("file_kind"),
        name.alias("file_name"),
        "file_bytes",
    )


def as_files(spark: SparkSession, delivery: DataFrame | str) -> DataFrame:
    """Return a delivery as a DataFrame, reading the directory if given a path."""
    return (
        delivery
        if isinstance(delivery, DataFrame)
        else read_file_folder(spark, delivery)
    )


def _read_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    binary_df = spark.read.load(
        str(folder), format="binaryFile", recursiveFileLookup=True
    )
    return binary_df.select(
        col("_metadata.file_path").alias("uri"), col("content").alias("file_bytes")
    )


def _key_by_path(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        regexp_replace("uri", r"\A[^/]*(//[^/]*)?", "").alias("path"), "file_bytes"
    )


def parse_files(files_df: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Parse files, optionally filtered to ``kinds``, adding ``row_count`` and any error as ``problem``.

    The rows of a valid file are stored as an array in the column named after its file type. Evaluate the
    result within :func:`~countrymart.session.small_batches`.
    """
    file_kind = col("file_kind")
    if kinds is not None:
        files_df = files_df.filter(file_kind.isin(*kinds))
    kinds = kinds or list(_PARSERS)
    parsed_cols = {
        kind: _PARSERS[kind](when(file_kind == kind, col("file_bytes")))
        for kind in kinds
    }
    row_cols = {kind: col(kind)["rows"] for kind in kinds}
    skip_reason = first_rejection_reason(
        {
            HIDDEN_FILE: isnull("file_bytes"),
            "the kind of file is unknown": ~file_kind.isin(*kinds),
        }
    )
    status_cols = {
        "problem": coalesce(skip_reason, *(col(kind)["problem"] for kind in kinds)),
        "row_count": coalesce(*map(array_size, row_cols.values()), lit(0)).cast(
            "bigint"
        ),
    }
    return (
        repartition_if_small(files_df, "file_id")
        .withColumns(parsed_cols)
        .withColumns(status_cols | row_cols)
    )


def decode_files(files_df: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Run :func:`parse_files` and explode to one row per record. A file with no records keeps one row."""
    parsed_df = parse_files(files_df, kinds)
    kinds = kinds or list(_PARSERS)
    decoded_df = parsed_df.select(
        "file_id", "file_kind", "file_name", "problem", *kinds
    )
    for kind in kinds:
        decoded_df = decoded_df.withColumn(kind, explode_outer(kind))
    return decoded_df


@dataclass(frozen=True)
class Extract:
    """Materialized output of :func:`decode_files`, exposed as tables of raw strings."""

    decoded: DataFrame

    def quality(self) -> DataFrame:
        """Return one row per survey record."""
        return self._rows("csv").drop(ABSENT_COLUMNS)

    def gdp(self) -> DataFrame:
        """Return one row per GDP cell of a wide- or long-format sheet."""
        return self._rows("xlsx")

    def population(self) -> DataFrame:
        """Return one row per population record."""
        return self._rows("xml")

    def unreadable(self) -> DataFrame:
        """Return one row per unreadable file, with the rejection ``reason``."""
        return self.decoded.filter(col("problem").isNotNull()).select(
            "file_id", "file_kind", "file_name", col("problem").alias("reason")
        )

    def _rows(self, kind: str) -> DataFrame:
        return self.decoded.filter(col(kind).isNotNull()).select("file_id", f"{kind}.*")


def extract(
    spark: SparkSession, delivery: DataFrame | str, kinds: Sequence[str] | None = None
) -> Extract:
    """Decode and materialize a delivery, optionally filtered to the file types in ``kinds``."""
    files_df = as_files(spark, delivery)
    with small_batches(files_df.sparkSession):
        return Extract(materialize(decode_files(files_df, kinds), "decoded"))
