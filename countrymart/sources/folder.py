"""Read a data folder containing one ``<table>.parquet`` file or directory per input table.

The folder may also be a table store, such as the target of a load. In that case, reads are pinned
to the latest release at the time the folder was opened.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from countrymart.operators.countries import (
    country_codes,
    spelling_keys,
    with_canonical_name,
)
from countrymart.schemas import INPUT_SCHEMAS, RAW_NAME_COLUMNS, WAREHOUSE_TABLES
from countrymart.sources.constants import built_in_aliases, built_in_regions
from countrymart.sources.files import read_file_folder
from countrymart.sources.locations import Location
from countrymart.sources.store import TableStore
from countrymart.warehouse import Warehouse

_DECLARED_SCHEMAS = {
    **INPUT_SCHEMAS,
    **{spec.name: spec.schema for spec in WAREHOUSE_TABLES},
}


class DataFolder:
    """Read-only access to landed sources, lookup tables and persisted warehouse tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._release = TableStore(spark, self.root).current()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def has(self, table: str) -> bool:
        return (
            table in self._release.tables
            or Location(self.spark, self.path(table)).exists()
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, using its declared schema where available to avoid schema inference."""
        if table in self._release.tables or table not in _DECLARED_SCHEMAS:
            return self.read_as_written(table)
        return self.spark.read.schema(_DECLARED_SCHEMAS[table]).parquet(
            self.path(table)
        )

    def read_as_written(self, table: str) -> DataFrame:
        """Read a table with its stored schema, including any undeclared columns."""
        if table in self._release.tables:
            return self._release.read(table)
        return self.spark.read.parquet(self.path(table))

    def read_named(self, source: str) -> DataFrame:
        """Read a landed source and add the canonical country name to each row."""
        return with_canonical_name(
            self.read(source), RAW_NAME_COLUMNS[source], self.aliases()
        )

    def landed(self) -> dict[str, DataFrame]:
        """Return the four landed sources, keyed by name."""
        return {source: self.read(source) for source in RAW_NAME_COLUMNS}

    def delivery(self) -> DataFrame:
        """Read the ``source_files`` table, falling back to the raw files in the folder."""
        if self.has("source_files"):
            return self.read("source_files")
        return read_file_folder(self.spark, self.root)

    def keys(self) -> DataFrame:
        """Return the ``dim_country`` key for each country name variant that resolves to one."""
        return spelling_keys(self.aliases(), self.read("dim_country"))

    def codes(self) -> DataFrame:
        """Return the distinct (canonical name, country code) pairs in the population records."""
        return country_codes(self.read("population_records"), self.aliases())

    def aliases(self) -> DataFrame:
        """Read the country alias table, falling back to the built-in aliases."""
        if self.has("country_aliases"):
            return self.read("country_aliases")
        return built_in_aliases(self.spark)

    def regions(self) -> DataFrame:
        """Read the country region table, falling back to the built-in regions."""
        if self.has("country_regions"):
            return self.read("country_regions")
        return built_in_regions(self.spark)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.read)

    def fingerprint(self, *tables: str) -> str:
        """Return a short metadata hash that is stable while the files of ``tables`` are unchanged."""
        locations = [Location(self.spark, self.path(table)) for table in tables]
        signatures = [location.stamp() for location in locations if location.exists()]
        manifest_entries = [self._release.tables.get(table) for table in tables]
        return hashlib.sha256(
            repr((signatures, manifest_entries)).encode()
        ).hexdigest()[:16]
