"""Parse population XML files, where each ``record`` has ``field`` elements with a ``name`` attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform

from countrymart.functions.arrays import last_match, let
from countrymart.sources.decoders import xml_records

# Names of the XML fields that hold a record's country, year and population value.
FIELD_NAMES = ("Country or Area", "Year", "Value")

_RECORD_SCHEMA = "field array<struct<_name: string, _key: string, _VALUE: string>>"


def flatten_fields(fields: Column) -> Column:
    """Flatten (``name``, ``key``, ``text``) fields into a population row, keeping the last of any duplicates."""

    def get_field(name: str) -> Column:
        return last_match(fields, lambda field: field["name"] == name)

    country, year, population = map(get_field, FIELD_NAMES)
    return struct(
        country["text"].alias("country_or_area"),
        country["key"].alias("country_code"),
        year["text"].alias("year_text"),
        population["text"].alias("population_text"),
    )


def parse_population_file(file_bytes: Column) -> Column:
    """Parse an XML file into population ``rows``, or set ``problem`` if it is not well-formed."""
    return let(
        xml_records(file_bytes),
        lambda parsed: struct(
            transform(parsed["rows"], flatten_fields).alias("rows"),
            parsed["problem"].alias("problem"),
        ),
    )


def scan_population_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read a population XML export record by record, so files can be of any size.

    A malformed record fails the job.
    """
    records_df = spark.read.load(
        str(path),
        format="xml",
        schema=_RECORD_SCHEMA,
        rowTag="record",
        ignoreSurroundingSpaces=False,
        mode="FAILFAST",
    )
    fields = col("field").cast("array<struct<name: string, key: string, text: string>>")
    return records_df.select(flatten_fields(fields).alias("row")).select("row.*")
