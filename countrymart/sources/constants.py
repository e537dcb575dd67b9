"""Small static tables defined in code."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countrymart import defaults
from countrymart.schemas import INPUT_SCHEMAS


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow provides size statistics and avoids Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def built_in_aliases(spark: SparkSession) -> DataFrame:
    """Return the default ``country_aliases`` table."""
    return constant_table(
        spark, defaults.ALIASES.items(), INPUT_SCHEMAS["country_aliases"]
    )


def built_in_regions(spark: SparkSession) -> DataFrame:
    """Return the default ``country_regions`` table."""
    rows = [
        (country, region)
        for region, countries in defaults.REGIONS.items()
        for country in countries
    ]
    return constant_table(spark, rows, INPUT_SCHEMAS["country_regions"])
