"""Schemas for the landed sources, the lookup tables and the four warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

# Maps the column prefix of each of the nine quality-of-life metrics to its header in survey files.
METRIC_HEADERS = {
    "purchasing_power": "Purchasing Power",
    "safety": "Safety",
    "health_care": "Health Care",
    "climate": "Climate",
    "cost_of_living": "Cost of Living",
    "property_price_income": "Property Price to Income",
    "traffic_commute": "Traffic Commute Time",
    "pollution": "Pollution",
    "quality_of_life": "Quality of Life",
}
METRICS = tuple(METRIC_HEADERS)
VALUE_COLUMNS = tuple(f"{metric}_value" for metric in METRICS)
CATEGORY_COLUMNS = tuple(f"{metric}_category" for metric in METRICS)
SURVEY_COLUMNS = tuple(
    f"{metric}_{suffix}" for metric in METRICS for suffix in ("value", "category")
)

# Staged survey column that lists the columns missing from a row's source file. Those columns stay null.
ABSENT_COLUMNS = "absent_columns"

INDEX_TYPE = DecimalType(5, 2)
GDP_TYPE = DecimalType(15, 2)
PER_CAPITA_TYPE = DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition and the constraints enforced at load time.

    ``measures`` are the numeric columns parsed from source strings, which can overflow their type.
    Each table in ``parents`` is referenced by a foreign key with the same column names as its primary key.
    """

    name: str
    columns: Mapping[str, DataType]
    primary_key: tuple[str, ...]
    measures: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    partition_by: str | None = None

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column, in code points."""
        return {
            name: data_type.length
            for name, data_type in self.columns.items()
            if isinstance(data_type, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The DataFrame schema, with VARCHAR columns mapped to ``StringType``."""
        max_lengths = self.text_limits
        return StructType(
            [
                StructField(name, StringType() if name in max_lengths else data_type)
                for name, data_type in self.columns.items()
            ]
        )


DIM_COUNTRY = TableSpec(
    name="dim_country",
    columns={
        "country_key": LongType(),
        "country_name": VarcharType(100),
        "country_code": VarcharType(3),
    },
    primary_key=("country_key",),
)

DIM_TIME = TableSpec(
    name="dim_time",
    columns={
        "time_key": LongType(),
        "year_value": IntegerType(),
        "is_historical": BooleanType(),
        "period_type": VarcharType(20),
    },
    primary_key=("time_key",),
)

DIM_QUALITY = TableSpec(
    name="dim_quality_of_life",
    columns={
        "country_key": LongType(),
        **dict.fromkeys(VALUE_COLUMNS, INDEX_TYPE),
        **dict.fromkeys(CATEGORY_COLUMNS, VarcharType(20)),
    },
    primary_key=("country_key",),
    measures=VALUE_COLUMNS,
    parents=(DIM_COUNTRY,),
)

FACT = TableSpec(
    name="fact_country_metrics",
    columns={
        "country_key": LongType(),
        "time_key": LongType(),
        "gdp_usd": GDP_TYPE,
        "population": LongType(),
        "gdp_per_capita": PER_CAPITA_TYPE,
    },
    primary_key=("country_key", "time_key"),
    measures=("gdp_usd", "population", "gdp_per_capita"),
    parents=(DIM_COUNTRY, DIM_TIME),
    partition_by="time_key",
)

# In load order: every table comes after its parents.
WAREHOUSE_TABLES = (DIM_COUNTRY, DIM_TIME, DIM_QUALITY, FACT)

# The wide GDP sheet is omitted because its year columns vary between deliveries.
INPUT_SCHEMAS = {
    "source_files": "file_id bigint, file_kind string, file_name string, file_bytes binary",
    "population_records": (
        "record_id bigint, country_or_area string, country_code string, year_text string, "
        "population_text string, published_at timestamp_ntz"
    ),
    "gdp_long": (
        "record_id bigint, country_name string, year_text string, gdp_text string, "
        "published_at timestamp_ntz"
    ),
    "quality_survey": (
        "row_id bigint, country string, "
        + "".join(f"{column} string, " for column in SURVEY_COLUMNS)
        + "published_at timestamp_ntz"
    ),
    "country_aliases": "alias_name string, target_name string",
    "country_regions": "country_name string, region_name string",
    "country_selections": "selection_id bigint, countries array<string>",
}

# The column that holds the raw country name in each landed source.
RAW_NAME_COLUMNS = {
    "quality_survey": "country",
    "gdp_wide": "country",
    "gdp_long": "country_name",
    "population_records": "country_or_area",
}
