"""Stage raw sources with canonical country names and parse their numeric values."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from countrymart.functions.numbers import parse_number, parse_year
from countrymart.operators.countries import country_codes, with_canonical_name
from countrymart.operators.joins import fits_broadcast
from countrymart.operators.ordering import latest
from countrymart.operators.reshape import (
    compute_once,
    union_all,
    unpivot_years,
    year_columns,
)
from countrymart.session import small_batches
from countrymart.sources.files import as_files, decode_files
from countrymart.sources.folder import DataFolder
from countrymart.sources.population_xml import scan_population_xml
from countrymart.sources.scratch import materialize
from countrymart.sources.store import DESTINATION_COLUMN, Draft, Release, TableStore
from countrymart.sources.survey_csv import (
    MALFORMED_RECORD,
    TOO_MANY_CELLS,
    scan_survey_csv,
)

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "unreadable_files"
MALFORMED_TABLE = "malformed_survey_records"

# Maps each staging table of a file delivery to its raw country name column.
STAGED_NAME_COLUMNS = {
    "quality_of_life": "country",
    "gdp": "country_name",
    "population": "country_or_area",
}
_TABLE_BY_FILE_KIND = dict(
    zip(("csv", "xlsx", "xml"), STAGED_NAME_COLUMNS, strict=True)
)

# Fraction of files sampled to detect skewed join keys (country names), so the rest are decoded only once.
_FILE_SAMPLE_FRACTION = 0.05

COUNTRY_YEAR = ("country_norm", "year_value")

# Deduplication keeps the last record per key in this order, regardless of arrival time.
RELEASE_ORDER = ("published_at", "record_id")

Parser = Callable[[str], Column]


def gdp_figures(gdp: DataFrame, parser: Parser = parse_number) -> DataFrame:
    """Return one row per GDP cell from wide or long input, with ``year_value`` and numeric ``gdp``."""
    if "gdp_text" in gdp.columns:
        return compute_once(
            gdp, {"year_value": parse_year("year_text"), "gdp": parser("gdp_text")}
        )
    return compute_once(unpivot_years(gdp, "gdp_text"), {"gdp": parser("gdp_text")})


def population_figures(df: DataFrame, parser: Parser = parse_number) -> DataFrame:
    """Add parsed ``year_value`` and numeric ``population`` columns to population records."""
    parsed_columns = {
        "year_value": parse_year("year_text"),
        "population": parser("population_text"),
    }
    return compute_once(df, parsed_columns)


def extract_source_years(*source_dfs: DataFrame) -> DataFrame:
    """Parse each distinct ``year_text`` in the sources into ``year_value``, dropping invalid years."""
    year_text_df = union_all(df.select("year_text") for df in source_dfs).distinct()
    years_df = compute_once(year_text_df, {"year_value": parse_year("year_text")})
    return years_df.filter(col("year_value").isNotNull()).select("year_value")


def latest_figures(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each canonical country name and year."""
    valid_df = df.filter(
        col("country_norm").isNotNull() & col("year_value").isNotNull()
    )
    return latest(
        valid_df.select(*COUNTRY_YEAR, *RELEASE_ORDER, *columns),
        COUNTRY_YEAR,
        RELEASE_ORDER,
    )


def in_gdp_years(gdp: DataFrame) -> Column:
    """Build a predicate that tests whether ``year_text`` is a year in ``gdp``. Collects at most 9,999 years."""
    years = list(year_columns(gdp).values()) or [
        year for (year,) in extract_source_years(gdp).distinct().collect()
    ]
    return parse_year("year_text").isin(years)


class StagedSources:
    """The three raw-text sources of a load, with ``country_norm`` added lazily on first access.

    ``gdp`` may be wide or long. Its ``row_id`` determines the order in which country keys are assigned.
    ``quality`` may be a lazy loader, since the fact table and most dimensions do not need the survey.
    """

    def __init__(
        self,
        gdp: DataFrame,
        population: DataFrame,
        quality: DataFrame | Callable[[], DataFrame],
        aliases: DataFrame | None = None,
    ):
        self._gdp = gdp
        self._population = population
        self._quality = quality
        self._aliases = aliases

    @cached_property
    def gdp(self) -> DataFrame:
        return with_canonical_name(self._gdp, "country", self._aliases)

    @cached_property
    def population(self) -> DataFrame:
        return with_canonical_name(self._population, "country_or_area", self._aliases)

    @cached_property
    def quality(self) -> DataFrame:
        return with_canonical_name(self._survey, "country", self._aliases)

    @cached_property
    def _survey(self) -> DataFrame:
        return (
            self._quality if isinstance(self._quality, DataFrame) else self._quality()
        )

    @cached_property
    def codes(self) -> DataFrame:
        """The distinct pairs of canonical country name and code in ``population``."""
        return country_codes(self._population, self._aliases)

    @cached_property
    def in_gdp_years(self) -> Column:
        return in_gdp_years(self._gdp)

    def reduced(self) -> StagedSources:
        """Deduplicate and prune population, by far the largest source, in one pass without changing the load result.

        For years not covered by GDP, only the year and the name/code pair are retained, as separate rows.
        """
        name_column = (
            "country_norm"
            if "country_norm" in self._population.columns
            else "country_or_area"
        )
        population_df = compute_once(self._population, {"_covered": self.in_gdp_years})
        keep_name = explode(
            when(col("_covered"), lit([True])).otherwise(lit([True, False]))
        )
        pruned_df = population_df.withColumn("_named", keep_name).select(
            *(
                when(col("_named"), col(column)).alias(column)
                for column in (name_column, "country_code")
            ),
            when(col("_covered") | ~col("_named"), col("year_text")).alias("year_text"),
            when(col("_covered"), col("population_text")).alias("population_text"),
        )
        sources = StagedSources(
            self._gdp,
            materialize(pruned_df.distinct(), "population"),
            self._quality,
            self._aliases,
        )
        sources.in_gdp_years = self.in_gdp_years
        return sources

    def named_once(self) -> StagedSources:
        """Resolve canonical country names for all three sources in a single lookup and materialize the result.

        This avoids broadcasting or shuffling the aliases again in every job that reads a source.
        """
        tables = {
            "gdp": self._gdp,
            "population": self._population,
            "quality": self._survey,
        }
        name_columns = {
            "gdp": "country",
            "population": "country_or_area",
            "quality": "country",
        }
        unresolved_sources = [
            source for source, df in tables.items() if "country_norm" not in df.columns
        ]
        if not unresolved_sources:
            return self
        union_df = union_all(
            tables[source].select(
                lit(source).alias("source"),
                col(name_columns[source]).cast("string").alias("raw_name"),
                struct("*").alias(source),
            )
            for source in unresolved_sources
        )
        resolved_df = materialize(
            with_canonical_name(union_df, "raw_name", self._aliases).drop("raw_name"),
            "named",
        )
        for source in unresolved_sources:
            tables[source] = resolved_df.filter(col("source") == source).select(
                f"{source}.*", "country_norm"
            )
        sources = StagedSources(**tables)
        sources.in_gdp_years = self.in_gdp_years
        return sources

    @classmethod
    def from_landed(
        cls, read_table: Callable[[str], DataFrame], aliases: DataFrame
    ) -> StagedSources:
        """Create sources from the landed GDP sheet, population records and survey."""
        return cls(
            *map(read_table, ("gdp_wide", "population_records")),
            lambda: read_table("quality_survey"),
            aliases,
        )

    @classmethod
    def from_folder(cls, folder: DataFolder) -> StagedSources:
        """Create sources from a data folder's landed tables and country aliases."""
        return cls.from_landed(folder.read, folder.aliases())

    @classmethod
    def from_staging(cls, read_table: Callable[[str], DataFrame]) -> StagedSources:
        """Create sources from the three staging tables of a release or database."""
        gdp_df = read_table("gdp")
        population_df = read_table("population")
        if "row_id" not in gdp_df.columns:
            gdp_df = gdp_df.withColumn("row_id", struct("file_id", "sheet_row"))
        return cls(gdp_df, population_df, read_table("quality_of_life"))

    def tables(self) -> dict[str, DataFrame]:
        """Return the sources keyed by staging table name."""
        return {
            "quality_of_life": self.quality,
            "gdp": self.gdp,
            "population": self.population,
        }


def cells_per_row(gdp: DataFrame) -> int:
    """Return the number of country-year values in each row of a GDP table."""
    return len(year_columns(gdp)) or 1


def write_staging(
    draft: Draft, files_df: DataFrame, aliases: DataFrame, append: bool = False
) -> None:
    """Decode files directly into the three staging tables and the quarantine table, writing each row once."""

    def decode_and_flatten(df: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
        decoded_df = decode_files(df)
        fields_by_kind = {
            kind: decoded_df.schema[kind].dataType.names for kind in _TABLE_BY_FILE_KIND
        }
        columns = {
            name: coalesce(
                *(
                    col(kind)[name]
                    for kind in fields_by_kind
                    if name in fields_by_kind[kind]
                )
            )
            for names in fields_by_kind.values()
            for name in names
        }
        columns["raw_name"] = coalesce(
            *(columns[name] for name in STAGED_NAME_COLUMNS.values())
        )
        columns["reason"] = col("problem")
        routes = _TABLE_BY_FILE_KIND | {"problem": QUARANTINE_TABLE}
        columns[DESTINATION_COLUMN] = coalesce(
            *(when(isnotnull(column), table) for column, table in routes.items())
        )
        return (
            decoded_df.withColumns(columns)
            .drop(*routes)
            .filter(isnotnull(DESTINATION_COLUMN)),
            fields_by_kind,
        )

    flattened_df, fields_by_kind = decode_and_flatten(files_df)
    sample_df = (
        None
        if fits_broadcast(aliases)
        else decode_and_flatten(files_df.sample(_FILE_SAMPLE_FRACTION, seed=0))[0]
    )
    with small_batches(files_df.sparkSession):
        resolved_df = with_canonical_name(
            flattened_df, "raw_name", aliases, sample_df
        ).drop("raw_name")
        tables = {
            table: ["file_id", *fields_by_kind[kind], "country_norm"]
            for kind, table in _TABLE_BY_FILE_KIND.items()
        }
        tables[QUARANTINE_TABLE] = ["file_id", "file_kind", "file_name", "reason"]
        schemas = {
            table: StructType([resolved_df.schema[name] for name in names])
            for table, names in tables.items()
        }
        draft.write_split(resolved_df, schemas, append=append)


def stage_files(
    source_files: DataFrame | str, aliases: DataFrame, store: TableStore
) -> Release:
    """Overwrite the staging and quarantine tables from a DataFrame or folder of source files."""
    draft = store.draft()
    write_staging(draft, as_files(store.spark, source_files), aliases)
    return draft.publish()


def stage_survey_export(
    path: str,
    store: TableStore,
    aliases: DataFrame | None = None,
    multi_line: bool = True,
) -> Release:
    """Overwrite the staged survey with an export's valid records, adding canonical names if ``aliases`` is given.

    Malformed records go to ``MALFORMED_TABLE`` with their raw text and reason. The ``survey_records`` note counts both.
    """
    survey_df = scan_survey_csv(store.spark, path, multi_line)
    if aliases is not None:
        survey_df = with_canonical_name(survey_df, "country", aliases)
    is_malformed = isnotnull(MALFORMED_RECORD)
    flagged_df = survey_df.withColumn("reason", when(is_malformed, TOO_MANY_CELLS))
    schemas = {
        "quality_of_life": survey_df.drop(MALFORMED_RECORD).schema,
        MALFORMED_TABLE: flagged_df.schema,
    }
    destination = when(is_malformed, MALFORMED_TABLE).otherwise("quality_of_life")
    draft = store.draft()
    draft.write_split(flagged_df.withColumn(DESTINATION_COLUMN, destination), schemas)
    draft.notes["survey_records"] = dict(
        zip(("staged", "malformed"), (draft.read(name).count() for name in schemas))
    )
    logger.info("Survey records: %s", draft.notes["survey_records"])
    return draft.publish()


def stage_exports(
    survey_csv: str,
    gdp_workbooks: str,
    population_xml: str,
    aliases: DataFrame,
    store: TableStore,
    multi_line: bool,
) -> Release:
    """Atomically overwrite the staging tables from one export (a file or folder) per source.

    Unlike delivered files, CSV and XML exports are streamed through Spark's native readers, so they may be of
    any size. Malformed survey records are quarantined; a malformed population record fails the job.
    """
    workbooks_df = as_files(store.spark, gdp_workbooks).filter(
        col("file_kind") == "xlsx"
    )
    population_df = with_canonical_name(
        scan_population_xml(store.spark, population_xml), "country_or_area", aliases
    )
    with store.all_at_once() as transaction:
        stage_files(workbooks_df, aliases, transaction)
        stage_survey_export(survey_csv, transaction, aliases, multi_line)
        transaction.replace({"population": population_df})
    return store.current()


def summarize_staging(release: Release) -> DataFrame:
    """Count rows, distinct files and distinct raw spellings per staging table and canonical country name."""
    names_df = union_all(
        release.read(table).select(
            lit(table).alias("table_name"),
            "country_norm",
            "file_id",
            col(name_column).alias("raw_name"),
        )
        for table, name_column in STAGED_NAME_COLUMNS.items()
    )
    return (
        names_df.groupBy(*names_df.columns)
        .count()
        .groupBy("table_name", "country_norm")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("file_id").alias("file_count"),
            count_distinct("raw_name").alias("spelling_count"),
        )
    )


def unify_gdp_layouts(wide_df: DataFrame, long_df: DataFrame) -> DataFrame:
    """Unpivot wide GDP and union it with long GDP, preserving raw text. Both inputs need canonical names."""
    unpivoted_df = unpivot_years(wide_df, "gdp_text").select(
        lit("wide").alias("layout"),
        col("row_id").alias("source_id"),
        col("country").alias("country_name"),
        "country_norm",
        col("year_value").cast("string").alias("year_text"),
        "gdp_text",
    )
    tagged_long_df = long_df.withColumns(
        {"layout": lit("long"), "source_id": col("record_id")}
    )
    return unpivoted_df.unionByName(tagged_long_df.select(*unpivoted_df.columns))
