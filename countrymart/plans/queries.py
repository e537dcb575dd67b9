"""Extract, build, load and merge jobs that run on the tables of a data folder.

The folder is read-only. Jobs write to the ``target`` store, or to a temporary store by default. Merges
start from a copy of the folder's stored table unless that table already exists in ``target``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countrymart.functions.numbers import parse_float
from countrymart.plans import (
    dimension_updates,
    dimensions,
    fact_updates,
    facts,
    history,
    incremental,
    lineage,
    load,
    recovery,
    staging,
)
from countrymart.plans.staging import StagedSources
from countrymart.schemas import (
    DIM_COUNTRY,
    DIM_QUALITY,
    FACT,
    SURVEY_COLUMNS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from countrymart.sources.database import Database
from countrymart.sources.files import Extract, extract
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import TableStore
from countrymart.warehouse import Warehouse


def _extract_file_kind(
    spark: SparkSession, data_dir: str, target: str | None, file_kind: str
) -> Extract:
    extracted = extract(
        spark, DataFolder(spark, data_dir).delivery(), kinds=[file_kind]
    )
    TableStore(spark, target).replace(
        {f"unreadable_{file_kind}_files": extracted.unreadable()}
    )
    return extracted


def _create_working_copy(
    folder: DataFolder, target: str | None, *specs: TableSpec
) -> TableStore:
    store = TableStore(folder.spark, target)
    if missing_tables := [
        spec.name for spec in specs if spec.name not in store.current().tables
    ]:
        load.copy_tables({name: folder.read(name) for name in missing_tables}, store)
    return store


def extract_quality_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract survey CSV records as raw text and quarantine unreadable files."""
    return _extract_file_kind(spark, data_dir, target, "csv").quality()


def extract_gdp_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract one row per GDP cell from wide or long workbooks and quarantine unreadable files."""
    gdp_df = staging.gdp_figures(
        _extract_file_kind(spark, data_dir, target, "xlsx").gdp(), parse_float
    )
    return gdp_df.drop("year_text", "gdp_text").withColumnRenamed("gdp", "gdp_value")


def extract_population_xml(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse population XML records into columns and quarantine unreadable files."""
    return _extract_file_kind(spark, data_dir, target, "xml").population()


def stage_source_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage all source files and return summary counts per staging table and country."""
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, target)
    release = staging.stage_files(folder.delivery(), folder.aliases(), store)
    return staging.summarize_staging(release)


def stage_gdp_layouts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the wide GDP sheet and the long GDP feed as one long-format table and return it."""
    folder = DataFolder(spark, data_dir)
    gdp_df = staging.unify_gdp_layouts(
        folder.read_named("gdp_wide"), folder.read_named("gdp_long")
    )
    return TableStore(spark, target).replace({"gdp": gdp_df}).read("gdp")


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from the GDP sheet, with surrogate keys, codes and display names."""
    folder = DataFolder(spark, data_dir)
    roster = dimensions.country_roster(folder.read_named("gdp_wide"), folder.codes())
    return dimensions.build_dim_country(roster)


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the GDP sheet and population years, plus the current year."""
    folder = DataFolder(spark, data_dir)
    return dimensions.build_dim_time(
        folder.read("gdp_wide"), folder.read("population_records")
    )


def build_dim_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every survey row that matches a known country, with cleaned values and the country key."""
    folder = DataFolder(spark, data_dir)
    roster = dimensions.country_roster(folder.read_named("gdp_wide"), folder.codes())
    cleaned_df = dimensions.build_dim_quality(
        folder.read_named("quality_survey"), roster
    )
    return cleaned_df.select("row_id", *DIM_QUALITY.columns)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join GDP to population on country and year, and compute GDP per capita."""
    sources = StagedSources.from_folder(DataFolder(spark, data_dir))
    return facts.build_fact(*facts.materialize_figures_and_roster(sources.reduced()))


def build_fact_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Build point-in-time country-year facts from GDP and population records published before ``cutoff``."""
    folder = DataFolder(spark, data_dir)
    return facts.build_fact_as_of(
        folder.read("gdp_long"),
        folder.read("population_records"),
        folder.aliases(),
        cutoff,
    )


def etl_files_to_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a full load from the source files and return the published facts."""
    folder = DataFolder(spark, data_dir)
    release = load.load_files(spark, folder.delivery(), target, folder.aliases())
    return load.denormalize_facts(Warehouse(release.read))


def trace_fact_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a full load from the source files and return the file lineage of each fact row."""
    folder = DataFolder(spark, data_dir)
    files = folder.delivery()
    return lineage.trace_fact_sources(
        load.load_files(spark, files, target, folder.aliases()), files
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the landed sources and return the published facts."""
    return load.denormalize_facts(
        Warehouse(load.refresh_warehouse(spark, data_dir, target).read)
    )


def refresh_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and count the loaded rows and the rejected rows per reason."""
    return load.count_load_outcomes(load.refresh_warehouse(spark, data_dir, target))


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Interrupt and rerun a refresh on a warehouse copy, and return the counts visible to readers in each phase."""
    store = _create_working_copy(DataFolder(spark, data_dir), target, *WAREHOUSE_TABLES)
    return recovery.simulate_restart(spark, data_dir, store.root.path)


def update_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update a copy of the stored warehouse from all landed sources and return its facts."""
    store = _create_working_copy(DataFolder(spark, data_dir), target, *WAREHOUSE_TABLES)
    return load.denormalize_facts(
        Warehouse(incremental.update_warehouse(spark, data_dir, store.root.path).read)
    )


def upsert_gdp_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new and revised values from the GDP feed into a copy of the stored fact table."""
    folder = DataFolder(spark, data_dir)
    store = _create_working_copy(folder, target, FACT)
    gdp_df = folder.read("gdp_long")
    return fact_updates.upsert_gdp_revisions(
        store, gdp_df, folder.keys(), folder.read("dim_time")
    )


def backfill_population(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill missing population values in a copy of the stored fact table and return the updated rows."""
    folder = DataFolder(spark, data_dir)
    store = _create_working_copy(folder, target, FACT)
    population_df = folder.read("population_records")
    return fact_updates.backfill_population(store, population_df, folder.keys())


def reload_sheet_years(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the GDP sheet's years in a copy of the stored fact table and return totals by year."""
    folder = DataFolder(spark, data_dir)
    store = _create_working_copy(folder, target, FACT)
    gdp_df = folder.read("gdp_wide")
    population_df = folder.read("population_records")
    return fact_updates.reload_sheet_years(store, gdp_df, population_df, folder.keys())


def diff_gdp_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP values that reloading the sheet would add, remove or change."""
    folder = DataFolder(spark, data_dir)
    fact_df = folder.read(FACT.name)
    gdp_df = folder.read("gdp_wide")
    return fact_updates.diff_gdp_with_warehouse(fact_df, gdp_df, folder.keys())


def extend_dim_country(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the GDP sheet's new countries to a copy of the stored country dimension."""
    folder = DataFolder(spark, data_dir)
    store = _create_working_copy(folder, target, DIM_COUNTRY)
    gdp_df = folder.read_named("gdp_wide")
    return dimension_updates.extend_dim_country(store, gdp_df, folder.codes())


def merge_quality_survey(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each country's latest survey row into a copy of the stored quality dimension."""
    folder = DataFolder(spark, data_dir)
    store = _create_working_copy(folder, target, DIM_QUALITY)
    survey_df = folder.read("quality_survey")
    return dimension_updates.merge_quality_survey(store, survey_df, folder.keys())


def append_quality_by_name(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the commute category and overall index for countries missing from the quality dimension."""
    folder = DataFolder(spark, data_dir)
    store = _create_working_copy(folder, target, DIM_QUALITY)
    survey_df = folder.read("quality_survey")
    columns = ("traffic_commute_category", "quality_of_life_value")
    return dimension_updates.append_quality_by_name(
        store, survey_df, folder.keys(), columns
    )


def quality_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the survey as SCD Type 2 history per country and return each version's validity interval."""
    versions_df = history.quality_history(
        DataFolder(spark, data_dir).read_named("quality_survey")
    )
    release = TableStore(spark, target).replace({"quality_history": versions_df})
    return release.read("quality_history").drop(*SURVEY_COLUMNS)


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-years whose population changed between releases."""
    population_df = DataFolder(spark, data_dir).read_named("population_records")
    return history.population_revisions(population_df)
