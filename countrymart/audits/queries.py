"""Audit queries that run against the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countrymart.audits import loading, sources, stored
from countrymart.plans.staging import StagedSources
from countrymart.schemas import FACT
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import TableStore


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unreadable and duplicate source files and report each file's row count."""
    return sources.audit_files(DataFolder(spark, data_dir).delivery())


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct raw names and distinct countries in each landed source."""
    folder = DataFolder(spark, data_dir)
    return sources.source_summary(folder.landed(), folder.aliases())


def source_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries and usable values for each numeric source and year."""
    folder = DataFolder(spark, data_dir)
    return sources.year_coverage(
        folder.read_named("gdp_wide"),
        folder.read_named("gdp_long"),
        folder.read_named("population_records"),
    )


def country_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country name in the landed sources to its canonical and display names."""
    folder = DataFolder(spark, data_dir)
    return sources.name_crosswalk(folder.landed(), folder.aliases())


def country_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's row count per source, country codes and warehouse key, if any."""
    folder = DataFolder(spark, data_dir)
    return sources.country_coverage(
        folder.landed(), folder.aliases(), folder.read("dim_country")
    )


def profile_quality_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid, negative, zero and positive values for each survey index."""
    return sources.profile_survey_values(
        DataFolder(spark, data_dir).read("quality_survey")
    )


def preview_quality_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 15 survey rows before and after cleaning."""
    return sources.preview_survey_cleaning(
        DataFolder(spark, data_dir).read("quality_survey")
    )


def population_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing year ranges within each country's population time series."""
    folder = DataFolder(spark, data_dir)
    return sources.population_series_gaps(
        folder.read("population_records"), folder.aliases()
    )


def audit_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that have multiple codes or share a code in the population records."""
    return sources.find_ambiguous_codes(DataFolder(spark, data_dir).codes())


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would have conflicting rows if the landed sources were loaded."""
    return loading.check_primary_keys(
        StagedSources.from_folder(DataFolder(spark, data_dir))
    )


def check_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed values that exceed the length or numeric range of their warehouse column."""
    return loading.check_type_fit(
        StagedSources.from_folder(DataFolder(spark, data_dir))
    )


def audit_unmatched_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the GDP and survey rows dropped by a load's key lookup, and store and log row counts."""
    staged = StagedSources.from_folder(DataFolder(spark, data_dir))
    return loading.audit_key_lookup(staged, TableStore(spark, target)).read(
        "unmatched_rows"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and time foreign keys that have no matching dimension row."""
    return stored.check_foreign_keys(DataFolder(spark, data_dir).warehouse())


def check_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose stored GDP per capita is inconsistent with their GDP and population."""
    return stored.find_stale_per_capita(DataFolder(spark, data_dir).read(FACT.name))


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling missing values lowers each region's means."""
    folder = DataFolder(spark, data_dir)
    return stored.zero_fill_impact(folder.warehouse(), folder.regions())


def audit_region_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that fall back to the default region and region mappings that match no country."""
    folder = DataFolder(spark, data_dir)
    return stored.audit_region_lists(folder.read("dim_country"), folder.regions())
