"""Name matching queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countrymart.matching import aliases, renames
from countrymart.sources.folder import DataFolder


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to the final name in its chain, or flag it if the chain runs into a cycle."""
    return aliases.resolve_alias_chains(DataFolder(spark, data_dir).aliases())


def cluster_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all name variants in the sources and aliases by the country they refer to."""
    folder = DataFolder(spark, data_dir)
    return aliases.cluster_name_variants(folder.landed(), folder.aliases())


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest name in the population feed for each GDP sheet or survey name missing from it."""
    folder = DataFolder(spark, data_dir)
    sources = ("gdp_wide", "quality_survey", "population_records")
    return aliases.suggest_aliases(
        {name: folder.read(name) for name in sources}, folder.aliases()
    )


def link_renamed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each GDP sheet country that has no stored key to its most likely warehouse country."""
    folder = DataFolder(spark, data_dir)
    return renames.link_renamed_countries(
        folder.read_named("gdp_wide"), folder.warehouse()
    )
