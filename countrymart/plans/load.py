"""Full load: build, validate and publish the warehouse from staged sources.

Alongside the four warehouse tables, a load publishes these audit tables:

* ``country_roster``: every country's key and codes, which explains gaps in the key sequence;
* ``rejected_<table>``: rows that violate a key or column size constraint, with their ``reason``;
* ``conflicting_figures``: all source values for each conflicting fact key (the rejects hold only the extremes);
* ``unmatched_gdp`` and ``unmatched_quality``: source rows with no country key, with their ``reason``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from countrymart.defaults import CURRENT_YEAR, SEED_COUNTRIES
from countrymart.operators.constraints import accepted_rows, validate_candidates
from countrymart.operators.joins import HotKeys, lookup, hint_shuffle_if_large
from countrymart.operators.reshape import union_all
from countrymart.plans import dimensions, facts
from countrymart.plans.staging import StagedSources, stage_exports, stage_files
from countrymart.schemas import (
    DIM_COUNTRY,
    DIM_QUALITY,
    DIM_TIME,
    FACT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from countrymart.session import run_concurrently
from countrymart.sources.folder import DataFolder
from countrymart.sources.scratch import materialize
from countrymart.sources.store import DESTINATION_COLUMN, Draft, Release, TableStore
from countrymart.warehouse import Warehouse

logger = logging.getLogger(__name__)

ROSTER_TABLE = "country_roster"
CONFLICTS_TABLE = "conflicting_figures"
_ROSTER_SCHEMA = "country_norm string, country_key bigint, country_code string, in_population boolean"

# Callback invoked with "dimensions" and then "fact" after each is written, before anything is published.
Progress = Callable[[str], None]


def _log_progress(step: str) -> None:
    logger.info("Wrote the %s", step)


def rejects_of(spec: TableSpec) -> str:
    """Return the name of the rejects table for a warehouse table."""
    return f"rejected_{spec.name}"


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    on_progress: Progress = _log_progress,
) -> Release:
    """Rebuild the warehouse stored at ``target`` from the landed tables in ``source_dir``.

    Rerunning an interrupted load resumes from its completed tables, unless the sources have changed.
    """
    folder = DataFolder(spark, source_dir)
    sources = StagedSources.from_landed(folder.read_as_written, folder.aliases())
    load_id = folder.fingerprint(
        "gdp_wide", "population_records", "quality_survey", "country_aliases"
    )
    return load_warehouse(sources, TableStore(spark, target), load_id, on_progress)


def load_files(
    spark: SparkSession, files: DataFrame | str, target: str | None, aliases: DataFrame
) -> Release:
    """Stage a batch of files, given as a DataFrame or a directory path, and rebuild the warehouse from it."""
    store = TableStore(spark, target)
    staging = stage_files(files, aliases, store)
    return load_warehouse(StagedSources.from_staging(staging.read), store)


def load_exports(
    spark: SparkSession,
    survey_csv: str,
    gdp_workbooks: str,
    population_xml: str,
    target: str | None,
    aliases: DataFrame,
    multi_line: bool = True,
) -> Release:
    """Stage one export of any size per source and rebuild the warehouse from them."""
    store = TableStore(spark, target)
    staging = stage_exports(
        survey_csv, gdp_workbooks, population_xml, aliases, store, multi_line
    )
    return load_warehouse(StagedSources.from_staging(staging.read), store)


def create_warehouse(store: TableStore) -> None:
    """Create and publish any missing warehouse tables as empty tables with their declared schemas."""
    draft = store.draft()
    if any(spec.name not in draft.tables for spec in WAREHOUSE_TABLES):
        for spec in WAREHOUSE_TABLES:
            draft.create(spec.name, spec.schema, spec.partition_by)
        draft.publish()


def copy_tables(tables: Mapping[str, DataFrame], store: TableStore) -> Release:
    """Copy existing warehouse tables into a store, applying their declared schemas and partitioning."""
    draft = store.draft()
    specs = (spec for spec in WAREHOUSE_TABLES if spec.name in tables)
    writes = (
        partial(draft.replace, s.name, tables[s.name].to(s.schema), s.partition_by)
        for s in specs
    )
    run_concurrently(store.spark, *writes)
    return draft.publish()


def load_warehouse(
    sources: StagedSources,
    store: TableStore,
    load_id: str | None = None,
    on_progress: Progress = _log_progress,
    seeds: Mapping[str, str] = SEED_COUNTRIES,
    current_year: int = CURRENT_YEAR,
) -> Release:
    """Build, validate and write the dimensions and then the fact table, and publish them atomically.

    Readers see the previous release until the new one is complete. Reusing the ``load_id`` of an
    interrupted load recovers its completed tables, so an ID must always identify the same input. The
    release's ``row_counts`` note records loaded and rejected row counts by table and reason.
    """
    create_warehouse(store)
    draft, sources = store.draft(load_id), sources.reduced().named_once()
    survey_hot_keys = HotKeys(sources.quality, ["country_norm"])

    def load_countries() -> DataFrame:
        if not draft.recover(ROSTER_TABLE, StructType.fromDDL(_ROSTER_SCHEMA)):
            draft.replace(
                ROSTER_TABLE,
                dimensions.country_roster(sources.gdp, sources.codes, seeds),
            )
        roster = draft.read(ROSTER_TABLE)
        _load_table(draft, DIM_COUNTRY, dimensions.build_dim_country(roster))
        return hint_shuffle_if_large(roster)

    def load_years() -> None:
        _load_table(
            draft,
            DIM_TIME,
            dimensions.build_dim_time(sources.gdp, sources.population, current_year),
        )

    roster, figures, _ = run_concurrently(
        store.spark, load_countries, partial(facts.yearly_figures, sources), load_years
    )
    run_concurrently(
        store.spark,
        partial(
            _load_table,
            draft,
            DIM_QUALITY,
            dimensions.build_dim_quality(sources.quality, roster, survey_hot_keys),
        ),
        lambda: _recover_or_write(
            draft,
            "unmatched_quality",
            dimensions.unmatched_rows(sources.quality, roster, survey_hot_keys),
        ),
        lambda: _recover_or_write(
            draft, "unmatched_gdp", dimensions.unmatched_rows(sources.gdp, roster)
        ),
    )
    on_progress("dimensions")

    _load_table(draft, FACT, facts.fact_candidates(figures, roster))
    _recover_or_write(
        draft,
        CONFLICTS_TABLE,
        facts.conflicting_figures(draft.read(rejects_of(FACT)), figures, roster),
    )
    on_progress("fact")

    draft.notes["row_counts"] = _count_rows(draft)
    logger.info("Rows by table and outcome: %s", draft.notes["row_counts"])
    return draft.publish()


def preview_warehouse(sources: StagedSources) -> Warehouse:
    """Dry-run a load of ``sources``, building the four warehouse tables in scratch space without publishing."""
    tables: dict[str, DataFrame] = {}
    sources = sources.reduced()

    def materialize_table(
        spec: TableSpec, build: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        validated = validate_candidates(build(*inputs), spec, tables.__getitem__)
        tables[spec.name] = accepted_rows(materialize(validated, spec.name))

    def materialize_countries() -> tuple[DataFrame, DataFrame]:
        figures, roster = facts.materialize_figures_and_roster(sources)
        materialize_table(DIM_COUNTRY, dimensions.build_dim_country, roster)
        return roster, figures

    spark = sources.gdp.sparkSession
    materialize_years = partial(
        materialize_table,
        DIM_TIME,
        dimensions.build_dim_time,
        sources.gdp,
        sources.population,
    )
    (roster, figures), _ = run_concurrently(
        spark, materialize_countries, materialize_years
    )
    run_concurrently(
        spark,
        partial(
            materialize_table,
            DIM_QUALITY,
            dimensions.build_dim_quality,
            sources.quality,
            roster,
        ),
        partial(materialize_table, FACT, facts.fact_candidates, figures, roster),
    )
    return Warehouse(tables.__getitem__)


def rejected_facts(release: Release) -> DataFrame:
    """Return all rejected fact rows of a release with their ``reason``. Conflicts are fully expanded only here."""
    return facts.all_rejected_rows(
        release.read(rejects_of(FACT)), release.read(CONFLICTS_TABLE)
    )


def count_load_outcomes(release: Release) -> DataFrame:
    """Count a release's rows by table and ``outcome``, which is ``loaded`` or a rejection reason.

    For a conflicting fact key, the source values are counted rather than their GDP-population combinations.
    """
    tables = {
        spec.name: release.read(spec.name).select(lit("loaded").alias("reason"))
        for spec in WAREHOUSE_TABLES
    }
    reject_tables = [
        *map(rejects_of, WAREHOUSE_TABLES),
        CONFLICTS_TABLE,
        "unmatched_gdp",
        "unmatched_quality",
    ]
    tables |= {name: release.read(name) for name in reject_tables}
    tables[rejects_of(FACT)] = tables[rejects_of(FACT)].filter(
        ~col("reason").isin(*facts.CONFLICT_REASONS)
    )
    outcomes = union_all(
        df.select(lit(name).alias("table_name"), col("reason").alias("outcome"))
        for name, df in tables.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Left join each fact row to its country, year and overall quality index, for inspecting a load."""
    return (
        lookup(warehouse.fact, warehouse.years, ["time_key"])
        .join(warehouse.countries, "country_key", "left")
        .join(warehouse.quality, "country_key", "left")
        .select(
            *DIM_COUNTRY.columns,
            "time_key",
            "is_historical",
            *FACT.measures,
            "quality_of_life_value",
        )
    )


def write_validated(draft: Draft, spec: TableSpec, validated: DataFrame) -> None:
    """Write rows with a null ``reason`` to the target table and the rest to its rejects table, in a single pass."""
    destination = when(isnull("reason"), spec.name).otherwise(rejects_of(spec))
    draft.write_split(
        validated.withColumn(DESTINATION_COLUMN, destination),
        _schemas_with_rejects(spec),
        spec.partition_by,
    )


def _schemas_with_rejects(spec: TableSpec) -> dict[str, StructType]:
    return {
        spec.name: spec.schema,
        rejects_of(spec): spec.schema.add("reason", "string"),
    }


def _load_table(draft: Draft, spec: TableSpec, candidates: DataFrame) -> None:
    """Validate candidates against the draft's parent tables and write them, unless an interrupted load already did."""
    if not draft.recover_split(_schemas_with_rejects(spec), spec.partition_by):
        write_validated(draft, spec, validate_candidates(candidates, spec, draft.read))


def _recover_or_write(draft: Draft, table: str, df: DataFrame) -> None:
    if not draft.recover(table, df.schema):
        draft.replace(table, df)


def _count_rows(draft: Draft) -> dict[str, dict[str, int]]:
    counts = {spec.name: {"loaded": 0} for spec in WAREHOUSE_TABLES}
    for table, outcome, count in sorted(count_load_outcomes(draft).collect()):
        counts.setdefault(table, {})[outcome] = count
    return counts
