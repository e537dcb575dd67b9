"""Incremental load: update all four warehouse tables in a single release, preserving existing keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
)

from countrymart.functions.numbers import coalesce_zero
from countrymart.operators.countries import spelling_keys
from countrymart.operators.reshape import union_all
from countrymart.plans import dimension_updates, fact_updates
from countrymart.schemas import DIM_COUNTRY, FACT, WAREHOUSE_TABLES, TableSpec
from countrymart.sources.folder import DataFolder
from countrymart.sources.scratch import materialize
from countrymart.sources.store import Release, TableStore

logger = logging.getLogger(__name__)


def update_warehouse(spark: SparkSession, source_dir: str, target: str) -> Release:
    """Merge the landed tables in ``source_dir`` into the warehouse stored at ``target``.

    Countries are processed first, then surveys, years, GDP and the population backfill, so new countries and
    years get their facts in the same run. The load is idempotent and never deletes rows. The release's
    ``row_counts`` note records the number of rows added and changed per table.
    """
    folder = DataFolder(spark, source_dir)
    store = TableStore(spark, target)
    before = store.current()
    with store.all_at_once() as transaction:
        dimension_updates.extend_dim_country(
            transaction, folder.read_named("gdp_wide"), folder.codes()
        )
        keys = materialize(
            spelling_keys(folder.aliases(), transaction.read(DIM_COUNTRY.name)), "keys"
        )
        dimension_updates.merge_quality_survey(
            transaction, folder.read("quality_survey"), keys
        )
        fact_updates.upsert_gdp_revisions(
            transaction, folder.read("gdp_long"), keys, dim_time=None
        )
        revisions = transaction.read("gdp_revisions").filter(
            coalesce_zero("population") == 0
        )
        fact_updates.backfill_population(
            transaction, folder.read("population_records"), keys, revisions
        )

        draft = transaction.draft()
        counts = union_all(
            _count_changes(spec, before, draft) for spec in WAREHOUSE_TABLES
        ).collect()
        draft.notes["row_counts"] = {
            table: {"added": added, "changed": changed}
            for table, added, changed in counts
        }
        logger.info("Rows by table: %s", draft.notes["row_counts"])
        draft.publish()
    return store.current()


def _count_changes(spec: TableSpec, before: Release, after: Release) -> DataFrame:
    if spec is FACT:
        return _count_fact_changes(after)
    # Compare row hashes to avoid shuffling wide rows.
    row_hash = unhex(md5(to_json(struct(*spec.columns))))
    old = before.read(spec.name).select(*spec.primary_key, row_hash.alias("old"))
    new = after.read(spec.name).select(*spec.primary_key, row_hash.alias("new"))
    return new.join(old, list(spec.primary_key), "left").select(
        lit(spec.name).alias("table_name"),
        count_if(isnull("old")).alias("added"),
        count_if(col("old") != col("new")).alias("changed"),
    )


def _count_fact_changes(after: Release) -> DataFrame:
    """Count changes from the two upserts' audit tables to avoid joining the fact table to its previous version."""
    key = FACT.primary_key
    revised = (
        after.read("gdp_revisions")
        .filter("differs")
        .select(*key, (col("outcome") == "inserted").alias("new"))
    )
    filled = after.read("population_backfill").select(*key, lit(False).alias("new"))
    return (
        revised.unionByName(filled)
        .groupBy(*key)
        .agg(F.max("new").alias("new"))
        .select(
            lit(FACT.name).alias("table_name"),
            count_if("new").alias("added"),
            count_if(~col("new")).alias("changed"),
        )
    )
