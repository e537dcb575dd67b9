"""Pre-load checks that report which staged data a load would reject or drop, without running it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from countrymart.operators.constraints import count_overflows, find_duplicate_keys
from countrymart.operators.reshape import union_all
from countrymart.plans import dimensions, facts
from countrymart.plans.staging import StagedSources, cells_per_row
from countrymart.schemas import DIM_COUNTRY, DIM_QUALITY, FACT, TableSpec
from countrymart.sources.store import Release, TableStore

logger = logging.getLogger(__name__)


def _build_candidate_tables(
    sources: StagedSources,
) -> list[tuple[TableSpec, DataFrame]]:
    measures, country_lookup = facts.materialize_figures_and_roster(sources.reduced())
    tables = (
        (DIM_COUNTRY, dimensions.build_dim_country(country_lookup)),
        (DIM_QUALITY, dimensions.build_dim_quality(sources.quality, country_lookup)),
        (FACT, facts.build_fact(measures, country_lookup)),
    )
    return [(spec, df.select(*spec.columns)) for spec, df in tables]


def check_primary_keys(sources: StagedSources) -> DataFrame:
    """Find primary keys shared by distinct rows, e.g. due to conflicting spellings, codes or values."""
    violations = union_all(
        find_duplicate_keys(df, spec.primary_key).withColumn(
            "table_name", lit(spec.name)
        )
        for spec, df in _build_candidate_tables(sources)
    )
    return violations.select("table_name", *FACT.primary_key, "row_count")


def check_type_fit(sources: StagedSources) -> DataFrame:
    """Count the values that overflow each warehouse column with a length or numeric limit."""
    return union_all(
        count_overflows(df, spec) for spec, df in _build_candidate_tables(sources)
    )


def _rows_for_key_lookup(sources: StagedSources) -> DataFrame:
    """Return the source rows that need a country key, with the number of warehouse rows each represents."""
    tables = (
        ("gdp_wide", sources.gdp, cells_per_row(sources.gdp)),
        ("quality_survey", sources.quality, 1),
    )
    return union_all(
        df.select(
            lit(name).alias("source_name"),
            "row_id",
            "country",
            "country_norm",
            lit(fanout).alias("lost_rows"),
        )
        for name, df, fanout in tables
    )


def unmatched_rows(sources: StagedSources) -> DataFrame:
    """Return the landed GDP and survey rows that fail the country key lookup, with the reason."""
    country_lookup = dimensions.attach_codes(
        dimensions.list_countries(sources.gdp), sources.codes
    )
    return dimensions.unmatched_rows(
        _rows_for_key_lookup(sources), country_lookup
    ).select("source_name", "row_id", "country", "country_norm", "reason", "lost_rows")


def key_lookup_counts(sources: StagedSources, unmatched: DataFrame) -> DataFrame:
    """Count each source's rows before and after the key lookup, which drops the ``unmatched`` rows."""
    count_deltas = union_all(
        df.select("source_name", lit(delta).alias("step"))
        for df, delta in ((_rows_for_key_lookup(sources), 1), (unmatched, -1))
    )
    return count_deltas.groupBy("source_name").agg(
        count_if(col("step") > 0).alias("rows_before"),
        F.sum("step").alias("rows_after"),
    )


def audit_key_lookup(sources: StagedSources, store: TableStore) -> Release:
    """Publish ``unmatched_rows`` and ``key_lookup_counts``, and log the counts for both sources."""
    draft = store.draft()
    unmatched = draft.replace("unmatched_rows", unmatched_rows(sources))
    counts = draft.replace("key_lookup_counts", key_lookup_counts(sources, unmatched))
    for source, rows_before, rows_after in counts.collect():
        logger.info(
            "%s: %d rows before the key lookup, %d after",
            source,
            rows_before,
            rows_after,
        )
    return draft.publish()
