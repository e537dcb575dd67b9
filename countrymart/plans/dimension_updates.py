"""Incrementally update the stored dimensions while preserving existing keys.

Each job is idempotent and publishes its table together with its rejected rows.
``keys_df`` is the result of :func:`countrymart.operators.countries.spelling_keys`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from countrymart.functions.text import title_case
from countrymart.operators.constraints import (
    accepted_rows,
    first_rejection_reason,
    overflow_rules,
    rejected_rows,
)
from countrymart.operators.countries import stored_keys, with_stored_key
from countrymart.operators.merging import upsert, with_outcome
from countrymart.operators.ordering import latest, members, number_rows
from countrymart.plans.dimensions import clean_survey, list_countries
from countrymart.schemas import DIM_COUNTRY, DIM_QUALITY
from countrymart.session import run_concurrently
from countrymart.sources.scratch import materialize
from countrymart.sources.store import TableStore

# Sort columns used to select the latest survey row for each country.
SURVEY_ORDER = ("published_at", "row_id")

_KEY = ["country_key"]


def extend_dim_country(
    store: TableStore, gdp_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Append staged GDP countries that are not yet in the dimension and have exactly one code.

    Surrogate keys continue from the current maximum, in order of first appearance. Returns the full
    dimension, with ``is_new`` flagging inserted rows. Rejected names are written to ``refused_countries``.
    """
    draft = store.draft()
    existing_df = draft.read(DIM_COUNTRY.name)
    codes_df = codes_df.groupBy("country_norm").agg(
        count("country_code").alias("code_count"),
        F.min("country_code").alias("country_code"),
    )
    rejection_rules = {
        "no_code": isnull("country_code"),
        "several_codes": col("code_count") > 1,
    }
    rejection_rules |= overflow_rules(DIM_COUNTRY, DIM_COUNTRY.columns) | {
        "display_name_taken": col("_taken")
    }
    candidates_df = (
        list_countries(gdp_df, seeds={})
        .select("country_norm", "first_row")
        .join(stored_keys(existing_df), "country_norm", "left_anti")
        .join(codes_df, "country_norm", "left")
        .withColumn("country_name", title_case("country_norm"))
        # Case conversion does not always round-trip (e.g. dotless i), so also check for display name collisions.
        .join(
            members(existing_df, "country_name").withColumn("_taken", lit(True)),
            "country_name",
            "left",
        )
        .withColumn("reason", first_rejection_reason(rejection_rules))
        .drop("_taken")
    )
    candidates_df, (max_key,) = run_concurrently(
        store.spark,
        partial(materialize, candidates_df, "unseen_countries"),
        existing_df.agg(coalesce(F.max("country_key"), lit(0))).first,
    )
    inserts_df = number_rows(
        accepted_rows(candidates_df), ["first_row"], "position"
    ).withColumn("country_key", col("position") + max_key)
    run_concurrently(
        store.spark,
        partial(draft.append, DIM_COUNTRY.name, inserts_df),
        partial(draft.replace, "refused_countries", rejected_rows(candidates_df)),
    )
    updated_df = draft.publish().read(DIM_COUNTRY.name)
    return updated_df.withColumn("is_new", col("country_key") > max_key)


def merge_quality_survey(
    store: TableStore, survey_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Upsert each country's latest valid survey row into the quality dimension.

    Returns the full dimension with each row's ``outcome``: ``inserted``, ``updated`` or ``kept``.
    Also writes changed rows to ``quality_revisions`` and rejected rows to ``unusable_survey_rows``.
    """
    draft = store.draft()
    existing_df = draft.read(DIM_QUALITY.name)
    validated_df = materialize(
        _validate_survey(with_stored_key(survey_df, "country", keys_df)), "survey"
    )
    revisions_df = (
        latest(accepted_rows(validated_df), _KEY, SURVEY_ORDER)
        .join(existing_df.select(*_KEY, lit("updated").alias("outcome")), _KEY, "left")
        .fillna("inserted", subset=["outcome"])
    )
    revisions_df, _ = run_concurrently(
        store.spark,
        partial(draft.replace, "quality_revisions", revisions_df),
        partial(draft.replace, "unusable_survey_rows", rejected_rows(validated_df)),
    )
    draft.replace(DIM_QUALITY.name, upsert(existing_df, revisions_df, _KEY))
    return with_outcome(draft.publish().read(DIM_QUALITY.name), revisions_df, _KEY)


def append_quality_by_name(
    store: TableStore, survey_df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append the given ``columns`` of the latest survey row for each country not in the quality dimension.

    The remaining columns are null. Returns the full dimension. Rows with values that overflow their
    columns are written to ``skipped_survey_rows``, with no fallback to an older row.
    """
    draft = store.draft()
    draft.create(DIM_QUALITY.name, DIM_QUALITY.schema)
    keyed_df = with_stored_key(
        survey_df.select("country", *SURVEY_ORDER, *columns), "country", keys_df
    )
    latest_df = latest(
        keyed_df.filter(col("country_key").isNotNull()), _KEY, SURVEY_ORDER
    )
    candidates_df = latest_df.join(draft.read(DIM_QUALITY.name), _KEY, "left_anti")
    validated_df = materialize(_validate_survey(candidates_df), "survey")
    run_concurrently(
        store.spark,
        partial(
            draft.append,
            DIM_QUALITY.name,
            accepted_rows(validated_df).select(*columns, *_KEY),
        ),
        partial(draft.replace, "skipped_survey_rows", rejected_rows(validated_df)),
    )
    return draft.publish().read(DIM_QUALITY.name)


def _validate_survey(keyed_df: DataFrame) -> DataFrame:
    """Clean survey rows and add a rejection ``reason`` to those invalid for the quality dimension."""
    rejection_rules = {"unknown_country": isnull("country_key")} | overflow_rules(
        DIM_QUALITY, keyed_df.columns
    )
    return clean_survey(keyed_df).withColumn(
        "reason", first_rejection_reason(rejection_rules)
    )
