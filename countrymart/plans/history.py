"""Change history of source values across releases.

Feeds can be heavily skewed by country, so no window here spans a country's full history.
Instead, the ordered rows are split into equal-sized segments and compared within each segment.
The results are then merged using one summary row per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from countrymart.functions.aggregates import has_multiple_values
from countrymart.functions.numbers import round_to_bigint
from countrymart.operators.joins import lookup
from countrymart.operators.ordering import latest, with_segment
from countrymart.plans.staging import COUNTRY_YEAR, RELEASE_ORDER, population_figures
from countrymart.schemas import SURVEY_COLUMNS
from countrymart.sources.scratch import materialize


def quality_history(survey: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the 18 survey columns per country from staged survey rows.

    A version starts at a country's first row and whenever any raw text changes. It is valid until
    the next one starts, so versions neither overlap nor leave gaps.
    """
    release_key = ["country_norm", "published_at"]
    segment_key = ["country_norm", "segment"]
    rows = survey.filter(col("country_norm").isNotNull()).select(
        *release_key, "row_id", struct(*SURVEY_COLUMNS).alias("answers")
    )
    segment_window = Window.partitionBy(*segment_key).orderBy("published_at")
    # Null for a country's first row in a segment, since any previous row is in another segment.
    changed = col("answers") != lag("answers").over(segment_window)
    candidate_starts = materialize(
        with_segment(latest(rows, release_key, ["row_id"]), release_key)
        .withColumn("changed", changed)
        .filter(coalesce("changed", lit(True))),
        "survey_changes",
    )

    versions = candidate_starts.join(
        _segment_boundary_context(candidate_starts), segment_key
    ).filter(coalesce("changed", "opens_with_change"))
    valid_to = coalesce(lead("published_at").over(segment_window), "next_change")
    return versions.select(
        "country_norm",
        (col("earlier_versions") + row_number().over(segment_window))
        .cast("int")
        .alias("version_no"),
        "row_id",
        col("published_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "answers.*",
    )


def _segment_boundary_context(candidate_starts: DataFrame) -> DataFrame:
    """Compute cross-segment context for each country and segment that contains a new version.

    Returns whether its first row starts a version, the number of earlier versions, and the time of
    the first change in a later segment.
    """
    segment_summaries = candidate_starts.groupBy("country_norm", "segment").agg(
        min_by("answers", "published_at").alias("first_answers"),
        max_by("answers", "published_at").alias("last_answers"),
        F.min("published_at").alias("opens_at"),
        F.min(when(col("changed"), col("published_at"))).alias("changes_at"),
        count("changed").alias("changes"),
    )
    country_window = Window.partitionBy("country_norm").orderBy("segment")
    opens_with_change = col("opens_with_change")
    first_change_at = when(opens_with_change, col("opens_at")).otherwise(
        col("changes_at")
    )
    return (
        segment_summaries.withColumn(
            "opens_with_change",
            ~col("first_answers").eqNullSafe(lag("last_answers").over(country_window)),
        )
        .withColumn("versions", col("changes") + opens_with_change.cast("int"))
        .filter(col("versions") > 0)
        .select(
            "country_norm",
            "segment",
            "opens_with_change",
            (F.sum("versions").over(country_window) - col("versions")).alias(
                "earlier_versions"
            ),
            lead(first_change_at).over(country_window).alias("next_change"),
        )
    )


def population_revisions(records: DataFrame) -> DataFrame:
    """Summarize revisions for country-years whose population changed between releases of the staged feed.

    Most country-years have only one distinct value and are filtered out before sorting.
    """
    figures = population_figures(records).withColumn(
        "population", round_to_bigint("population")
    )
    figures = materialize(
        figures.select(*COUNTRY_YEAR, *RELEASE_ORDER, "population"), "figures"
    )
    figures = figures.filter(col("population").isNotNull())
    revised_keys = (
        figures.groupBy(*COUNTRY_YEAR)
        .agg(has_multiple_values("population").alias("revised"))
        .filter("revised")
    )
    releases = lookup(
        figures, materialize(revised_keys, "revised"), COUNTRY_YEAR, "left_semi"
    ).distinct()
    release_summaries = with_segment(
        releases, [*COUNTRY_YEAR, *RELEASE_ORDER]
    ).withColumns(
        {
            "release_count": lit(1),
            "change_count": lit(0),
            "first_population": col("population"),
            "latest_population": col("population"),
            "largest_change": lit(0),
        }
    )
    segment_summaries = _merge_run_summaries(
        release_summaries, [*COUNTRY_YEAR, "segment"], list(RELEASE_ORDER)
    )
    return _merge_run_summaries(
        segment_summaries, list(COUNTRY_YEAR), ["segment"]
    ).filter(col("change_count") > 0)


def _merge_run_summaries(
    summaries: DataFrame, key_columns: list[str], order_by: list[str]
) -> DataFrame:
    """Merge the summaries of consecutive runs of releases into one summary per key."""
    window = Window.partitionBy(*key_columns).orderBy(*order_by)
    abs_change = F.abs(col("first_population") - lag("latest_population").over(window))
    return (
        summaries.withColumns({"step": abs_change, "place": row_number().over(window)})
        .groupBy(*key_columns)
        .agg(
            F.sum("release_count").alias("release_count"),
            (F.sum("change_count") + count_if(col("step") > 0)).alias("change_count"),
            min_by("first_population", "place").alias("first_population"),
            max_by("latest_population", "place").alias("latest_population"),
            F.max(greatest("largest_change", "step")).alias("largest_change"),
        )
    )
