"""Tests for history queries on skewed data, where one synthetic country spans many segments."""

import random
from datetime import datetime, timedelta

from countrymart.plans import plain_sql, queries
from countrymart.schemas import SURVEY_COLUMNS
from countrymart.sources.store import TableStore
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_folder

START = datetime(2025, 1, 1)


def test_versions_continue_across_segments_including_unchanged_segments(
    spark, tmp_path, as_if_large
):
    rng = random.Random(8)
    values = [
        *rng.choices(["1", "2", None], k=150),
        *["steady"] * 400,
        *rng.choices(["1", None], k=150),
    ]
    survey_rows = [
        {
            "row_id": i,
            "country": "Orvia",
            "safety_value": value,
            "published_at": START + timedelta(seconds=i // 2),
        }
        for i, value in enumerate(values)
    ]
    data_dir = write_folder(
        tmp_path,
        quality_survey=rng.sample(survey_rows, len(survey_rows)),
        country_aliases=[],
    )
    versions_df = queries.quality_history(spark, data_dir, str(tmp_path / "target"))
    assert_same_rows(
        versions_df.collect(), run_sql(data_dir, plain_sql.QUALITY_HISTORY)[1]
    )

    written_df = TableStore(spark, tmp_path / "target").read("quality_history")
    assert written_df.columns == [*versions_df.columns, *SURVEY_COLUMNS]
    assert all(
        value == values[row_id]
        for row_id, value in collect_sorted_rows(written_df, "row_id", "safety_value")
    )


def test_revisions_continue_across_segments_within_single_release(
    spark, tmp_path, as_if_large
):
    rng = random.Random(9)
    records = [
        (
            i,
            "Orvia",
            None,
            "2020",
            rng.choice(["10", "10.4", "13", "..", str(i)]),
            START,
        )
        for i in range(900)
    ]
    data_dir = write_folder(
        tmp_path, population_records=records + records[::3], country_aliases=[]
    )
    revisions_df = queries.population_revisions(spark, data_dir)
    assert_same_rows(
        revisions_df.collect(), run_sql(data_dir, plain_sql.POPULATION_REVISIONS)[1]
    )
