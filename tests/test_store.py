"""Tests for atomic multi-table publishing and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from countrymart.session import run_concurrently
from countrymart.sources import scratch
from countrymart.sources.constants import constant_table
from countrymart.sources.store import TableStore
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def test_draft_is_invisible_until_published_and_existing_readers_keep_their_snapshot(
    spark, store
):
    old_release = store.replace({"a": spark.range(1), "b": spark.range(2)})
    draft = store.draft()
    draft.replace("a", spark.range(5))
    assert store.read("a").count() == 1
    draft.publish()
    assert (
        store.read("a").count(),
        store.read("b").count(),
        old_release.read("a").count(),
    ) == (5, 2, 1)


def test_failed_write_publishes_no_tables(spark, store):
    store.replace({"a": spark.range(1)})
    with pytest.raises(Exception, match="on purpose"):
        store.replace(
            {
                "a": spark.range(5),
                "b": spark.range(1).select(raise_error("on purpose").cast("int")),
            }
        )
    assert list(store.current().tables) == ["a"]
    assert store.read("a").count() == 1


def test_publish_fails_on_concurrent_write_conflict(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_append_matches_columns_by_name_and_casts_types(spark, store):
    draft = store.draft()
    draft.replace(
        "t",
        constant_table(spark, [(1, "a", 1.5)], "id bigint, label string, value double"),
    )
    draft.append("t", constant_table(spark, [("2.5", 2)], "value string, id int"))
    assert collect_sorted_rows(draft.publish().read("t")) == [
        (1, "a", 1.5),
        (2, None, 2.5),
    ]


def test_replace_years_drops_partitions_even_without_new_rows(spark, store):
    schema = "year bigint, label string"
    store.replace(
        {"t": constant_table(spark, [(1, "old"), (2, "old"), (3, "old")], schema)},
        "year",
    )
    draft = store.draft()
    draft.replace_years("t", constant_table(spark, [(2, "new")], schema), years=[2, 3])
    assert collect_sorted_rows(draft.publish().read("t")) == [(1, "old"), (2, "new")]


def test_recovering_completed_table_requires_same_draft_id(spark, store):
    df = spark.range(3)
    store.draft("load").replace("t", df)
    assert not store.draft("other").recover("t", df.schema)
    resumed_draft = store.draft("load")
    assert resumed_draft.recover("t", df.schema)
    assert resumed_draft.read("t").count() == 3


def test_unused_folders_are_those_not_referenced_by_latest_release(spark, store):
    old_release = store.replace({"a": spark.range(1), "b": spark.range(1)})
    store.replace({"a": spark.range(2)})
    assert store.unused_folders() == [
        f"{store.root.path}/{folder}" for folder in old_release.tables["a"].folders
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1), "rows").inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_concurrent_jobs_return_in_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "statistics")
    results = run_concurrently(
        spark, spark.range(9).count, lambda: sc.getLocalProperty("team")
    )
    assert results == (9, "statistics")
