"""Test failure recovery, duplicates and late-arriving data in the streaming jobs, using synthetic feeds."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from countrymart.operators.countries import with_canonical_name
from countrymart.plans.staging import summarize_staging
from countrymart.sources.constants import constant_table
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import Draft, TableStore
from countrymart.streaming import feeds, jobs, plain_sql
from countrymart.streaming.restarts import run_with_current_lookups
from countrymart.streaming.sinks import QUARANTINED_RECORDS, KeyedTable
from tests.made_up_files import workbook, build_population_xml
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    append_feed_file,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
    settings,
    write_folder,
)

FEEDS = ("population_records", "gdp_long")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def stream_one_file_per_batch(folder, table):
    return feeds.read_table_stream(folder, table, files_per_batch=1)


def run_population(folder, store):
    jobs.maintain_population(
        stream_one_file_per_batch(folder, "population_records"), folder.aliases(), store
    ).awaitTermination()
    return jobs.CURRENT_POPULATION.read(store.current()).drop("published_at")


def run_fact(folder, store):
    gdp_stream = stream_one_file_per_batch(folder, "gdp_long")
    population_stream = stream_one_file_per_batch(folder, "population_records")
    jobs.maintain_fact(
        gdp_stream, population_stream, folder.keys(), store
    ).awaitTermination()
    return jobs.CURRENT_FACT.read(store.current())


def run_monitor(folder, store):
    jobs.monitor_population_feed(
        stream_one_file_per_batch(folder, "population_records"), folder.keys(), store
    ).awaitTermination()
    return store.read(jobs.DAILY_COUNTS.name)


def run_regional_gdp(folder, store):
    gdp_stream = stream_one_file_per_batch(folder, "gdp_long")
    jobs.maintain_regional_gdp(
        gdp_stream, folder.aliases(), folder.regions(), store
    ).awaitTermination()
    return store.read(jobs.REGIONAL_GDP.name)


def inject_publish_failures(monkeypatch, failure_points):
    """Make successive publish calls fail ``before`` or ``after`` publishing, or succeed (None)."""
    original_publish = Draft.publish

    def publish_or_fail(draft):
        failure_point = failure_points.pop(0) if failure_points else None
        release = None if failure_point == "before" else original_publish(draft)
        if failure_point:
            raise InterruptedError
        return release

    monkeypatch.setattr(Draft, "publish", publish_or_fail)


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        pytest.param(
            run_population, plain_sql.STREAM_LATEST_POPULATION, id="population"
        ),
        pytest.param(run_fact, plain_sql.STREAM_FACT_UPDATES, id="fact"),
        pytest.param(run_monitor, plain_sql.STREAM_FEED_MONITOR, id="monitor"),
        pytest.param(
            run_regional_gdp, plain_sql.STREAM_REGIONAL_GDP, id="regional_gdp"
        ),
    ],
)
def test_job_writes_exactly_once_despite_failures_before_and_after_publish(
    spark, tmp_path, monkeypatch, run, sql
):
    tables = generate_messy_tables(seed=2)
    batch_dir = write_folder(tmp_path / "whole", **tables)
    stream_dir = write_folder(
        tmp_path / "arriving", **{name: tables[name] for name in tables.keys() - FEEDS}
    )
    for feed in FEEDS:
        for part in range(3):
            append_feed_file(stream_dir, feed, tables[feed][part::3])

    folder = DataFolder(spark, stream_dir)
    store = TableStore(spark, tmp_path / "target")
    inject_publish_failures(monkeypatch, [None, "before", "after"])
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run(folder, store)
    assert_same_rows(run(folder, store).collect(), run_sql(batch_dir, sql)[1])
    assert store.current().number == 3


def test_late_stale_records_are_ignored_and_invalid_records_are_quarantined(
    spark, tmp_path
):
    older_ts = datetime(2025, 1, 1)
    newer_ts = datetime(2025, 2, 1)
    folder = DataFolder(spark, tmp_path)
    store = TableStore(spark, tmp_path / "target")
    append_feed_file(
        tmp_path,
        "population_records",
        [
            (1, "Alba", "ALB", "2020", "..", newer_ts),
            (2, " ", None, "2020", "1", newer_ts),
        ],
    )
    run_population(folder, store)
    append_feed_file(
        tmp_path,
        "population_records",
        [
            (3, "Alba", "OLD", "2020", "5", older_ts),
            (4, "Alba", None, "", "1", newer_ts),
        ],
    )
    assert collect_sorted_rows(run_population(folder, store)) == [
        ("alba", 2020, 1, "ALB", 0)
    ]
    assert collect_sorted_rows(
        store.read(QUARANTINED_RECORDS), "record_id", "reason"
    ) == [(2, "no_name"), (4, "no_year")]


def test_staging_deduplicates_files_within_and_across_batches(
    spark, tmp_path, monkeypatch
):
    folder = DataFolder(spark, tmp_path / "inbox")
    store = TableStore(spark, tmp_path / "target")
    population_xml = build_population_xml(
        [("Laos", "LAO", 2020, 1), ("Laos", "LAO", 2020, 1)]
    )

    def write_and_stage(files):
        Path(folder.root).mkdir(exist_ok=True)
        for name, content in files.items():
            Path(folder.root, name).write_bytes(content)
        jobs.stage_arriving_delivery(folder, store).awaitTermination()

    # The first publish records the skipped files; the job then fails after publishing its first batch.
    inject_publish_failures(monkeypatch, [None, "after"])
    with pytest.raises(StreamingQueryException):
        write_and_stage(
            {
                "a.xml": population_xml,
                "b.xml": population_xml,
                "cut.xml": population_xml[:-5],
                "_new.xml": b"<",
                "e.csv": b"",
            }
        )
    write_and_stage(
        {"c.xml": population_xml, "d.xlsx": workbook([["Country", 2020], ["Laos", 1]])}
    )
    assert collect_sorted_rows(
        summarize_staging(store.current()).drop("spelling_count")
    ) == [
        ("gdp", "lao pdr", 1, 1),
        ("population", "lao pdr", 2, 1),
    ]
    assert collect_sorted_rows(store.read("unreadable_files"), "file_name") == [
        ("cut.xml",)
    ]
    assert [
        Path(path).name
        for path, _ in collect_sorted_rows(store.read(jobs.SKIPPED_FILES))
    ] == ["_new.xml", "e.csv"]


def test_compaction_keeps_latest_rows_and_skips_compacted_folders(spark, tmp_path):
    table = KeyedTable("current", ("key",))
    store = TableStore(spark, tmp_path)
    folders = []
    for version in range(17):
        draft = store.draft()
        table.upsert(
            draft,
            constant_table(
                spark, [(99, version), (version, version)], "key int, version int"
            ),
        )
        folders.append(list(draft.publish().tables["current"].folders))
    assert list(map(len, folders)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        2,
        3,
    ]
    assert folders[-1][0] == folders[7][0]
    assert collect_sorted_rows(table.read(store.current())) == [
        *((version, version) for version in range(17)),
        (99, 16),
    ]


def test_rows_scanned_by_small_batch_stay_bounded_as_table_grows(spark, tmp_path):
    table = KeyedTable("current", ("id", "year"), "year")
    scanned_row_counts = []
    for num_rows in (20_000, 400_000):
        draft = TableStore(spark, tmp_path / str(num_rows)).draft()
        table.upsert(
            draft,
            spark.range(num_rows, numPartitions=1).withColumn("year", col("id") % 4),
        )
        matched_df = table.read(
            draft,
            constant_table(
                spark, [(5, 1), (77, 1), (1001, 1)], "id bigint, year bigint"
            ),
        )
        assert len(matched_df.collect()) == 3
        scanned_row_counts.append(count_scanned_rows(matched_df))
    assert max(scanned_row_counts) <= 3000


def test_stream_join_is_salted_only_when_landed_records_are_skewed(
    spark, small_data, as_if_large
):
    folder = DataFolder(spark, small_data)
    population_stream = feeds.replay(folder, "population_records")
    for name_col, is_salted in (
        (lit("Hotland"), True),
        (col("id").cast("string"), False),
    ):
        landed_df = spark.range(5000).select(name_col.alias("country_or_area"))
        normalized_stream = with_canonical_name(
            population_stream, "country_or_area", folder.aliases(), landed_df
        )
        assert ("_salt" in get_physical_plan(normalized_stream)) == is_salted


def test_running_job_picks_up_new_files(spark, tmp_path):
    folder = DataFolder(spark, tmp_path)
    store = TableStore(spark, tmp_path / "target")
    append_feed_file(
        tmp_path, "gdp_long", [(1, "Kenya", "2020", "5", datetime(2025, 1, 1))]
    )
    gdp_stream = feeds.read_table_stream(folder, "gdp_long")
    query = jobs.maintain_regional_gdp(
        gdp_stream, folder.aliases(), folder.regions(), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        append_feed_file(
            tmp_path, "gdp_long", [(2, "Kenya", "2020", "7", datetime(2025, 2, 1))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(jobs.REGIONAL_GDP.name)) == [
        ("Africa", 2020, 1, 7)
    ]


def test_stream_restarts_with_refreshed_lookups_when_country_is_added(spark, tmp_path):
    def make_gdp_rows(record_id, name):
        return [(record_id, name, "2020", str(record_id), datetime(2025, 1, 1))]

    source_dir = str(tmp_path / "in")
    append_feed_file(source_dir, "dim_country", [(1, "Alba", "ALB")])
    append_feed_file(source_dir, "gdp_long", make_gdp_rows(1, "Alba"))
    append_feed_file(source_dir, "population_records", [])
    store = TableStore(spark, str(tmp_path / "out"))
    started_queries = []

    def start_query(folder):
        if started_queries:
            append_feed_file(source_dir, "gdp_long", make_gdp_rows(2, "Brin"))
        input_streams = feeds.read_table_stream(
            folder, "gdp_long"
        ), feeds.read_table_stream(folder, "population_records")
        query = jobs.maintain_fact(
            *input_streams,
            folder.keys(),
            store,
            every=None if started_queries else "1 second",
        )
        if not started_queries:
            query.processAllAvailable()
            append_feed_file(source_dir, "dim_country", [(2, "Brin", "BRI")])
        started_queries.append(query)
        return query

    run_with_current_lookups(spark, source_dir, start_query, poll_seconds=1)
    assert [query.isActive for query in started_queries] == [False, False]
    assert collect_sorted_rows(
        jobs.CURRENT_FACT.read(store.current()), "country_key", "gdp_usd"
    ) == [(1, 1), (2, 2)]
    assert store.read(QUARANTINED_RECORDS).isEmpty()
