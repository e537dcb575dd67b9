"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from countrymart.cli import STREAMS, UPDATES, main
from countrymart.registry import all_queries
from countrymart.sources.store import TableStore
from tests.made_up_files import build_population_xml
from tests.support import append_feed_file, read_rows, write_folder


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "folder"])


def test_loads_updates_publishes_and_queries_warehouse(
    spark, small_data, tmp_path, capsys
):
    warehouse_dir, reports_dir, export_dir = (
        str(tmp_path / name) for name in ("warehouse", "reports", "export")
    )
    main(["refresh", small_data, warehouse_dir])
    country_count = json.loads(capsys.readouterr().out)["dim_country"]["loaded"]
    for name in UPDATES:
        main(["update", name, small_data, warehouse_dir])
    assert json.loads(capsys.readouterr().out)["dim_country"] == {
        "added": 0,
        "changed": 0,
    }
    main(["publish", warehouse_dir, reports_dir])
    assert len(TableStore(spark, reports_dir).current().tables) == 6

    main(
        [
            "sql",
            warehouse_dir,
            "SELECT * FROM dim_country",
            "--output",
            export_dir,
            "--format",
            "csv",
        ]
    )
    exported_rows = spark.read.csv(export_dir, header=True).collect()
    assert len(exported_rows) == country_count
    main(["query", "check_foreign_keys", warehouse_dir])
    assert "dim_country" not in capsys.readouterr().out
    main(["chart", "cost", warehouse_dir, *(row.country_name for row in exported_rows)])
    assert "only showing top 20 rows" in capsys.readouterr().out


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_data_and_terminates(
    spark, small_data, tmp_path, name
):
    source_dir = write_folder(
        tmp_path / "source", dim_country=read_rows(small_data, "dim_country")
    )
    for feed in ("gdp_long", "population_records"):
        append_feed_file(source_dir, feed, read_rows(small_data, feed))
    append_feed_file(
        source_dir,
        "source_files",
        [(1, "xml", "made-up.xml", build_population_xml([("A", "AAA", 2020, 1)]))],
    )
    main(["stream", name, source_dir, str(tmp_path / "target")])
    assert TableStore(spark, tmp_path / "target").current().number == 1


def test_query_persists_tables_to_target_and_resumes_from_them(
    spark, small_data, tmp_path
):
    backfill_counts = []
    for _ in range(2):
        main(["query", "backfill_population", small_data, "--target", str(tmp_path)])
        backfill_counts.append(
            TableStore(spark, tmp_path).read("population_backfill").count()
        )
    assert backfill_counts[0] > 0 and backfill_counts[1] == 0
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["query", "commute_categories", small_data, "--target", str(tmp_path)])
