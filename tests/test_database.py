"""Tests for JDBC staging, using an embedded database so no server is required."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from countrymart.sources.database import Database
from tests.support import collect_sorted_rows, create_table_df

# Synthetic records with strings that databases tend to alter.
RECORDS = [
    (1, "", None, " padded ", "🌟" * 40_000, datetime(2025, 1, 1, 0, 0, 0, 123456)),
    (2, "O'Quote\n\x00", "", None, "NULL", datetime(2025, 1, 1)),
    (2, "O'Quote\n\x00", "", None, "NULL", datetime(2025, 1, 1)),
    (900, None, None, None, None, datetime(2025, 12, 31)),
]


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_partitioned_read_round_trips_strings_nulls_and_duplicates(spark, database):
    for rows in (RECORDS[:1], RECORDS):
        database.replace(
            "population", create_table_df(spark, "population_records", rows)
        )
    result_df = database.read("population", split_on="record_id")
    assert collect_sorted_rows(result_df) == RECORDS
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_retries_write_that_duplicated_rows(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def duplicate_first_save(writer, **options):
        monkeypatch.undo()
        original_save(writer, **options)
        original_save(writer, **options | {"mode": "append"})

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database.replace("numbers", spark.range(3))
    assert collect_sorted_rows(database.read("numbers")) == [(0,), (1,), (2,)]


def test_repr_omits_credentials(spark):
    # The JDBC URL and password are dummy values.
    assert "secret" not in repr(Database(spark, "jdbc:none:secret", "loader", "secret"))
