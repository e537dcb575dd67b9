"""Helpers to build small tables and to compare results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countrymart.schemas import INPUT_SCHEMAS, WAREHOUSE_TABLES

SHEET_YEARS = range(2020, 2026)
TABLE_SCHEMAS = {
    **INPUT_SCHEMAS,
    **{spec.name: spec.schema for spec in WAREHOUSE_TABLES},
    "gdp_wide": "row_id bigint, country string, "
    + ", ".join(f"y{year} string" for year in SHEET_YEARS),
}

# Disable auto-broadcast and partition coalescing so small tables use the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _build_arrow_table(table_name, rows):
    schema = TABLE_SCHEMAS[table_name]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema)), schema


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from dicts or tuples using the table's schema. Omitted columns are null."""
    return spark.createDataFrame(*_build_arrow_table(table_name, rows))


def write_folder(path, **tables) -> str:
    """Write each table's rows to a Parquet file in a data directory and return the directory path."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_build_arrow_table(name, rows)[0], f"{path}/{name}.parquet")
    return str(path)


def append_feed_file(data_dir, table_name, rows) -> None:
    """Atomically add a Parquet file to a feed directory by writing a hidden file and renaming it."""
    feed_dir = Path(data_dir, f"{table_name}.parquet")
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(table_name, rows)[0], feed_dir / "_landing")
    (feed_dir / "_landing").rename(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    )


def read_rows(data_dir, table_name) -> list[dict]:
    """Read a table's rows from a data directory without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_warehouse_rows(warehouse) -> dict[str, list[tuple]]:
    """Collect the sorted rows of each warehouse table, in its declared column order."""
    return {
        spec.name: collect_sorted_rows(warehouse.tables()[spec.name], *spec.columns)
        for spec in WAREHOUSE_TABLES
    }


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual, expected = list(map(tuple, actual)), list(map(tuple, expected))
    assert len(actual) == len(expected)
    float_indices = {
        i for row in expected for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        column_indices = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is not None, row[i]) for i in column_indices]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df) -> str:
    """Return the formatted physical plan, including the filters pushed down to each scan."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df) -> int:
    """Count the rows output by a DataFrame's Parquet scans. The DataFrame must be collected first."""

    def sum_scan_rows(node):
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_scan_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def track_rows_read(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read across all passes."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
