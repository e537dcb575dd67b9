"""Tests that queries match their reference SQL, where available, on ordinary, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from countrymart.registry import all_queries
from tests.messy import generate_messy_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    TABLE_SCHEMAS,
    assert_same_rows,
    run_sql,
    settings,
    write_folder,
)


def plain_sql(query):
    module_name = query.__module__.replace(".queries", ".plain_sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES = all_queries()


@pytest.fixture(scope="module", params=["ordinary", "messy", "empty"])
def outcomes(request, spark, small_data, tmp_path_factory):
    """Return the data directory and, for each query, a future holding its columns and rows.

    The messy tables exercise the large-data code paths. Queries run concurrently to save time.
    """
    tables = (
        generate_messy_tables(seed=1)
        if request.param == "messy"
        else dict.fromkeys(TABLE_SCHEMAS, ())
    )
    generated_dir = write_folder(tmp_path_factory.mktemp(request.param), **tables)
    data_dir = small_data if request.param == "ordinary" else generated_dir

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    conf_overrides = LARGE_DATA_SETTINGS if request.param == "messy" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(max_workers=6) as pool:
        return data_dir, {
            name: pool.submit(run_query, query) for name, query in QUERIES.items()
        }


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if plain_sql(query)]
)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(data_dir, plain_sql(QUERIES[name]))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not plain_sql(query)]
)
def test_query_without_reference_sql_runs(outcomes, name):
    _, futures = outcomes
    assert futures[name].exception() is None
