"""Load, update, query and publish a country-indicator warehouse.

A *source* is a data folder, with one ``<table>.parquet`` per input table. A *target* is a table
store, which is created if it does not exist. A *warehouse* is either.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countrymart.operators.countries import spelling_keys
from countrymart.plans import (
    dimension_updates,
    fact_updates,
    incremental,
    load,
    serving,
)
from countrymart.registry import all_queries
from countrymart.reports import adhoc, dashboard, publishing
from countrymart.session import build_session
from countrymart.sources.constants import built_in_aliases
from countrymart.sources.database import Database
from countrymart.sources.folder import DataFolder
from countrymart.sources.store import Release, TableStore
from countrymart.streaming import feeds, jobs
from countrymart.streaming.restarts import run_with_current_lookups

CHARTS = {"cost": dashboard.cost_comparison, "heatmap": dashboard.efficiency_matrix}

# Each takes the target, the source, and the target's key of every spelling.
UPDATES = {
    "all": lambda store, source, keys: _print_counts(
        incremental.update_warehouse(store.spark, source.root, store.root.path)
    ),
    "countries": lambda store, source, keys: dimension_updates.extend_dim_country(
        store, source.read_named("gdp_wide"), source.codes()
    ),
    "survey": lambda store, source, keys: dimension_updates.merge_quality_survey(
        store, source.read("quality_survey"), keys
    ),
    "gdp": lambda store, source, keys: fact_updates.upsert_gdp_revisions(
        store, source.read("gdp_long"), keys, store.read("dim_time")
    ),
    "population": lambda store, source, keys: fact_updates.backfill_population(
        store, source.read("population_records"), keys
    ),
    "sheet": lambda store, source, keys: fact_updates.reload_sheet_years(
        store, source.read("gdp_wide"), source.read("population_records"), keys
    ),
}

# Each takes the source, the target and the trigger interval.
STREAMS = {
    "files": jobs.stage_arriving_delivery,
    "population": lambda source, *sink: jobs.maintain_population(
        feeds.read_table_stream(source, "population_records"),
        source.aliases(),
        *sink,
        source.read("population_records"),
    ),
    "fact": lambda source, *sink: jobs.maintain_fact(
        feeds.read_table_stream(source, "gdp_long"),
        feeds.read_table_stream(source, "population_records"),
        source.keys(),
        *sink,
        (source.read("gdp_long"), source.read("population_records")),
    ),
    "monitor": lambda source, *sink: jobs.monitor_population_feed(
        feeds.read_table_stream(source, "population_records"),
        source.keys(),
        *sink,
        source.read("population_records"),
    ),
    "regional-gdp": lambda source, *sink: jobs.maintain_regional_gdp(
        feeds.read_table_stream(source, "gdp_long"),
        source.aliases(),
        source.regions(),
        *sink,
        source.read("gdp_long"),
    ),
}


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.save(args.output, format=args.format, header=True)
    else:
        rows.show(args.show, truncate=False)


def _print_counts(release: Release) -> None:
    print(json.dumps(release.notes["row_counts"], indent=2))


def _aliases(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.aliases) if args.aliases else built_in_aliases(spark)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed queries on a source or a warehouse."""
    run = all_queries()[args.name]
    if args.target:
        if "target" not in inspect.signature(run).parameters:
            raise SystemExit(f"{args.name} takes no --target")
        run = partial(run, target=args.target)
    _write_or_show(run(spark, args.source), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the four warehouse tables."""
    _write_or_show(
        adhoc.query_warehouse(DataFolder(spark, args.warehouse).warehouse(), args.text),
        args,
    )


def chart(spark: SparkSession, args: Namespace) -> None:
    """Give the data of a dashboard chart for some countries."""
    warehouse = DataFolder(spark, args.warehouse).warehouse()
    rows = CHARTS[args.name](
        warehouse, dashboard.create_selection(spark, args.countries)
    )
    _write_or_show(rows.drop("selection_id"), args)


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a warehouse from a folder of CSV, workbook and XML files, setting bad files aside."""
    _print_counts(
        load.load_files(spark, args.folder, args.target, _aliases(spark, args))
    )


def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a warehouse from one export, of any size, of each of the three sources."""
    paths = (args.survey_csv, args.gdp_workbook, args.population_xml)
    _print_counts(
        load.load_exports(
            spark, *paths, args.target, _aliases(spark, args), not args.single_line
        )
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a warehouse from landed tables. Run it again to resume after a stop."""
    _print_counts(load.refresh_warehouse(spark, args.source, args.target))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy four existing warehouse tables into a target, so that they can be updated."""
    load.copy_tables(
        DataFolder(spark, args.source).warehouse().tables(),
        TableStore(spark, args.target),
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Merge landed changes into a warehouse without a full reload."""
    source = DataFolder(spark, args.source)
    store = TableStore(spark, args.target)
    UPDATES[args.name](
        store, source, spelling_keys(source.aliases(), store.read("dim_country"))
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from the files that land in a source."""
    store = TableStore(spark, args.target)
    run_with_current_lookups(
        spark, args.source, lambda source: STREAMS[args.name](source, store, args.every)
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Store the five reports and the flat country-year table for readers."""
    publishing.publish_reports(spark, args.warehouse, args.target)
    publishing.publish_country_years(spark, args.warehouse, args.target)


def copy_to_catalog(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse into a database of Spark's catalog."""
    serving.copy_to_catalog(
        DataFolder(spark, args.warehouse).warehouse(), args.database, args.location
    )


def copy_to_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse to a JDBC address, as spark.countrymart.jdbc.user with its .password."""
    database = Database.from_settings(spark, args.url)
    serving.copy_to_database(
        DataFolder(spark, args.warehouse).warehouse(), database, args.rejects
    )


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a target that its newest release no longer reads."""
    for folder in TableStore(spark, args.target).unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countrymart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Callable, *arguments: str, names: Sequence[str] = (), options=()):
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        command.set_defaults(run=run)
        if names:
            command.add_argument("name", choices=names)
        for argument in arguments:
            command.add_argument(argument)
        return command

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write all rows to this new folder instead of showing some"
    )
    result.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    result.add_argument("--show", type=int, default=20, help="how many rows to show")
    lookups = argparse.ArgumentParser(add_help=False)
    lookups.add_argument(
        "--aliases", help="a Parquet alias table to use instead of the built-in one"
    )

    commands.add_parser("list", help="List the queries and what each returns.")
    add(query, "source", names=list(all_queries()), options=[result]).add_argument(
        "--target", help="keep the tables that the query writes in this store"
    )
    add(sql, "warehouse", "text", options=[result])
    add(chart, "warehouse", names=list(CHARTS), options=[result]).add_argument(
        "countries", nargs="*"
    )
    add(load_files, "folder", "target", options=[lookups])
    add(
        load_exports,
        "survey_csv",
        "gdp_workbook",
        "population_xml",
        "target",
        options=[lookups],
    ).add_argument(
        "--single-line",
        action="store_true",
        help="no survey cell has a line break, so large files can be split",
    )
    add(refresh, "source", "target")
    add(adopt, "source", "target")
    add(update, "source", "target", names=list(UPDATES))
    add(stream, "source", "target", names=list(STREAMS)).add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "1 minute"',
    )
    add(publish, "warehouse", "target")
    add(copy_to_catalog, "warehouse", "database").add_argument(
        "--location", help="the folder for the tables' files"
    )
    add(copy_to_database, "warehouse", "url").add_argument(
        "--rejects", help="keep the rows that the database would refuse in this store"
    )
    add(unused_folders, "target")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{function.__doc__}"
                for name, function in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("countrymart").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
