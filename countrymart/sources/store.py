"""Publish multiple Parquet tables atomically, so that readers never see a partial load.

Overwriting a Parquet directory is not atomic, and a job cannot overwrite its own input. Jobs
therefore write to new directories and then publish a small JSON manifest that lists the directories
of every table::

    <root>/<table>/<write id>/[for_table=<table>/]part-*.parquet
    <root>/_releases/<number>.json

Files are never modified or deleted in place, which gives readers snapshot isolation.
A store supports one writer at a time; publishing fails if another writer has published first.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from countrymart.operators.reshape import conform_to_schema
from countrymart.session import run_concurrently
from countrymart.sources.constants import constant_table
from countrymart.sources.locations import Location
from countrymart.sources.scratch import scratch_path

# <table>/<release number>-<draft id>-<random suffix>
_WRITTEN_FOLDER = re.compile(r"[^/]+/[0-9]+-.+-[0-9a-f]{12}")

# Identifies each row's target table in a multi-table write.
DESTINATION_COLUMN = "for_table"

# Number of directories at one compaction level to merge at once. Keeps write amplification logarithmic.
_FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class TableFiles:
    """Manifest entry with a table's schema, partition column and data directories.

    ``folders`` maps each directory to its active year partitions, or to an empty list if the
    table is not partitioned by year.
    """

    schema: dict[str, Any]
    partition_by: str | None
    folders: dict[str, list[int]]


class Release:
    """A published snapshot of all tables in a store, with writer-supplied metadata in ``notes``."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        tables: Mapping[str, TableFiles],
        notes: Mapping,
    ):
        self.store = store
        self.root = store.root
        self.spark = store.spark
        self.number = number
        self.tables = dict(tables)
        self.notes = dict(notes)

    def read(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise LookupError(f"{self.root.path} has no table {table!r}")
        return self._read(self.tables[table])

    def _read(self, files: TableFiles) -> DataFrame:
        schema = StructType.fromJson(files.schema)
        paths = {
            f"{self.root.path}/{folder}": years
            for folder, years in files.folders.items()
        }
        if not paths:
            return constant_table(self.spark, [], schema)
        if files.partition_by is None:
            # Partition discovery is only supported for tables stored in a single directory.
            reader = self.spark.read.schema(schema).option(
                "recursiveFileLookup", len(paths) > 1
            )
            return reader.parquet(*paths).select(*schema.names)
        folder_dfs = [
            self.store.open_partitioned(path, schema).filter(
                col(files.partition_by).isin(years)
            )
            for path, years in paths.items()
        ]
        return reduce(DataFrame.unionByName, folder_dfs).select(*schema.names)


class Draft(Release):
    """A staged release whose changes are visible only through its own ``read`` until published.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Release, draft_id: str):
        super().__init__(base.store, base.number + 1, base.tables, base.notes)
        self._prefix = f"{self.number}-{draft_id}-"

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table, TableFiles(schema.jsonValue(), partition_by, {}))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None, **options: str
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. ``options`` are Parquet writer options."""
        self.tables[table] = self._write(table, df, partition_by, options)
        return self.read(table)

    def append(self, table: str, df: DataFrame, **options: str) -> DataFrame:
        """Append ``df``, cast to the table schema by column name, and return the written rows.

        Columns missing from ``df`` are filled with nulls. The table is created if it does not exist.
        """
        return self.replace_years(table, df, years=(), **options)

    def replace_years(
        self,
        table: str,
        df: DataFrame,
        years: Collection[int],
        ordered: bool = False,
        **options: str,
    ) -> DataFrame:
        """Overwrite the ``years`` partitions with ``df`` and return the written rows.

        Files for other years are unchanged. Set ``ordered`` to skip the shuffle if ``df`` is already sorted by year.
        """
        if table not in self.tables:
            return self.replace(table, df, **options)
        existing = self.tables[table]
        if years and existing.partition_by is None:
            raise ValueError(f"{table} is not partitioned by year")
        written = self._write(
            table,
            conform_to_schema(df, StructType.fromJson(existing.schema)),
            existing.partition_by,
            options,
            ordered,
        )
        retained_folders = {
            folder: remaining_years
            for folder, folder_years in existing.folders.items()
            if (remaining_years := [year for year in folder_years if year not in years])
            or not folder_years
        }
        self.tables[table] = TableFiles(
            existing.schema, existing.partition_by, retained_folders | written.folders
        )
        return self._read(written)

    def write_split(
        self,
        df: DataFrame,
        tables: Mapping[str, StructType],
        partition_by: str | None = None,
        append: bool = False,
    ) -> None:
        """Overwrite or append to multiple ``tables`` in one pass, routing rows by ``DESTINATION_COLUMN``.

        Each table exposes only the columns in its schema. ``partition_by`` is the first table's year column.
        """
        self._adopt_split(
            self._write_folder(next(iter(tables)), df, partition_by),
            tables,
            partition_by,
            append,
        )

    def recover(self, table: str, schema: StructType) -> bool:
        """Recover ``table`` from an interrupted draft with the same ID, if its write completed."""
        if folder := self._finished_folder(table):
            self.tables[table] = self._describe(folder, schema, None)
        return bool(folder)

    def recover_split(
        self, tables: Mapping[str, StructType], partition_by: str | None = None
    ) -> bool:
        """Recover the tables written by a single :meth:`write_split` call. See :meth:`recover`."""
        if folder := self._finished_folder(next(iter(tables))):
            self._adopt_split(folder, tables, partition_by, append=False)
        return bool(folder)

    def compact(
        self,
        table: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        **options: str,
    ) -> None:
        """Compact a table's newest directories, applying ``merge``, once enough share a compaction level.

        Call this after each append to a table that is not partitioned by year.
        """
        files = self.tables[table]
        levels_key = f"merge_levels_of_{table}"
        folders = list(files.folders)
        levels = self.notes.get(levels_key, [])
        levels = [*levels, *[0] * len(folders)][: len(folders)]
        while (
            len(levels) >= _FOLDERS_PER_MERGE
            and levels[-_FOLDERS_PER_MERGE] == levels[-1]
        ):
            levels[-_FOLDERS_PER_MERGE:] = [levels[-1] + 1]
        self.notes[levels_key] = levels
        if len(levels) < len(folders):
            retained_folders = folders[: len(levels) - 1]
            folders_to_merge = folders[len(levels) - 1 :]
            merged_df = merge(
                self._read(
                    TableFiles(files.schema, None, dict.fromkeys(folders_to_merge, []))
                )
            )
            merged_folder = self._write_folder(table, merged_df, None, options)
            self.tables[table] = TableFiles(
                files.schema,
                None,
                dict.fromkeys([*retained_folders, merged_folder], []),
            )

    def publish(self) -> Release:
        """Commit all changes atomically, making them visible to readers."""
        return self.store.accept(self)

    def _finished_folder(self, table: str) -> str | None:
        draft_folders = (
            f"{table}/{name}"
            for name in (self.root / table).names()
            if name.startswith(self._prefix)
        )
        return next(
            (
                folder
                for folder in draft_folders
                if (self.root / f"{folder}/_SUCCESS").exists()
            ),
            None,
        )

    def _adopt_split(
        self,
        folder: str,
        tables: Mapping[str, StructType],
        partition_by: str | None,
        append: bool,
    ) -> None:
        entry_names = (self.root / folder).names()
        for table, schema in tables.items():
            partition = f"{DESTINATION_COLUMN}={table}"
            existing_folders = (
                self.tables[table].folders if append and table in self.tables else {}
            )
            new_folders = (
                self._describe(f"{folder}/{partition}", schema, partition_by).folders
                if partition in entry_names
                else {}
            )
            self.tables[table] = TableFiles(
                schema.jsonValue(), partition_by, existing_folders | new_folders
            )
            partition_by = None

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        options: Mapping[str, str],
        ordered: bool = False,
    ) -> TableFiles:
        folder = self._write_folder(table, df, partition_by, options, ordered)
        return self._describe(folder, df.schema, partition_by)

    def _write_folder(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        options: Mapping[str, str] | None = None,
        ordered: bool = False,
    ) -> str:
        folder = f"{table}/{self._prefix}{uuid.uuid4().hex[:12]}"
        partition_cols = [
            name for name in (DESTINATION_COLUMN, partition_by) if name in df.columns
        ]
        if partition_by and not ordered:
            # Rebalance so that a small year partition produces one file and a large one is split across tasks.
            df = df.hint("rebalance", *partition_cols)
        df.write.options(**options or {}).parquet(
            f"{self.root.path}/{folder}", partitionBy=partition_cols or None
        )
        return folder

    def _describe(
        self, folder: str, schema: StructType, partition_by: str | None
    ) -> TableFiles:
        if partition_by is None:
            return TableFiles(schema.jsonValue(), None, {folder: []})
        prefix = f"{partition_by}="
        entry_names = (self.root / folder).names()
        years = [
            int(name.removeprefix(prefix))
            for name in entry_names
            if name.startswith(prefix)
        ]
        return TableFiles(
            schema.jsonValue(), partition_by, {folder: years} if years else {}
        )


class TableStore:
    """A directory of versioned tables that are updated together atomically.

    If ``root`` is None, a temporary store is created in shared scratch space for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = Location(
            spark, scratch_path(spark, "store") if root is None else str(root)
        )
        self._opened: dict[str, DataFrame] = {}
        self._newest_seen: int | None = None

    def current(self) -> Release:
        """Return the latest release, or an empty one if none exists. The manifest directory is listed only once."""
        if (number := self._newest_seen) is None:
            names = (self.root / "_releases").names()
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while _release_file(self.root, number + 1).exists():
            number += 1
        self._newest_seen = number
        return self.release(number) if number else Release(self, 0, {}, {})

    def accept(self, draft: Draft) -> Release:
        """Publish a draft, failing if another writer has published since the draft was created."""
        tables = {name: asdict(files) for name, files in draft.tables.items()}
        _release_file(self.root, draft.number).create_text(
            json.dumps({"tables": tables, "notes": draft.notes})
        )
        return Release(self, draft.number, draft.tables, draft.notes)

    @contextmanager
    def all_at_once(self) -> Iterator[TableStore]:
        """Yield a store that groups sequential jobs into one transaction, committed only if all succeed."""
        combined_draft = self.draft()
        yield _PendingStore(combined_draft)
        combined_draft.publish()

    def release(self, number: int) -> Release:
        """Load a release by its 1-based number."""
        manifest = json.loads(_release_file(self.root, number).read_text())
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["notes"])

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release. Use :meth:`current` for consistent reads across tables."""
        return self.current().read(table)

    def draft(self, draft_id: str | None = None) -> Draft:
        """Create a draft of the next release. Reuse an ID to recover tables from an interrupted draft."""
        return Draft(self.current(), draft_id or uuid.uuid4().hex[:12])

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> Release:
        """Overwrite the given tables and publish them in a single release."""
        draft = self.draft()
        writes = [
            partial(draft.replace, name, df, partition_by)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        return draft.publish()

    def open_partitioned(self, path: str, schema: StructType) -> DataFrame:
        """Read a year-partitioned directory. It is immutable, so its files are listed only once."""
        if path not in self._opened:
            self._opened[path] = self.spark.read.schema(schema).parquet(path)
        return self._opened[path]

    def unused_folders(self) -> list[str]:
        """List directories from older releases and interrupted jobs that the latest release does not reference.

        They are safe to delete once no reader is using an older release and no job is writing.
        """
        manifest_folders = (
            folder
            for files in self.current().tables.values()
            for folder in files.folders
        )
        referenced_folders = {
            folder.partition(f"/{DESTINATION_COLUMN}=")[0]
            for folder in manifest_folders
        }
        tables = [name for name in self.root.names() if not name.startswith("_")]
        all_folders = (
            f"{table}/{name}"
            for table in tables
            for name in (self.root / table).names()
        )
        return [
            f"{self.root.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders and _WRITTEN_FOLDER.fullmatch(folder)
        ]


class _PendingStore(TableStore):
    """A store that stages the changes published by multiple jobs in a single draft."""

    def __init__(self, combined_draft: Draft):
        super().__init__(combined_draft.spark, combined_draft.root.path)
        self._combined = combined_draft

    def current(self) -> Release:
        return Release(
            self, self._combined.number - 1, self._combined.tables, self._combined.notes
        )

    def accept(self, draft: Draft) -> Release:
        self._combined.tables, self._combined.notes = dict(draft.tables), dict(
            draft.notes
        )
        return self.current()


def _release_file(root: Location, number: int) -> Location:
    return root / f"_releases/{number:010d}.json"
