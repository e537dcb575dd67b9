"""Exactly-once sinks that write micro-batches to a table store.

All table changes in a batch are committed atomically with its batch ID, so a batch that Spark
replays after a restart is detected and not applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from countrymart.operators.ordering import latest
from countrymart.operators.reshape import conform_to_schema, union_all
from countrymart.sources.store import Draft, Release, TableStore

QUARANTINED_RECORDS = "quarantined_records"

# Parquet skips data at page granularity, so small pages make key lookups in large sorted files cheap.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Maximum number of values in an IN filter pushed down to a scan.
_MAX_PUSHDOWN_VALUES = 5000


def publish_batches(
    updates_df: DataFrame,
    store: TableStore,
    stream_name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a draft and publish it, resuming from the checkpoint for ``stream_name``.

    ``every`` is the trigger interval, such as "1 minute". If it is omitted, the query processes
    all available data and stops.
    """
    last_batch_key = f"last_batch_of_{stream_name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id > draft.notes.get(last_batch_key, -1):
            apply_batch(draft, batch_df)
            draft.notes[last_batch_key] = batch_id
            draft.publish()
        else:
            # This batch is already committed, but it must still be consumed to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{store.root.path}/_streams/{stream_name}")
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, designed for frequent small upserts.

    Upserts append only the changed rows, tagged with a release number, and :meth:`read` returns the latest row
    per key. Files are sorted by ``period`` (a key column such as the year) and by a hash of the key. Looking up
    a batch's keys therefore skips other periods and, for a small batch, all but a few Parquet pages.
    """

    name: str
    key: tuple[str, ...]
    period: str | None = None

    @property
    def _layout(self) -> list[str]:
        return [self.period, "key_hash"] if self.period else ["key_hash"]

    def read(self, release: Release, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in the materialized table ``keys_df``."""
        df = release.read(self.name)
        if keys_df is not None:
            for column in self._layout:
                filter_values = (
                    self._hashed(keys_df)
                    .select(column)
                    .distinct()
                    .head(_MAX_PUSHDOWN_VALUES + 1)
                )
                if len(filter_values) <= _MAX_PUSHDOWN_VALUES:
                    df = df.filter(
                        col(column).isin([value for (value,) in filter_values])
                    )
            df = df.join(keys_df, list(self.key), "left_semi")
        return self._current(df).drop("release_no", "key_hash")

    def upsert(self, draft: Draft, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, which must have one row per key, and return the written rows."""

        def merge_versions(versions_df: DataFrame) -> DataFrame:
            return (
                self._current(versions_df)
                .repartitionByRange(*self._layout)
                .sortWithinPartitions(*self._layout)
            )

        versioned_df = self._hashed(updates_df).withColumn(
            "release_no", lit(draft.number)
        )
        written_df = draft.append(
            self.name,
            versioned_df.sortWithinPartitions(*self._layout),
            **_SMALL_PAGE_OPTIONS,
        )
        draft.compact(self.name, merge_versions, **_SMALL_PAGE_OPTIONS)
        return written_df.drop("release_no", "key_hash")

    def upsert_or_quarantine(self, draft: Draft, updates_df: DataFrame) -> None:
        """Upsert rows where ``unusable`` is null, and append the non-null structs to the quarantine table."""
        updates_df.persist()
        try:
            self.upsert(draft, updates_df.filter(isnull("unusable")).drop("unusable"))
            draft.append(
                QUARANTINED_RECORDS,
                updates_df.filter(isnotnull("unusable")).select("unusable.*"),
            )
            draft.compact(QUARANTINED_RECORDS)
        finally:
            updates_df.unpersist()

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("key_hash", F.hash(*self.key))

    def _current(self, df: DataFrame) -> DataFrame:
        return latest(df, self.key, ["release_no"])


@dataclass(frozen=True)
class RunningTotals:
    """A small aggregate table of sums by ``key`` over the current rows of a large ``detail`` table.

    Sums are updated incrementally: an upsert subtracts the rows it replaces, avoiding a full recompute.
    """

    name: str
    key: tuple[str, ...]
    detail: KeyedTable

    def upsert(
        self, draft: Draft, updates_df: DataFrame, terms: Mapping[str, Column]
    ) -> None:
        """Upsert detail rows and update the totals. ``terms`` maps output columns to the expressions to sum.

        The first term must be a count. A group is deleted when its count drops to 0.
        """
        previous_release = draft.store.current()
        written_df = self.detail.upsert(draft, updates_df)
        additions_df = written_df.select(
            *self.key, *(expr.alias(name) for name, expr in terms.items())
        )
        dfs_to_union = [additions_df]
        if self.name in previous_release.tables:
            replaced_df = self.detail.read(previous_release, written_df)
            retractions_df = replaced_df.select(
                *self.key, *((-expr).alias(name) for name, expr in terms.items())
            )
            dfs_to_union += [retractions_df, previous_release.read(self.name)]
        totals_df = (
            union_all(dfs_to_union)
            .groupBy(*self.key)
            .agg(*(F.sum(name).alias(name) for name in terms))
        )
        draft.replace(
            self.name,
            conform_to_schema(totals_df, additions_df.schema).filter(
                col(next(iter(terms))) > 0
            ),
        )
