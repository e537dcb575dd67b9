"""Helpers for filtering and joining tables of long texts, which are expensive to shuffle or recompute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    isnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from countrymart.operators.joins import input_bytes, salted_join

BROADCAST_SETTING = "spark.countrymart.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20


def should_broadcast(df: DataFrame) -> bool:
    """Return whether the stored size of ``df`` is within the session's ``BROADCAST_SETTING`` limit.

    This limit is separate from Spark's own threshold because broadcasting here avoids shuffling all texts.
    """
    return input_bytes(df) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def broadcast_or_salted_join(
    large_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join to a narrow, materialized lookup table, using a broadcast if it is small and a salted join otherwise."""
    if should_broadcast(lookup_df):
        return large_df.join(broadcast(lookup_df), list(on), how)
    return salted_join(large_df, lookup_df, on, how)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even when their ids are null or duplicated.

    Only duplicate rows share a key. Keys sort by ``doc_id``, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``row`` struct, avoiding collisions with added columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def shingle_hash(words_col: str, start: Column, width: int) -> Column:
    """Return a 64-bit hash of ``width`` consecutive elements of ``words_col``, beginning at index ``start``."""
    return xxhash64(
        *(
            get(words_col, start + offset if offset else start)
            for offset in range(width)
        )
    )
