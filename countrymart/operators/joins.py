"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

_HOT_KEY_SAMPLE = 0.02

# Keys with fewer occurrences than this in the sample may be sampling noise.
_LEAST_SIGHTINGS = 5

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20

_BYTE_UNITS = "kmgtp"

# Maximum Bloom filter size in 64-bit words; keeps false positives low for about ten million keys.
_FILTER_WORDS = 1 << 20


def input_bytes(df: DataFrame) -> float:
    """Return the total stored size of the inputs of ``df``. Unknown sizes are treated as very large.

    PySpark has no public API for this. Returns infinity if the JVM query plan is not accessible.
    """
    if not hasattr(df, "_jdf"):
        return math.inf
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if the inputs of ``df`` are within the session's broadcast threshold.

    The check is valid for plans that filter, aggregate or join on keys, where the output is no larger
    than the inputs. Spark's own estimate multiplies the sizes of joined inputs, ruling out a broadcast.
    """
    raw_threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = raw_threshold.strip().lower().removesuffix("b")
    return input_bytes(df) <= int(threshold.rstrip(_BYTE_UNITS)) * 1024 ** (
        _BYTE_UNITS.find(threshold[-1]) + 1
    )


def hint_shuffle_if_large(df: DataFrame, method: str = "merge") -> DataFrame:
    """Add a ``merge`` or ``shuffle_hash`` join hint unless ``df`` passes :func:`fits_broadcast`.

    Without the hint, Spark may broadcast a large table based on its estimated size after column pruning.
    """
    return df if fits_broadcast(df) else df.hint(method)


def prefilter_by_keys(
    df: DataFrame, key: Sequence[Column], keys_df: DataFrame
) -> DataFrame:
    """Keep the rows whose ``key`` might be in ``keys_df``, without shuffling ``df``.

    Call this before a highly selective exact join. The columns of ``keys_df`` must match ``key`` in type
    and order. They are broadcast as a Bloom filter of bounded size: false positives increase as it
    fills, but there are no false negatives.
    """
    word_index = col("_hash").bitwiseAND(_FILTER_WORDS - 1)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    hashes_df = keys_df.select(xxhash64(*keys_df.columns).alias("_hash"))
    bloom_filter_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    return (
        df.withColumn("_hash", xxhash64(*key))
        .join(broadcast(bloom_filter_df), might_contain)
        .select(*df.columns)
    )


class HotKeys:
    """Detect skewed keys in ``df``: those that would each fill more than half a shuffle partition.

    Key frequencies are sampled lazily, cached, and reusable for any join of the same source on these
    columns or a superset. They affect only partition balance, never the join result. To use
    precomputed frequencies, pass the stored counts as ``df`` and their column name as ``count``.
    """

    def __init__(
        self, df: DataFrame, join_keys: Sequence[str], count: str | None = None
    ):
        self._rows, self._count = df, count
        self._key_hash = xxhash64(
            *(col(name).cast(df.schema[name].dataType) for name in join_keys)
        )

    @cached_property
    def by_salts(self) -> dict[int, list[int]]:
        """Hot key hashes grouped by the number of salt buckets they need. Empty for streaming input."""
        if self._rows.isStreaming:
            return {}
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_df = (
            self._rows if self._count else self._rows.sample(_HOT_KEY_SAMPLE, seed=0)
        )
        occurrences_df = sample_df.select(self._key_hash, self._count or lit(1)).toDF(
            "key_hash", "count"
        )
        key_counts_df = (
            occurrences_df.rollup("key_hash")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= _LEAST_SIGHTINGS)
        )
        key_counts = dict(
            key_counts_df.orderBy(desc("count")).head(2 * num_partitions + 1)
        )
        total_count = key_counts.pop(None, 0)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in key_counts.items():
            skew_ratio = 2 * num_partitions * count / total_count
            if skew_ratio > 1:
                hashes_by_salt_count[
                    min(2 << math.ceil(math.log2(skew_ratio)), num_partitions)
                ].append(key_hash)
        return dict(hashes_by_salt_count)

    def salts(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        salt_count_exprs = [
            when(self._key_hash.isin(hashes), num_salts)
            for num_salts, hashes in self.by_salts.items()
        ]
        return coalesce(*salt_count_exprs, lit(1))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Broadcasts ``lookup_df`` if it is small enough and uses :func:`salted_join` otherwise. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, hot)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``df`` to distribute them across tasks.

    Only rows with hot keys are replicated in ``lookup_df``. The salt is derived from the input partition
    ID, so it also separates identical rows and, unlike a random salt, is stable across task retries.
    Pass ``hot`` if the hot keys are already known, or if ``df`` is streaming or expensive to sample.
    """
    hot = hot or HotKeys(df, join_keys)
    if not hot.by_salts:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = hot.salts()
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition input that is too small for Spark to split, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if input_bytes(df) < parallelism * _SMALLEST_SPLIT_BYTES
        else df
    )
