"""Bounded, deterministic sampling of labelled documents for training small models."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from countrymart.operators.joins import lookup
from countrymart.sources.scratch import materialize, materialize_with_metrics

# A fixed partition count keeps sums over a sample reproducible on any cluster.
_SAMPLE_TASKS = 8


def held_out() -> Column:
    """Return a predicate for the holdout set: a third of documents, chosen by ``doc_id``, never used for training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def draw(df: DataFrame, count: int, stratum: Column | None = None) -> DataFrame:
    """Sample about ``count`` rows, or all rows if there are fewer, allocated equally across each ``stratum``.

    Rows are sampled by a hash of ``doc_id``, so the result is independent of partitioning. When sorted by
    the added ``draw`` column, any prefix of the result is also a valid sample.
    """
    uniform = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    if stratum is None:
        return df.withColumn("draw", uniform * df.count()).filter(col("draw") < count)
    df = df.withColumn("stratum", stratum)
    stratum_sizes, (num_strata,) = materialize_with_metrics(
        df.groupBy("stratum").count(), "strata", F.count("*")
    )
    ranked = lookup(df, stratum_sizes, ["stratum"], "inner").withColumn(
        "draw", uniform * col("count")
    )
    return ranked.filter(col("draw") < count / max(num_strata, 1)).drop(
        "stratum", "count"
    )


def limit_sample(sample: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Deduplicate a sample and return its first rows in ``draw`` order, up to ``max_rows`` and ``max_bytes`` of text.

    Texts are never truncated; any text larger than 1% of ``max_bytes`` is excluded.
    """
    text_bytes = zeroifnull(octet_length("text"))
    deduped = materialize(
        sample.filter(text_bytes <= max_bytes // 100).dropDuplicates(["draw"]), "sample"
    )
    first_rows = deduped.select("draw", text_bytes).orderBy("draw").head(max_rows)
    cumulative_bytes = accumulate(length for _, length in first_rows)
    cutoff = max(
        (
            row.draw
            for row, total in zip(first_rows, cumulative_bytes)
            if total <= max_bytes
        ),
        default=-1.0,
    )
    return (
        deduped.filter(col("draw") <= cutoff)
        .repartition(_SAMPLE_TASKS, "draw")
        .sortWithinPartitions("draw")
    )
