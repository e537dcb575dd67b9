"""Order-dependent operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    floor,
    get,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from countrymart.functions.arrays import array_literal
from countrymart.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1

# Each band has a relative width of 0.8%, so fewer than 7,000 bands cover 0.01 to 10^19.
_BANDS_PER_LOG_UNIT = 128


def latest(df: DataFrame, key_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, ranked by the ``order`` columns descending.

    Spark keeps only the top row per key in each task before the shuffle, so a hot key shuffles one row
    per task. Streaming does not support ranking windows, so it uses ``max``, whose partial
    aggregation has the same effect.
    """
    if df.isStreaming:
        other_cols = [name for name in df.columns if name not in (*key_cols, *order)]
        latest_df = df.groupBy(*key_cols).agg(
            F.max(struct(*order, *other_cols)).alias("_newest")
        )
        return latest_df.select(*key_cols, "_newest.*").select(*df.columns)
    latest_window = Window.partitionBy(*key_cols).orderBy(*map(desc, order))
    return (
        df.withColumn("_place", row_number().over(latest_window))
        .filter("_place = 1")
        .drop("_place")
    )


def with_segment(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows by ``order``, adding the partition ID as ``segment``.

    Segments are roughly equal in size regardless of the value distribution, so a hot key spans several.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn("segment", spark_partition_id())


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global, 1-based bigint row number sorted by ``order``, which must have no ties.

    Rows are range-partitioned into segments and materialized to fix the boundaries. Each segment is
    then offset by the total size of the preceding ones; only segment sizes are collected to the driver.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    segmented_df = materialize(
        with_segment(rows, order).withColumn("_place", row_offset), "segments"
    )
    segment_sizes = dict(segmented_df.groupBy("segment").count().collect())
    segment_starts = accumulate(
        (segment_sizes.get(i, 0) for i in range(max(segment_sizes, default=0))),
        initial=1,
    )
    segment_start = get(array_literal(list(segment_starts), "array<bigint>"), "segment")
    return segmented_df.withColumn(name, segment_start + col("_place")).drop(
        "segment", "_place"
    )


def with_cumulative_weight(
    df: DataFrame, group_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's ``weight_total`` and ``weight_below``, the cumulative weight of its smaller values.

    Expects one row per group and distinct positive value, and a low-cardinality ``group_col`` such as
    year. Running sums are computed in parallel within narrow logarithmic bands. Only the band
    totals, whose number does not grow with the data, are summed per group.
    """
    # A non-nullable band avoids an inferred null filter, so both join sides can reuse one shuffle.
    banded_df = df.withColumn(
        "_band", zeroifnull(floor(log(value_col) * _BANDS_PER_LOG_UNIT))
    )
    group_window = Window.partitionBy(group_col)
    band_totals_df = (
        banded_df.groupBy(group_col, "_band")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            group_col,
            "_band",
            (
                F.sum("_weight").over(group_window.orderBy("_band")) - col("_weight")
            ).alias("_base"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    band_running_sum = F.sum(weight_col).over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    )
    return (
        banded_df.join(band_totals_df, [group_col, "_band"])
        .withColumn("weight_below", col("_base") + band_running_sum - col(weight_col))
        .drop("_band", "_base")
    )


def first_distinct_values(rows: DataFrame, col_name: str, count: int) -> DataFrame:
    """Return the first ``count`` distinct non-null values of a column, in code-point order."""
    return members(rows, col_name).orderBy(col_name).limit(count)


def sample_distinct_values(
    rows: DataFrame, col_name: str, count: int, seed: int
) -> DataFrame:
    """Sample up to ``count`` distinct non-null values and add their ``sample_position``.

    Values are ordered by a seeded hash, so the sample is uniform and independent of row order and
    partitioning. Only the sampled values are moved to a single partition for numbering.
    """
    sort_keys = [md5(concat(lit(f"{seed}:"), col_name)), col_name]
    sample_df = members(rows, col_name).orderBy(*sort_keys).limit(count)
    return sample_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("sample_position"), col_name
    )


def members(rows: DataFrame, col_name: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return rows.select(col_name).filter(col(col_name).isNotNull()).distinct()
