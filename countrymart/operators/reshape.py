"""Reshape DataFrames between wide and long formats and align their schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

_YEAR_HEADER = re.compile(r"y?([1-9][0-9]{3})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, target_type) -> Column | str:
        if source_types.get(name) == target_type:
            return name
        return (
            (col(name) if name in source_types else lit(None))
            .cast(target_type)
            .alias(name)
        )

    return df.select(*(cast_column(field.name, field.dataType) for field in schema))


def compute_once(df: DataFrame, column_exprs: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns in a way that stops Spark from re-evaluating them in downstream filters.

    Predicate pushdown inlines a regular derived column's expression into every filter condition that
    uses it. Multiple copies of a parser also make the generated code too large for the JVM to compile.
    """
    computed_struct = struct(*(expr.alias(name) for name, expr in column_exprs.items()))
    return df.drop(*column_exprs).select("*", inline_outer(array(computed_struct)))


def stack_rows(
    label_col: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator column that emits one row per entry: its label, followed by its named columns.

    Use it to unpivot several values at once, or to expand a single-pass aggregation into multiple rows.
    """
    structs = [
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in columns.items()),
        )
        for label, columns in columns_by_label.items()
    ]
    return inline(array(*structs))


def fill_missing_labels(
    labels_df: DataFrame, totals_df: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Left-join totals to a fixed table of labels, filling missing ``counts`` with 0.

    ``totals_df`` is grouped by the first label column, so the number of labels bounds its broadcast size.
    """
    joined_df = labels_df.join(broadcast(totals_df), labels_df.columns[0], "left")
    return joined_df.fillna(0, subset=list(counts))


def year_columns(wide_df: DataFrame) -> dict[str, int]:
    """Map column names like ``y2020`` or ``2020`` to their years."""
    matches = (_YEAR_HEADER.fullmatch(name) for name in wide_df.columns)
    return {match[0]: int(match[1]) for match in matches if match}


def unpivot_years(wide_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the year columns into ``year_value`` and ``value_col``, keeping null and empty values."""
    year_by_col = year_columns(wide_df)
    if not year_by_col:
        raise ValueError(f"No year columns among {wide_df.columns}")
    year_structs = [
        struct(lit(year).alias("year_value"), col(name).cast("string").alias(value_col))
        for name, year in year_by_col.items()
    ]
    id_cols = [name for name in wide_df.columns if name not in year_by_col]
    return wide_df.select(*id_cols, inline(array(*year_structs)))


def pivot_years(
    long_df: DataFrame, key_col: str, value_col: str, years: Sequence[int]
) -> DataFrame:
    """Pivot rows with one value per key and ``year_value`` into one ``y<year>`` column per year."""
    year_col = col("year_value")
    agg_exprs = [
        F.max(when(year_col == year, col(value_col))).alias(f"y{year}")
        for year in years
    ]
    return long_df.groupBy(key_col).agg(*agg_exprs)
