"""Upsert changed rows into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    ordered: bool = False,
) -> DataFrame:
    """Upsert ``changes_df``, which must have one row per key, into ``target_df``.

    If ``ordered``, a single shuffle merges the rows and leaves them range-partitioned and sorted by ``key_cols``.
    """
    changes_df = changes_df.select(*target_df.columns)
    if not ordered:
        return target_df.join(changes_df, list(key_cols), "left_anti").unionByName(
            changes_df
        )
    combined_df = target_df.withColumn("_new", lit(False)).unionByName(
        changes_df.withColumn("_new", lit(True))
    )
    flagged_df = combined_df.repartitionByRange(*key_cols).withColumn(
        "_replaced", F.max("_new").over(Window.partitionBy(*key_cols))
    )
    keep_condition = reduce(or_, map(isnull, key_cols), col("_new") | ~col("_replaced"))
    return flagged_df.filter(keep_condition).select(*target_df.columns)


def with_outcome(
    merged_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``outcome`` from ``changes_df``, defaulting to ``kept``."""
    joined_df = merged_df.join(
        changes_df.select(*key_cols, "outcome"), list(key_cols), "left"
    )
    return joined_df.fillna("kept", subset=["outcome"])
