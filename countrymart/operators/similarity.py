"""Exact similarity join for strings within an edit distance of two, without a cross join.

Each string gets signatures that act as blocking keys: two strings within two edits always share one,
and only pairs that share one are compared. Signatures cover the whole string, so a common prefix or
suffix, such as "republic of", does not pair unrelated names of up to 40 characters. Signatures of
longer strings are less selective: those that differ in only one short word often become
false-positive candidates.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    flatten,
    getbit,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from countrymart.functions.arrays import array_literal, let
from countrymart.operators.joins import repartition_if_small

MAX_EDITS = 2

# The number of two-character deletions is quadratic in length, so only short strings use them.
_SHORT_TEXT_LENGTH = 40

# Characters are bucketed into classes by code point. An edit affects at most two classes.
_NUM_CHARACTER_CLASSES = 12
_DROPPED_CLASS_MASKS = [
    sum(1 << class_id for class_id in dropped_classes)
    for dropped_classes in combinations(range(_NUM_CHARACTER_CLASSES), 2 * MAX_EDITS)
]


def _without_character(text: Column, pos: Column) -> Column:
    """Remove the character at 1-based position ``pos``; position 0 leaves the text unchanged."""
    return when(pos > 0, overlay(text, lit(""), pos, lit(1))).otherwise(text)


def _deletion_signatures(text: Column) -> Column:
    """Hash every variant of ``text`` with up to two characters deleted, removing the later one first."""

    def hash_deletion_variants(later_pos: Column) -> Column:
        earlier_positions = sequence(lit(0), greatest(later_pos - 1, lit(0)))
        return let(
            _without_character(text, later_pos),
            lambda variant: transform(
                earlier_positions,
                lambda pos: xxhash64(_without_character(variant, pos)),
            ),
        )

    return flatten(transform(sequence(lit(0), length(text)), hash_deletion_variants))


def _class_signatures(text: Column) -> Column:
    """Hash every variant of ``text`` with four character classes removed: 495 signatures at any length."""

    def build_signatures(code_points: Column) -> Column:
        def hash_without_classes(class_mask: Column) -> Column:
            return xxhash64(
                F.filter(
                    code_points,
                    lambda code_point: getbit(
                        class_mask, code_point % _NUM_CHARACTER_CLASSES
                    )
                    == 0,
                )
            )

        return transform(
            array_literal(_DROPPED_CLASS_MASKS, "array<int>"), hash_without_classes
        )

    return let(
        transform(regexp_extract_all(text, lit("(?s)."), 0), F.ascii), build_signatures
    )


def _signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per ``_signature`` of its text.

    Strings near the length threshold get both signature types, so every matching pair has a type in common.
    """
    deletion_signatures = when(
        length(text_col) <= _SHORT_TEXT_LENGTH + MAX_EDITS,
        _deletion_signatures(col(text_col)),
    )
    class_signatures = when(
        length(text_col) > _SHORT_TEXT_LENGTH, _class_signatures(col(text_col))
    )
    all_signatures = array_union(
        deletion_signatures.otherwise(array()), class_signatures.otherwise(array())
    )
    return repartition_if_small(df, text_col).withColumn(
        "_signature", explode(all_signatures)
    )


def edit_distance_join(
    left_df: DataFrame, right_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the distinct row pairs whose strings are within two edits, with their ``edit_distance``.

    Distance is measured in code points. Both inputs must be materialized and share no column names.
    """
    # Spark underestimates the size of the exploded signatures and would broadcast them. A sort-merge
    # join also lets adaptive query execution split partitions skewed by very common signatures.
    candidates_df = (
        _signatures(left_df, left_col)
        .hint("merge")
        .join(_signatures(right_df, right_col), "_signature")
    )
    distance = levenshtein(left_col, right_col, MAX_EDITS).alias("edit_distance")
    matches_df = candidates_df.select(
        *left_df.columns, *right_df.columns, distance
    ).filter(col("edit_distance") >= 0)
    return matches_df.distinct()
