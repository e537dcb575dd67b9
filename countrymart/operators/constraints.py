"""Checks for primary key, foreign key and column size constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from countrymart.operators.joins import hint_shuffle_if_large
from countrymart.operators.reshape import conform_to_schema, stack_rows
from countrymart.schemas import ABSENT_COLUMNS, TableSpec

_KEY_SALTS = 4096


def first_rejection_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, reason) for reason, condition in rules.items()))


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return validated.filter(col("reason").isNotNull())


def overflow_conditions(spec: TableSpec, columns: Collection[str]) -> dict[str, Column]:
    """Return an overflow condition for each of ``columns`` that has a length or precision limit.

    Cleaned rows use 0 for missing values, so a null measure indicates overflow, unless the column was
    absent from the row's source file.
    """
    limits = spec.text_limits
    too_long = {name: length(name) > limits[name] for name in limits if name in columns}
    too_large = {
        name: isnull(col(name).try_cast(spec.columns[name]))
        for name in spec.measures
        if name in columns
    }
    if ABSENT_COLUMNS in columns:
        too_large = {
            name: rule & ~array_contains(ABSENT_COLUMNS, name)
            for name, rule in too_large.items()
        }
    return too_long | too_large


def overflow_rules(spec: TableSpec, columns: Collection[str]) -> dict[str, Column]:
    """Return :func:`overflow_conditions` keyed by rejection reason, such as ``misfit_country_code``."""
    return {
        f"misfit_{name}": condition
        for name, condition in overflow_conditions(spec, columns).items()
    }


def count_overflows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per size-limited column with ``checked_rows`` and ``misfit_rows``, in a single pass."""
    counts = {
        name: {"checked_rows": F.count("*"), "misfit_rows": count_if(condition)}
        for name, condition in overflow_conditions(spec, df.columns).items()
    }
    return df.select(
        lit(spec.name).alias("table_name"), stack_rows("column_name", counts)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys shared by multiple distinct rows, with the ``row_count`` of those rows."""
    key_counts = df.distinct().groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys in ``child`` that are missing from ``parent``, with their ``orphan_rows`` count."""
    key_counts = child.groupBy(*key).agg(F.count("*").alias("orphan_rows"))
    return key_counts.join(parent, list(key), "left_anti")


def flag_duplicate_keys(
    df: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows with a duplicate key. Expects the rows of ``df`` to be distinct.

    Rows are first counted per salted key. Only the first row of each salt bucket is then regrouped
    under the unsalted key, so no single task receives all rows of a hot key.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_KEY_SALTS)))
    salted_window = Window.partitionBy(*key, "_salt")
    is_duplicate = F.count("*").over(salted_window) > 1
    is_first = row_number().over(salted_window.orderBy(*df.columns)) == 1
    return (
        salted.withColumns({flag_column: is_duplicate, "_first": is_first})
        .withColumn("_salt", when(~col("_first"), col("_salt")))
        .withColumn(flag_column, col(flag_column) | is_duplicate)
        .drop("_salt", "_first")
    )


def validate_candidates(
    candidates: DataFrame, spec: TableSpec, read_parent: Callable[[str], DataFrame]
) -> DataFrame:
    """Deduplicate and validate a table's candidate rows, adding a rejection ``reason`` (null if valid).

    If distinct rows share a primary key, all of them are rejected. Columns missing from the
    candidates are filled with null.
    """
    schema = spec.schema
    if ABSENT_COLUMNS in candidates.columns:
        schema = schema.add(candidates.schema[ABSENT_COLUMNS])
    df = flag_duplicate_keys(
        conform_to_schema(candidates, schema).distinct(), spec.primary_key, "_shared"
    )
    rules = {f"no_{name}": isnull(name) for name in spec.primary_key}
    rules |= {"shared_key": col("_shared")} | overflow_rules(spec, candidates.columns)
    return _with_rejection_reason(df, spec, rules, read_parent)


def validate_stored_rows(
    df: DataFrame, spec: TableSpec, read_parent: Callable[[str], DataFrame]
) -> DataFrame:
    """Add a rejection ``reason`` to stored rows that violate a constraint. Assumes the primary key is valid."""
    return _with_rejection_reason(
        conform_to_schema(df, spec.schema),
        spec,
        overflow_rules(spec, spec.text_limits),
        read_parent,
    )


def _with_rejection_reason(
    df: DataFrame,
    spec: TableSpec,
    rules: Mapping[str, Column],
    read_parent: Callable[[str], DataFrame],
) -> DataFrame:
    rules = dict(rules)
    for parent in spec.parents:
        match_column = f"_in_{parent.name}"
        parent_keys = read_parent(parent.name).select(
            *parent.primary_key, lit(True).alias(match_column)
        )
        df = df.join(
            hint_shuffle_if_large(parent_keys, "shuffle_hash"),
            list(parent.primary_key),
            "left",
        )
        rules[f"not_in_{parent.name}"] = isnull(match_column)
    return df.select(*spec.columns, first_rejection_reason(rules).alias("reason"))


def check_expectations(
    df: DataFrame,
    required_columns: Collection[str],
    violation_rules: Mapping[str, Column],
) -> DataFrame:
    """Return one row per ``rule_name`` with its number of ``violations`` and whether it ``passed``.

    ``not_empty`` and ``has_columns`` are always checked. Each rule in ``violation_rules`` counts the
    rows that match its condition.
    """
    violations = {
        "not_empty": (F.count("*") == 0).cast("bigint"),
        "has_columns": lit(len(set(required_columns) - set(df.columns))).cast("bigint"),
        **{rule: count_if(condition) for rule, condition in violation_rules.items()},
    }
    results = {rule: {"violations": count} for rule, count in violations.items()}
    return df.select(stack_rows("rule_name", results)).withColumn(
        "passed", col("violations") == 0
    )
