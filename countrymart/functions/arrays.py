"""Helpers for expressions over nested values."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, get, lit, transform, try_element_at


def array_literal(values: Sequence, array_type: str) -> Column:
    """Build a single array constant from a long or nested list. ``lit`` would build it element by element."""
    return from_json(lit(json.dumps(values)), array_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it repeatedly."""
    return get(transform(array(value), lambda x: body(x)), 0)


def last_match(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last array element that satisfies ``predicate``, or null if none does."""
    return try_element_at(F.filter(values, predicate), lit(-1))
