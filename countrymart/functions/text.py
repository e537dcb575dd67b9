"""Column expressions for country names and survey categories."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    concat,
    isnull,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    upper,
    when,
)

# The code points with the Unicode White_Space property. Spark's trim removes only the space character.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Fallback rank for a category that matches none of the five levels.
UNRANKED = 6


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return isnull(text) | (strip(text) == "")


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, returning null if blank. Accents and inner spaces are preserved."""
    return lower(nullif(strip(name), lit("")))


def title_case(name: Column | str) -> Column:
    """Capitalize every run of letters, as in ``Cote D'Ivoire`` and ``Guinea-Bissau``.

    Spark's ``initcap`` capitalizes only after a space.
    """

    def capitalize(token: Column) -> Column:
        capitalized = concat(upper(left(token, lit(1))), substr(token, lit(2)))
        return when(token.rlike(r"^\p{L}"), capitalized).otherwise(token)

    tokens = regexp_extract_all(lower(name), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def decompose_unicode(text: Column | str) -> Column:
    """Apply Unicode NFD normalization to separate accents from letters. Spark has no built-in for this."""

    def to_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    return arrow_udf(to_nfd, "string")(text)


def keep_alphanumeric(text: Column | str) -> Column:
    """Keep letters and decimal digits. Applied to decomposed text, this drops accents too."""
    return regexp_replace(text, r"[^\p{L}\p{Nd}]+", "")


def category_rank(category: Column | str) -> Column:
    """Rank a survey category from 1 (very high) to 5 (very low), ignoring case and quoting."""
    text = lower(category)
    return (
        when(text.contains("very high"), 1)
        .when(text.contains("high"), 2)
        .when(text.contains("moderate"), 3)
        .when(text.contains("low") & ~text.contains("very"), 4)
        .when(text.contains("very low"), 5)
        .otherwise(UNRANKED)
    )
