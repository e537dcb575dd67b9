"""Numeric parsing of raw text, and arithmetic that avoids double rounding.

Values are parsed as decimals rather than floats so that a tie such as 42.805 rounds away from zero.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substr,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from countrymart.defaults import GDP_UNIT_USD
from countrymart.schemas import PER_CAPITA_TYPE

# Holds any number with magnitude below 10^18, to 18 decimal places.
NUMBER_TYPE = "decimal(36,18)"
_PLACES, _DIGITS = 18, 36

# Decimal or scientific notation with optional surrounding whitespace. Spark's own casts also accept text
# such as "2f", "NaN" and "inf". Capture groups: full number, sign, integer part, fraction and exponent.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+(([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?)\s*+\z"
)

# Fast path: nearly all values and years match these patterns and can be cast without further validation.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]{1,18}+)?\z"
_PLAIN_YEAR_PATTERN = r"\A[1-9][0-9]{3}\z"


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation with magnitude below 10^18 as a decimal; otherwise return null.

    The exponent is applied first. The 18th decimal place is then a sticky digit, which is nonzero if any digit from
    there on is nonzero. The result thus keeps its sign, stays fractional, and rounds the same as the exact value.
    """
    text = _as_column(text)
    sign, integer_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (2, 3, 5)
    )
    digits = regexp_replace(text, _NUMBER_PATTERN, "$3$4")
    zero = lit("0")
    # Number of digits before the sticky digit. Beyond the upper bound, any nonzero value overflows.
    prefix_length = (
        length(integer_part) + zeroifnull(exponent.try_cast("double")) + (_PLACES - 1)
    )
    prefix_length = least(greatest(prefix_length, lit(0)), length(text) + _DIGITS).cast(
        "int"
    )
    prefix = left(ltrim(rpad(digits, prefix_length, zero), zero), lit(_DIGITS))
    sticky_digit = rpad(ltrim(substr(digits, prefix_length + 1), zero), 1, zero)
    scaled = concat(sign, prefix, sticky_digit, lit(f"e-{_PLACES}"))
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(text.rlike(_NUMBER_PATTERN), scaled)
        .try_cast(NUMBER_TYPE)
    )


def parse_float(text: Column | str) -> Column:
    """Parse text accepted by :func:`parse_number` as the nearest double, for use in statistics."""
    value = regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    text = _as_column(text)
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        parse_number(text).isNotNull(), value
    )


def parse_year(text: Column | str) -> Column:
    """Parse an integer year from 1 to 9999, such as ``2020`` or ``2020.0``; otherwise return null."""
    text = _as_column(text)
    integer_part = regexp_extract(
        parse_number(text).cast("string"), r"\A([1-9][0-9]{0,3})\.0+\z", 1
    )
    return (
        when(text.rlike(_PLAIN_YEAR_PATTERN), text)
        .otherwise(integer_part)
        .try_cast("int")
    )


def without_grouping(text: Column | str) -> Column:
    """Remove thousands separators: ``1,234.50`` becomes ``1234.50``."""
    return replace(text, lit(","))


def without_label(text: Column | str) -> Column:
    """Strip the colon and quotes from a value exported as ``: '120.50'``. Text without a colon is unchanged."""
    text = _as_column(text)
    return when(text.contains(":"), translate(text, ":'", "")).otherwise(text)


def index_text(column: str) -> Column:
    """Strip known column-specific formatting from a survey value."""
    return (
        without_label(column)
        if column == "quality_of_life_value"
        else without_grouping(column)
    )


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0, the warehouse's fill value for missing numbers."""
    return coalesce(number, lit(0))


def round_to_bigint(number: Column | str) -> Column:
    """Round a parsed number half away from zero and cast it to bigint. Parsed numbers cannot overflow."""
    return F.round(number).cast("bigint")


def all_positive(*columns: str) -> Column:
    """Return true where every column is greater than 0, i.e. neither missing nor negative."""
    return reduce(and_, (col(column) > 0 for column in columns))


def per_capita(gdp: Column, population: Column, unit_usd: int = GDP_UNIT_USD) -> Column:
    """Compute GDP per capita in US dollars. Return 0 unless the population is positive, and null on overflow.

    High-precision decimal division rounds to six places, and rounding again to cents is wrong for one value
    in 20,000. Integer division truncates instead, which keeps the final rounding exact.
    """
    gdp_millidollars = gdp.cast(NUMBER_TYPE) * (unit_usd * 1000)
    per_capita_usd = call_function("div", gdp_millidollars, population) * lit(
        Decimal("0.001")
    )
    fits_bigint = F.abs(gdp_millidollars) < population * lit(Decimal(10**12))
    rounded = when(fits_bigint, per_capita_usd.try_cast(PER_CAPITA_TYPE))
    return when(population > 0, rounded).otherwise(lit(0).cast(PER_CAPITA_TYPE))


def per_capita_double(gdp_col: str, population_col: str) -> Column:
    """Compute GDP per capita in US dollars as an unrounded double, for analytics."""
    return try_divide(col(gdp_col).cast("double") * GDP_UNIT_USD, population_col)


def safe_ratio(dividend: Column, divisor: Column, result_type: str) -> Column:
    """Divide and round half away from zero. Return null if either operand is null or the divisor is 0."""
    return try_divide(dividend, divisor).cast(result_type)
