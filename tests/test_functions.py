"""Tests for column expressions, using Python's exact arithmetic and string methods as the reference."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum

from countrymart.functions import aggregates, numbers, text
from countrymart.schemas import INDEX_TYPE
from countrymart.sources.constants import constant_table
from tests.messy import EDGE_CASE_NUMBERS, EDGE_CASE_YEARS

NUMERIC_STRINGS = [
    *EDGE_CASE_NUMBERS,
    *EDGE_CASE_YEARS,
    *(
        "999999999999999999",
        "1000000000000000000",
        "-999999999999999999.4",
        "1d",
        "0x10",
        "+-1",
        "1 2",
        ".",
    ),
    *(
        "1e400",
        "0e999999999999",
        "1e-30",
        "-1e-30",
        "0" * 50 + "7",
        "1" + "0" * 40 + "e-38",
        "9999",
        "10000",
    ),
    *(
        "42.80499999999999999999999",
        "2020.00000000000000000000001",
        "2020." + "0" * 40,
        "0001",
        "2020\n",
    ),
    *(
        "4.2804999999999999999999e1",
        "2.0200000000000000000000001e3",
        "42804999999999999999999e-21",
        "2.02e3",
    ),
    *(
        "0.00000000000000000000042805e23",
        "-4.2805E+1",
        "5.e-3",
        ".5e-2",
        "e5",
        ".e5",
        "1e-999999999999",
        "1e18",
    ),
]


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` over a column ``x`` containing ``values`` and return the results."""
    return [
        row[0]
        for row in constant_table(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def exact_number(raw):
    stripped = (raw or "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    return Decimal(stripped) if Decimal(stripped).copy_abs() < 10**18 else None


def to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents) / 100


def test_parse_number_avoids_double_rounding(spark):
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [
            number and round(number, 2) for number in map(exact_number, NUMERIC_STRINGS)
        ]
    assert (
        evaluate(spark, F.round(numbers.parse_number("x"), 2), NUMERIC_STRINGS)
        == expected
    )


def test_parse_number_returns_null_for_very_long_digit_string(spark):
    assert evaluate(spark, numbers.parse_number("x"), ["9" * 2_000_000]) == [None]


def test_parse_number_preserves_sign_of_tiny_values(spark):
    assert evaluate(
        spark, signum(numbers.parse_number("x")), ["1e-30", "-1e-30", "0e5"]
    ) == [1, -1, 0]


def test_parse_float_accepts_same_inputs_as_parse_number(spark):
    expected = [
        number and float(number) for number in map(exact_number, NUMERIC_STRINGS)
    ]
    assert evaluate(spark, numbers.parse_float("x"), NUMERIC_STRINGS) == expected


def test_parse_year_accepts_only_positive_integers_up_to_four_digits(spark):
    expected = [
        int(n) if n in range(1, 10000) else None
        for n in map(exact_number, NUMERIC_STRINGS)
    ]
    assert evaluate(spark, numbers.parse_year("x"), NUMERIC_STRINGS) == expected


@pytest.mark.parametrize(
    ("undecorate", "cases"),
    [
        (
            numbers.without_label,
            {
                ": '123.45'": "123.45",
                "1:2": "12",
                "-3.5": "-3.5",
                "'1'": 0,
                "1,234": 0,
                ":": 0,
            },
        ),
        (
            numbers.without_grouping,
            {"1,234.5": "1234.5", "1e2": "100", "'70.00'": 0, ": 5": 0, "": 0, None: 0},
        ),
    ],
)
def test_each_index_cleaner_strips_only_its_target_formatting(spark, undecorate, cases):
    cleaned_col = numbers.coalesce_zero(numbers.parse_number(undecorate("x")))
    assert evaluate(spark, cleaned_col, cases) == [
        Decimal(value) for value in cases.values()
    ]


def test_per_capita_is_rounded_exactly(spark):
    rng = random.Random(5)
    pairs = [
        (f"{rng.uniform(-10, 1e5):.4f}", f"{10 ** rng.uniform(-1, 9):.1f}")
        for _ in range(3000)
    ]
    pairs += [
        ("1", "3"),
        ("5", "0"),
        ("5", "-1"),
        ("0.004999999", "1000000"),
        ("0.005", "1000000"),
    ]
    pairs += [
        ("99999999.995", "1e6"),
        ("99999999.994", "1e6"),
        ("9e17", "1e-17"),
        ("9e17", "9e17"),
    ]

    def compute_expected(gdp, population):
        dollars = (
            to_cents(Fraction(gdp) * 10**6 / Fraction(population))
            if Fraction(population) > 0
            else 0
        )
        return dollars if abs(dollars) < 10**8 else None

    per_capita_col = numbers.per_capita(
        *(numbers.parse_number(col("x")[i]) for i in (0, 1))
    )
    assert evaluate(spark, per_capita_col, pairs, "array<string>") == [
        compute_expected(*pair) for pair in pairs
    ]


def test_exact_mean_rounds_ties_away_from_zero(spark):
    rows = [
        (total, Decimal(total if i == 0 else 0) / 100)
        for total in range(-999, 999, 2)
        for i in range(32)
    ]
    groups = constant_table(spark, rows, "total int, x decimal(5,2)").groupBy("total")
    for total, mean in groups.agg(aggregates.exact_mean("x", INDEX_TYPE)).collect():
        assert mean == (Decimal(total) / 3200).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )


def test_correlation_with_constant_column_is_null(spark):
    assert evaluate(spark, aggregates.pearson("x", lit(3)), [1, 2, 3], "int") == [None]


def test_normalize_name_only_trims_and_lowercases(spark):
    cases = {
        "\tTURKEY\n": "turkey",
        "\xa0São  Tomé\u3000": "são  tomé",
        "ΟΔΟΣ": "οδος",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, text.normalize_name("x"), cases) == list(cases.values())


def test_title_case_capitalizes_every_letter_sequence(spark):
    names = [
        "guinea-bissau",
        "puerto rico (us)",
        "LAO PDR",
        "a d'or-2nd",
        "île élan",
        "bélmora",
        "🌟x",
        "",
    ]
    assert evaluate(spark, text.title_case("x"), [*names, None]) == [
        *map(str.title, names),
        None,
    ]


def test_match_key_strips_accents_spaces_and_punctuation(spark):
    match_key_col = text.keep_alphanumeric(text.decompose_unicode("x"))
    cases = {
        "île d'or-2": "iledor2",
        "bélmora": "belmora",
        "ø ½": "ø",
        "...": "",
        None: None,
    }
    assert evaluate(spark, match_key_col, cases) == list(cases.values())


def test_category_rank_uses_first_matching_level(spark):
    cases = {
        "'Very High'": 1,
        "high": 2,
        "Very-High": 2,
        "Moderate": 3,
        "LOW": 4,
        "Very Low": 5,
    }
    cases |= {"Very-Low": 6, "None": 6, None: 6}
    assert evaluate(spark, text.category_rank("x"), cases) == list(cases.values())
