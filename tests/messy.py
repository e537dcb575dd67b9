"""Small test tables with nulls, ties, duplicates and boundary values.

All names and values are synthetic, and many are intentionally corrupted.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched

from countrymart.schemas import CATEGORY_COLUMNS, VALUE_COLUMNS
from countrymart.sources.survey_csv import SURVEY_HEADERS
from tests.made_up_files import build_csv, workbook, build_population_xml

HOT_COUNTRY = "Grand Orvia"
COUNTRIES = [
    HOT_COUNTRY,
    "Île D'Ambre-2Nd",
    "Ile D'Ambre 2nd",
    "Be\u0301lmora",
    "Bélmora",
    "Зеленоград",
    "青岚国",
    "Star 🌟 Isles",
    "Ｗide",
    "Ab",
    "A",
    "L" + "o" * 99,
    "L" + "o" * 100,
    *(
        f"{prefix}{suffix}"
        for prefix in ("Bra", "Tel", "Quo", "Zan", "Mir")
        for suffix in ("via", "dor", "thos", "nia")
    ),
]
ALIASES = {
    "old orvia": "grand orvia",
    "older orvia": "old orvia",
    "bravia": "bradór",
    "loop a": "loop b",
    "loop b": "loop a",
    "into loop": "loop a",
    "self": "self",
    "kosovo (disputed)": "kosovo",
    "tel-via": "telvia",
}
EDGE_CASE_NAMES = [None, "", " \xa0\t", "...", "Nowhere", *ALIASES]
EDGE_CASE_YEARS = [
    *("2020.0", " 2021\n", "2.022e3", "+2023", "1900"),
    *(None, "", "2020.5", "FY2020", "20204", "0", "-2020"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "..",
        "NaN",
        "inf",
        "2f",
        "1,234",
        "1_000",
        "٣",
        "1e18",
        "1e",
        "see the annex",
    ),
    *(
        "0",
        "-0",
        "-7.5",
        "0.4",
        "0.5",
        ".005",
        "5.",
        "1e2",
        "\xa042.805\n",
        "2.5E+3",
        "0.004999",
    ),
    *("9999999999999.994", "9999999999999.995", "2.5e14"),
]
EDGE_CASE_INDICES = [
    *(None, "", "N/A", "'70'", ": '12.5'", "1:2", ":"),
    *("0", "1,234.50", "999.994", "999.995", "-999.995"),
]
CATEGORIES = [
    *("'Very High'", "'High'", "'Moderate'", "'Low'", "'Very Low'") * 8,
    *("'HIGH'", "high", "'Very-Low'", "None", "", "é" * 20, None, None),
]
TIMESTAMPS = [datetime(2025, 6, 29) + timedelta(hours=12 * i) for i in range(7)]

# Boundary values for keys, years and metrics.
LARGE_ID = 2**62
EXTREME_ROWS = {
    "population_records": [
        (LARGE_ID, "Vast", "VST", "2020", "-999999999999999999", TIMESTAMPS[0]),
        (2**63 - 1, "Vast", "VST", "2020", "999999999999999999", TIMESTAMPS[0]),
        (-(2**63), "Vast", "VST", "9999", "0.000000001", TIMESTAMPS[0]),
    ],
    "gdp_long": [(LARGE_ID, "Vast", "2020", "999999999999999999.99", TIMESTAMPS[0])],
    "gdp_wide": [(LARGE_ID, "Vast", "999999999999999999.999", "-999999999999999999")],
    "dim_country": [(LARGE_ID, "Vast", "VST"), (-LARGE_ID, "Void", "VOD")],
    "dim_quality_of_life": [
        (LARGE_ID, *[Decimal("0.01")] * 9),
        (-LARGE_ID, *[Decimal("-999.99")] * 9),
    ],
    "fact_country_metrics": [
        (
            sign * LARGE_ID,
            year,
            sign * Decimal("9999999999999.99"),
            sign * 10**17,
            sign * Decimal("99999999.99"),
        )
        for sign in (1, -1)
        for year in (1, 2020)
    ],
}


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table. The source files contain the same rows as the landing tables."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.25):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_spelling(country):
        return maybe_replace(
            country, [country.upper(), f" {country}\u2003", f"\t{country.lower()}"]
        )

    def random_name():
        return maybe_replace(
            random_spelling(maybe_replace(rng.choice(COUNTRIES), [HOT_COUNTRY], 0.35)),
            EDGE_CASE_NAMES,
            0.15,
        )

    def random_year():
        return maybe_replace(str(rng.randint(2015, 2026)), EDGE_CASE_YEARS, 0.15)

    def random_gdp():
        return maybe_replace(f"{rng.uniform(1, 9000):.3f}", EDGE_CASE_NUMBERS)

    def random_decimal(max_value, edge_cases=(None, 0, 0, -5, 42, 42)):
        return maybe_replace(
            Decimal(rng.randint(1, max_value * 100)) / 100,
            [x and Decimal(x) for x in edge_cases],
        )

    def build_survey_row(row_id, country):
        values = {
            column: maybe_replace(f"{rng.uniform(1, 200):.3f}", EDGE_CASE_INDICES, 0.1)
            for column in VALUE_COLUMNS
        }
        categories = {
            column: maybe_replace(rng.choice(CATEGORIES), ["x" * 21], 0.01)
            for column in CATEGORY_COLUMNS
        }
        answers = maybe_replace(values | categories, [{}, {"safety_value": "1"}], 0.4)
        return {
            "row_id": row_id,
            "country": country,
            "published_at": rng.choice(TIMESTAMPS),
            **answers,
        }

    def build_population_row(record_id):
        raw_name = random_name()
        code = maybe_replace(
            (raw_name or "").strip().upper()[:3], [None] * 30 + ["LONG", "zz"], 0.1
        )
        population = maybe_replace(
            str(rng.choice([7, 10**5, 10**7]) * rng.randint(1, 3)), EDGE_CASE_NUMBERS
        )
        return (
            record_id,
            raw_name,
            code,
            random_year(),
            population,
            rng.choice(TIMESTAMPS),
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=30) + [rows[0]] * 100
        return rng.sample(rows, len(rows))

    def generate_id_name_pairs(extra_count):
        names = [
            *map(random_spelling, COUNTRIES),
            *(random_name() for _ in range(extra_count)),
        ]
        return zip(rng.sample(range(-50, 500), len(names)), names, strict=True)

    dim_names = [
        *(country[:100] for country in COUNTRIES[:-4]),
        None,
        None,
        "TELVIA",
        *[HOT_COUNTRY] * 3,
    ]
    keys = rng.sample(range(-3, 200), len(dim_names) + 3)
    tables = {
        "population_records": add_duplicates(
            [build_population_row(i * 37 - 900) for i in range(500)]
        ),
        "gdp_long": add_duplicates(
            [
                (i, random_name(), random_year(), random_gdp(), rng.choice(TIMESTAMPS))
                for i in range(400)
            ]
        ),
        "gdp_wide": [
            (row_id, raw_name, *(random_gdp() for _ in range(6)))
            for row_id, raw_name in generate_id_name_pairs(20)
        ],
        "quality_survey": [
            build_survey_row(*row) for row in generate_id_name_pairs(50)
        ],
        "country_aliases": list(ALIASES.items()),
        "country_regions": [
            *(
                (country, rng.choice(["Asia", "Europe", "Oceania"]))
                for country in COUNTRIES[:-8]
            ),
            *[
                (HOT_COUNTRY.upper(), "Africa"),
                ("Zanvia ", "Asia"),
                ("Unheard Of", "Asia"),
            ],
        ],
        "country_selections": [
            *[(1, None), (2, []), (3, [None, "grand orvia"])],
            *(
                (i, rng.choices(dim_names, k=rng.choice([1, 2, 9])))
                for i in range(4, 30)
            ),
        ],
        "dim_country": [
            (key, country, maybe_replace("ABC", [None]))
            for key, country in zip(keys, dim_names)
        ],
        "dim_time": [
            (
                year,
                maybe_replace(year, [None], 0.1),
                maybe_replace(year < 2025, [None], 0.1),
                "Annual",
            )
            for year in range(2014, 2027)
        ],
        "dim_quality_of_life": [
            {
                "country_key": key,
                **{column: random_decimal(999) for column in VALUE_COLUMNS},
                **{column: rng.choice(CATEGORIES) for column in CATEGORY_COLUMNS},
            }
            for key in rng.sample(keys, len(keys) - 3)
        ],
        "fact_country_metrics": [
            (
                key,
                year,
                random_decimal(10**6),
                maybe_replace(rng.randint(1, 10**9), [None, 0, -1, 500]),
                random_decimal(10**7),
            )
            for key in keys
            for year in range(2012, 2026)
            if rng.random() < (0.8 if year > 2012 else 0.05)
        ],
    }
    tables = {name: rows + EXTREME_ROWS.get(name, []) for name, rows in tables.items()}
    return tables | {"source_files": _build_source_files(tables)}


def _build_source_files(tables: dict[str, list]) -> list[tuple]:
    """Split the GDP, survey and population rows into several files each, then add duplicate and truncated files."""
    files = [
        *(
            (
                "xlsx",
                workbook([["Country", *range(2020, 2026)], *(row[1:] for row in rows)]),
            )
            for rows in batched(sorted(tables["gdp_wide"]), 20)
        ),
        *(
            (
                "csv",
                build_csv(
                    [
                        SURVEY_HEADERS,
                        *(map(row.get, SURVEY_HEADERS.values()) for row in rows),
                    ]
                ),
            )
            for rows in batched(tables["quality_survey"], 30)
        ),
        *(
            ("xml", build_population_xml(row[1:5] for row in rows))
            for rows in batched(tables["population_records"], 200)
        ),
    ]
    files += files[::2] + [(kind, content[:5]) for kind, content in files[::2]]
    return [
        (file_id, kind, f"delivery.{kind}", content)
        for file_id, (kind, content) in enumerate(files)
    ]
