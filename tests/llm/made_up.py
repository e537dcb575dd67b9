"""Synthetic documents and edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from countrymart.llm.documents import BROADCAST_SETTING
from countrymart.sources.constants import constant_table
from tests.support import LARGE_DATA_SETTINGS

# Force small tables through the large-table code paths, using multiple Arrow batches.
LARGE_CORPUS_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    BROADCAST_SETTING: "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "words",
    "tokens",
    "kept",
    "found",
    "count",
    "digest",
    "draw",
    "order",
    "a.b",
)

SYLLABLES = {
    "north": ("sk", "or", "vik", "und", "fj", "ell", "ø", "tr", "aug"),
    "south": ("la", "mi", "co", "ra", "ña", "te", "bo", "qui", "so"),
    "east": ("ко", "ра", "ни", "ст", "ов", "ль", "че", "за", "ду"),
}


def words(seed, count, language="south") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_text(seed, count, language="south") -> str:
    return " ".join(words(seed, count, language))


def replace_random_words(text, seed, num_edits) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "12 34 !!"),
    (9006, "🌟 é\u0301 no\u00a0break \x00 nul\x1c\u2028end"),
    (9007, generate_text("long", 60_000)),
    (9008, "x" * 30_000),
    *[(9009, generate_text("repeated row", 40))] * 3,
    (9010, generate_text("first of one id", 40)),
    (9010, generate_text("second of one id", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
]


def add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS`` to it."""
    return add_conflicting_columns(constant_table(spark, rows, schema))


def in_order(rows) -> list[tuple]:
    """Return the rows as tuples, sorted to match ``tests.support.collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
