"""Test benchmark leak detection against a brute-force comparison of all windows and items, on synthetic texts."""

import random
from collections import Counter

import pytest
import regex

from countrymart.llm import decontamination, queries
from countrymart.llm.decontamination import (
    FULL_WEIGHT,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_documents,
    hamming_join,
)
from countrymart.sources.constants import constant_table
from tests.llm.made_up import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    in_order,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_rows, settings

PROMPT = "choose the best answer to the following question about"
BENCHMARK_ITEMS = [
    (1, generate_text("a", 60)),
    (2, generate_text("b", 14)),
    *((3 + i, f"{PROMPT} {generate_text(f'c{i}', 30 + i)}") for i in range(4)),
    (7, "zebra quartz"),
    (8, "ping pong " * 10),
    (9, None),
    (10, " ... "),
    (2, generate_text("b", 14)),
    (None, generate_text("d", 20)),
]
BENCHMARK_TEXTS = dict(BENCHMARK_ITEMS)


def wrap_in_filler_text(seed, passage):
    return f"{generate_text(seed, 50 + 7 * seed)} {passage} {generate_text(-seed, 30)}"


CONTAMINATED_DOCUMENTS = [
    (1, wrap_in_filler_text(1, BENCHMARK_TEXTS[1])),
    (2, wrap_in_filler_text(2, replace_random_words(BENCHMARK_TEXTS[1], 2, 1))),
    (3, wrap_in_filler_text(3, replace_random_words(BENCHMARK_TEXTS[1], 3, 8))),
    (4, BENCHMARK_TEXTS[2].upper().replace(" ", ",\n")),
    (
        5,
        wrap_in_filler_text(
            5, f"{BENCHMARK_TEXTS[2]} {BENCHMARK_TEXTS[3]} {BENCHMARK_TEXTS[2]}"
        ),
    ),
    (6, wrap_in_filler_text(6, PROMPT)),
    (
        7,
        wrap_in_filler_text(
            7, BENCHMARK_TEXTS[4].removeprefix("choose the best answer")
        ),
    ),
    (8, wrap_in_filler_text(8, "Zebra, quartz!")),
    (9, wrap_in_filler_text(9, "zebra and quartz")),
    (10, "ping pong " * 300),
    (11, " ".join(BENCHMARK_TEXTS[1].split()[3:])),
    (12, " ".join(BENCHMARK_TEXTS[1].split()[:30])),
    *[(None, wrap_in_filler_text(13, BENCHMARK_TEXTS[None]))] * 2,
    (9010, BENCHMARK_TEXTS[5]),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id bigint, text string")


def brute_force_contamination(docs, items, threshold):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(tokens, width):
        return list(zip(*(tokens[offset:] for offset in range(width))))

    def sum_weights(counts):
        return sum(
            count
            * max(FULL_WEIGHT + 1 - max(item_frequency[shingle], 1).bit_length(), 1)
            for shingle, count in counts.items()
        )

    items = {item_id: tokens for item_id, text in items if (tokens := tokenize(text))}
    shingles_by_item = {
        item_id: Counter(build_shingles(tokens, min(len(tokens), 5)))
        for item_id, tokens in items.items()
    }
    item_frequency = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )
    for doc_id, text in set(docs):
        for item_id, item_shingles in shingles_by_item.items():
            doc_shingles, window_size = (
                build_shingles(tokenize(text), min(len(items[item_id]), 5)),
                item_shingles.total(),
            )
            if not item_shingles.keys().isdisjoint(doc_shingles):
                windows = [
                    Counter(doc_shingles[start : start + window_size])
                    for start in range(max(len(doc_shingles) - window_size, 0) + 1)
                ]
                scores = [
                    sum_weights(window & item_shingles)
                    / sum_weights(window | item_shingles)
                    for window in windows
                ]
                if max(scores) >= threshold:
                    yield doc_id, item_id, max(scores), scores.index(max(scores)), len(
                        items[item_id]
                    )


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_CORPUS_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_leaks_match_brute_force(spark, chosen):
    rows = CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS
    expected = list(brute_force_contamination(rows, BENCHMARK_ITEMS, 0.8))
    assert {leak[0] for leak in expected} == {1, 2, 4, 5, 7, 8, 10, 11, 9010, None}
    with settings(spark, chosen):
        assert_same_rows(
            find_leaks(documents(spark, rows), benchmark(spark)).collect(), expected
        )


def test_finds_truncated_items_at_varying_offsets(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(300):
        item_tokens = BENCHMARK_TEXTS[rng.randint(1, 6)].split()
        passage = item_tokens[rng.randint(0, 3) : len(item_tokens) - rng.randint(0, 3)]
        prefix, suffix = (
            generate_text(rng.random(), rng.choice((0, 1, 3, rng.randint(0, 130))))
            for _ in range(2)
        )
        rows.append((doc_id, " ".join([prefix, *passage, suffix])))
    expected = {
        leak[:2]: leak[2]
        for leak in brute_force_contamination(rows, BENCHMARK_ITEMS, 0.8)
    }
    high_recall_config = LeakSearchConfig(radius=31, blocks=16)
    actual = find_leaks(
        documents(spark, rows), benchmark(spark), high_recall_config
    ).collect()
    assert 100 < len(expected) < len(rows)
    assert {leak[:2]: leak.similarity for leak in actual} == pytest.approx(expected)


def test_repeated_passage_is_searched_once_per_alignment(spark, monkeypatch):
    rows = [
        (i, f"{generate_text(i, i % 200)} {BENCHMARK_TEXTS[1]} {generate_text(-i, 30)}")
        for i in range(2000)
    ]
    original_best_windows = decontamination._best_windows
    pattern_counts = []

    def spy_best_windows(patterns, *args):
        pattern_counts.append(patterns.count())
        return original_best_windows(patterns, *args)

    monkeypatch.setattr(decontamination, "_best_windows", spy_best_windows)
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark))
    assert collect_sorted_rows(leaks_df) == [
        (i, 1, 1.0, i % 200, 60) for i in range(2000)
    ]
    assert pattern_counts[0] <= 3 * 60


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=3, blocks=4)]
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, search):
    rng = random.Random(3)
    entries = [rng.getrandbits(64) for _ in range(20)]
    masks = [
        sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, search.radius + 2))
        )
        for _ in range(1500)
    ]
    probes = [rng.choice(entries) ^ mask for mask in masks]

    def create_fingerprint_df(id_column, fingerprints):
        signed_rows = [
            (i, 0, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
        ]
        return constant_table(
            spark, signed_rows, f"{id_column} int, length int, fingerprint bigint"
        )

    matches_df = hamming_join(
        create_fingerprint_df("probe", probes),
        create_fingerprint_df("entry", entries),
        ["length"],
        search,
    )
    assert collect_sorted_rows(matches_df, "probe", "entry") == [
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(entries)
        if (a ^ b).bit_count() <= search.radius
    ]


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    docs_df = documents(spark, CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    clean_rows = [row for row in CONTAMINATED_DOCUMENTS if row[0] in (3, 6, 9, 12)]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == in_order(
        clean_rows + EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_documents(documents(spark, []), benchmark(spark)).collect() == []
    flags_df = flag_documents(
        documents(spark, CONTAMINATED_DOCUMENTS), benchmark(spark, [])
    )
    assert collect_sorted_rows(flags_df, "contaminated") == [(False,)] * len(
        CONTAMINATED_DOCUMENTS
    )


def test_query_flags_match_brute_force(spark, small_data):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(small_data, "benchmark")
    ]
    contaminated_ids = {leak[0] for leak in brute_force_contamination(docs, items, 0.8)}
    flags = collect_sorted_rows(
        queries.flag_benchmark_leaks(spark, small_data), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == sorted(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )
