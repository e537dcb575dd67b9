"""Test the Jaccard similarity join against a brute-force all-pairs comparison, on synthetic texts."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from countrymart.llm import jaccard_join, minhash, queries
from countrymart.llm.jaccard_join import drop_near_duplicates, similarity_classes
from countrymart.llm.minhash import JaccardSearchConfig
from tests.llm.made_up import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    in_order,
    generate_text,
    words,
)
from tests.support import read_rows, collect_sorted_rows, settings

ORIGINAL = generate_text("original", 200)
CHAIN = words("chain", 400)
TEXTS = [
    *[ORIGINAL] * 40,
    *(replace_random_words(ORIGINAL, seed, 1 + seed % 6) for seed in range(60)),
    *(" ".join(CHAIN[start : start + 150]) for start in range(0, 200, 10)),
    *(
        f"{generate_text('shared passage', 80)} {generate_text(seed, 30)}"
        for seed in range(25)
    ),
    *(" ".join(f"w{i}" for i in range(count)) for count in (43, 44, 54)),
    ORIGINAL.upper().replace(" ", "\n"),
    "ONE",
    "",
    generate_text("no id", 40),
    replace_random_words(generate_text("long", 60_000), 1, 500),
]
ROWS = list(enumerate(TEXTS)) + EDGE_CASE_DOCUMENTS
SMALL_BLOCKS = JaccardSearchConfig(block_texts=16, block_shingles=5000)


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else {text}
    )


def brute_force_clusters(rows):
    """Return (row index, cluster representative's index, number of similar rows) for each row."""
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if rows[a][1] is not None and 5 * intersection_size >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (
            i,
            min(cluster, key=lambda j: (rows[j][0] is None, rows[j][0], j)),
            link_counts[i],
        )
        for i, cluster in enumerate(clusters)
    ]


def compute_expected_clusters(rows):
    return in_order(
        (rows[i][0], rows[root][0], link_count)
        for i, root, link_count in brute_force_clusters(rows)
    )


@pytest.mark.parametrize(
    ("search", "chosen"),
    [(JaccardSearchConfig(), {}), (SMALL_BLOCKS, LARGE_CORPUS_SETTINGS)],
    ids=["whole buckets", "tiles"],
)
def test_clusters_and_link_counts_match_brute_force(spark, search, chosen):
    with settings(spark, chosen):
        assert collect_sorted_rows(
            similarity_classes(documents(spark, ROWS), search)
        ) == compute_expected_clusters(ROWS)


@pytest.mark.parametrize(
    "search", [JaccardSearchConfig(), SMALL_BLOCKS], ids=["whole buckets", "tiles"]
)
def test_deduplication_keeps_one_unchanged_row_per_cluster(spark, search):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df, search)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == in_order(
        ROWS[i] for i, root, _ in brute_force_clusters(ROWS) if i == root
    )


def test_dense_near_duplicate_cluster_is_compared_only_with_outliers(
    spark, monkeypatch
):
    near_duplicates = [replace_random_words(ORIGINAL, seed, 1) for seed in range(400)]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *(replace_random_words(ORIGINAL, seed, 4) for seed in range(400, 405)),
            ]
        )
    )
    original_prune = jaccard_join._prune
    tile_counts = []

    def spy_prune(members, search):
        tile_counts.extend(members.groupBy("bucket", "variant").count().collect())
        return original_prune(members, search)

    monkeypatch.setattr(jaccard_join, "_prune", spy_prune)
    assert collect_sorted_rows(
        similarity_classes(documents(spark, rows), SMALL_BLOCKS)
    ) == compute_expected_clusters(rows)
    # The largest buckets have about 20 blocks. A bucket without a dense core has at most two.
    assert (
        0
        < len({variant for _, variant, num_tiles in tile_counts if num_tiles > 2})
        <= len(rows) - len(near_duplicates)
    )


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**22 * (1 - similarity) ** 10
    tail_probability = density[similarity >= 0.8].sum() / density.sum()
    assert JaccardSearchConfig().chance_of_reaching(22, 32) == pytest.approx(
        tail_probability, rel=1e-3
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    search = JaccardSearchConfig()

    def count_retained_pairs(shift):
        texts = [
            " ".join(f"{pair}-{i + start}" for i in range(94))
            for pair in range(300)
            for start in (0, shift)
        ]
        signatures = minhash.compute_signatures(
            minhash.build_shingle_sets(pa.array(texts), 5), search.values
        )
        candidate_mask = np.eye(len(texts), k=1, dtype=bool) & (
            np.arange(len(texts)) % 2 == 1
        )
        return len(
            minhash.filter_candidate_pairs(
                signatures, candidate_mask, 0, search.band_values, search.looks()
            )[0]
        )

    assert count_retained_pairs(shift=10) == 300
    assert count_retained_pairs(shift=40) == 0


def test_query_matches_brute_force(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    assert collect_sorted_rows(
        queries.join_similar_documents(spark, medium_data)
    ) == compute_expected_clusters(rows)
