"""Tests for balanced label propagation on synthetic graphs: shard balance, low edge cut and contiguous slots."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from countrymart.llm import queries
from countrymart.llm.sharding import admit_moves, assign_shards, link_duplicates
from countrymart.sources.constants import constant_table
from tests.llm.made_up import LARGE_CORPUS_SETTINGS, documents, in_order
from tests.support import get_physical_plan, read_rows, collect_sorted_rows, settings

DOCS = "doc_id bigint, size bigint"
LINKS = "a bigint, b bigint"


def get_shard_sizes(assignments):
    """Return the total size of each shard, asserting that its slots are contiguous from 0."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size or 0
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_full_shards_allow_swaps_without_exceeding_capacity():
    swap_moves = [(9, 0, 1, 10), (8, 1, 0, 10)]
    assert admit_moves(swap_moves, [100, 100], 100) == ([8, 9], [100, 100])
    assert admit_moves([*swap_moves, (1, 0, 1, 5)], [100, 100], 101) == (
        [8, 9],
        [100, 100],
    )
    assert admit_moves([(9, 0, 1, 30), (8, 1, 0, 10)], [100, 100], 101) == (
        [None, None],
        [100, 100],
    )


def test_propagation_colocates_communities_when_every_document_is_linked(spark):
    edges = [
        pair
        for start in range(0, 400, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    docs_df = documents(spark, [(i, 10) for i in range(400)], DOCS)
    assignments = assign_shards(
        docs_df,
        constant_table(spark, edges, LINKS),
        shards=4,
        slack=0.05,
        most_passes=5,
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) <= 0.15 * len(edges)
    assert max(get_shard_sizes(assignments).values()) <= 1050


def test_oversized_group_fills_one_shard_regardless_of_partitioning(spark):
    rng = random.Random(8)
    rows = [
        (i, 50, "hot") if i % 3 == 0 else (i, rng.randint(1, 100), f"own{i}")
        for i in range(3000)
    ]
    docs_df = documents(spark, rows, f"{DOCS}, content string")
    assignments = assign_shards(
        docs_df, link_duplicates(docs_df, ["content"])
    ).collect()
    shard_sizes = get_shard_sizes(assignments)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) <= 1.02 * min(
        shard_sizes.values()
    )
    assert (
        50
        * max(
            Counter(row.shard for row in assignments if row.content == "hot").values()
        )
        >= 0.95 * shard_sizes.total() / 8
    )
    with settings(spark, LARGE_CORPUS_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        docs_df = docs_df.repartition(5)
        assert collect_sorted_rows(
            assign_shards(docs_df, link_duplicates(docs_df, ["content"]))
        ) == in_order(assignments)


def test_handles_edge_case_rows_and_links(spark):
    rows = [
        (1, 5),
        (1, 5),
        (2, 5),
        (None, 7),
        (None, None),
        (3, 10**12),
        (4, 0),
        *[(5, 3)] * 3,
    ]
    edges = [(1, 2), (2, 1), (1, 2), (1, 1), (None, 3), (4, 999)]
    docs_df = documents(
        spark,
        [(*row, "old", "old") for row in rows],
        f"{DOCS}, shard string, slot string",
    )
    assignments = assign_shards(
        docs_df, constant_table(spark, edges, LINKS), shards=3
    ).collect()
    assert in_order((row.doc_id, row.size) for row in assignments) == in_order(rows)
    assert get_shard_sizes(assignments).keys() <= {0, 1, 2} and {
        row["a.b"] for row in assignments
    } == {"extra"}
    assert len({row.shard for row in assignments if row.doc_id in (1, 2)}) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            documents(spark, [], DOCS), constant_table(spark, [], LINKS)
        ).collect()
        == []
    )


def test_query_colocates_duplicate_texts_in_balanced_shards(spark, medium_data):
    text_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_data, "documents")
    }
    sharded_df = queries.shard_documents(spark, medium_data)
    assignments = sharded_df.collect()
    assert sorted(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in text_by_id.items()
    )
    shard_sizes = get_shard_sizes(assignments)
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) <= 1.02 * min(shard_sizes.values())
    assert len({(text_by_id[row.doc_id], row.shard) for row in assignments}) == len(
        set(text_by_id.values())
    )
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(sharded_df))
