"""Tests for sequence packing: lossless token ID round trips and Karmarkar-Karp against a reference implementation."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from countrymart.llm import batches, queries
from countrymart.llm.packing import (
    karmarkar_karp_partition,
    pack_sequences,
    plan_windows,
)
from countrymart.llm.tokenizing import Encoder
from tests.llm.made_up import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)
from tests.support import get_physical_plan, read_rows, settings

# Defined at module level because an Arrow memory pool must outlive all of its buffers.
DEFAULT_MEMORY_POOL = pa.default_memory_pool()
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(DEFAULT_MEMORY_POOL)


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_karmarkar_karp(sizes, num_parts):
    partitions = [[0] * (num_parts - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return partitions[0]


@pytest.mark.parametrize("parts", [1, 2, 3, 17, 60])
def test_karmarkar_karp_matches_reference(parts):
    sizes = random.Random(parts).sample(range(1, 10**9), 50)
    subsets = karmarkar_karp_partition(sizes, parts)
    assert sorted(index for subset in subsets for index in subset) == list(
        range(len(sizes))
    )
    sums = sorted(sum(sizes[index] for index in subset) for subset in subsets)
    assert sums == [total for total in reference_karmarkar_karp(sizes, parts) if total]


def test_adds_windows_before_splitting_documents():
    windows = plan_windows([6, 6, 6, 6, 6], capacity=10, most_padding=0.9)
    assert [[segment.length for segment in window] for window in windows] == [[6]] * 5


def test_assigns_overflow_to_least_loaded_windows():
    windows = plan_windows([7, 7, 6, 5, 4], capacity=10, most_padding=0.0)
    assert sorted(
        sorted(segment.length for segment in window) for window in windows
    ) == [[1, 1, 7], [4, 6], [5, 5]]


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), max_size=120), st.sampled_from([0.0, 0.015, 0.3]))
def test_assigns_each_token_once_within_window_capacity(lengths, max_padding):
    windows = plan_windows(lengths, 64, max_padding)
    assert all(
        0 < sum(segment.length for segment in window) <= 64 for window in windows
    )
    token_positions = [
        (doc, start + i)
        for window in windows
        for doc, start, length in window
        for i in range(length)
    ]
    assert sorted(token_positions) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]


@pytest.mark.parametrize(
    "lengths", [[1100] * 900, [30] * 20_000, [2047] * 300 + [3] * 50], ids=len
)
def test_padding_stays_low_for_pathological_lengths(lengths):
    assert sum(lengths) >= 0.98 * 2048 * len(plan_windows(lengths, 2048, 0.015))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    rng = random.Random(6)
    fragments = [
        *"aBΣİ1'.\u0301 \t\n\x0b\x1c\x85\u00a0\u2003🌟",
        "'s",
        "<|endoftext|>",
        "the ",
        "ǰ",
        "\r\n",
    ]
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), cached_words=300
    )
    for _ in range(4):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == encode_texts(texts, name)


def test_encoding_peak_arrow_memory_is_below_twice_input_size():
    encoder = Encoder(Path(get_tokenizer_path()).read_text("utf-8"))
    text = generate_text("repeated", 1000)
    texts = pa.array([text] * 3000)
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        ids, offsets = encoder.encode(texts)
    finally:
        pa.set_memory_pool(DEFAULT_MEMORY_POOL)
    assert TRACKING_MEMORY_POOL.max_memory() < 2 * texts.nbytes
    (expected_ids,) = encode_texts([text])
    assert np.array_equal(ids, np.tile(expected_ids, 3000)) and np.array_equal(
        offsets, np.arange(3001) * len(expected_ids)
    )


def test_incremental_encoding_matches_tokenizer():
    encoder = Encoder(Path(get_tokenizer_path()).read_text("utf-8"))
    texts = [f"word{i} and word{i // 2}" for i in range(600)]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == encode_texts(texts)


def test_sequences_are_independent_of_arrow_batch_size(spark):
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS + [(i, generate_text(i, 10 * i)) for i in range(20)]
    ).coalesce(1)
    single_batch_sequences = pack_sequences(docs_df, get_tokenizer_path(), 1).collect()
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1k"}):
        assert (
            pack_sequences(docs_df, get_tokenizer_path(), 1).collect()
            == single_batch_sequences
        )


@pytest.mark.parametrize("batch_rows", [1, 3, 10])
def test_rebatching_respects_byte_and_row_limits(batch_rows):
    expected_batches = [
        ["ab", None, "cd"],
        ["e"],
        ["too long"],
        ["", "", None],
        ["", ""],
    ]
    table = pa.table({"text": [text for batch in expected_batches for text in batch]})
    assert [
        batch["text"].to_pylist()
        for batch in batches.rebatch_by_text_bytes(table.to_batches(batch_rows), 4, 4)
    ] == expected_batches


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = EDGE_CASE_DOCUMENTS + [(i, generate_text(i, 10 * i)) for i in range(20)]
    with settings(spark, LARGE_CORPUS_SETTINGS):
        sequences = pack_sequences(
            documents(spark, rows), get_tokenizer_path(), 1, capacity=128, pad_id=7
        ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    unpacked_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        *offsets, num_tokens = accumulate(
            (segment.length for segment in sequence.pieces), initial=0
        )
        assert [segment.offset for segment in sequence.pieces] == offsets
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (128 - num_tokens)
        )
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            unpacked_tokens.update(
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            )
    doc_ids, texts = zip(*rows)
    assert unpacked_tokens == Counter(
        (doc_id, len(ids) + 1, *entry)
        for doc_id, ids in zip(doc_ids, encode_texts(texts))
        for entry in enumerate([*ids, 1])
    )


@pytest.mark.parametrize(("count", "padded"), [(3, 16), (4, 4)])
def test_pads_sequence_unless_length_is_power_of_two(spark, count, padded):
    docs_df = documents(spark, [(i, "") for i in range(count)]).coalesce(1)
    (sequence,) = pack_sequences(
        docs_df, get_tokenizer_path(), 1, capacity=16
    ).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [1] * count + [0] * (
        padded - count
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, []), get_tokenizer_path(), 1).collect() == []


def test_query_packs_efficiently_without_shuffle(spark, medium_data):
    docs = read_rows(medium_data, "documents")
    token_ids_by_doc = {
        doc["doc_id"]: [*ids, 1]
        for doc, ids in zip(docs, encode_texts(doc["text"] for doc in docs))
    }
    packed_df = queries.pack_documents(spark, medium_data)
    sequence_lengths = Counter()
    next_start = defaultdict(int)
    for segment in sorted(packed_df.collect()):
        expected_ids = np.array(
            token_ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert (segment.start, segment.ids_crc32) == (
            next_start[segment.doc_id],
            zlib.crc32(expected_ids),
        )
        next_start[segment.doc_id] += segment.length
        sequence_lengths[segment.sequence_id] += segment.length
    assert next_start == {doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() >= 0.985 * 2048 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(packed_df)
