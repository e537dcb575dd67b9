"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each document first fills as many full sequences as possible. The remainders of a group of documents are then
partitioned into windows of nearly equal token count by multiway differencing (Karmarkar and Karp, "The
Differencing Method of Set Partitioning", 1982), adding windows whenever one overflows. Once the padding limit
is reached, any remaining overflow is split off and redistributed to the emptier windows by differencing.

Each task packs its own input in bounded groups, so tokens are never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id, substring

from countrymart.llm.batches import sizes_to_offsets, rebatch_by_text_bytes
from countrymart.llm.tokenizing import Encoder
from countrymart.operators.joins import input_bytes

TOKEN_ID_BYTES = 4
SEQUENCE_SCHEMA = (
    "sequence_id bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

_CHUNK_BYTES = 8 << 20
_CHUNK_ROWS = 10_000
_WINDOWS_PER_GROUP = 400

# Each task ends with a partially filled sequence, so coalesce partitions smaller than this.
_MIN_TASK_BYTES = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    document: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    most_padding: float = 0.005,
) -> DataFrame:
    """Return one row per packed sequence, with a unique ``sequence_id``, ``token_ids`` and source ``pieces``.

    ``token_ids`` holds little-endian uint32 ids, right-padded to ``capacity`` unless the token count is a power
    of two. Each document is encoded as its token ids followed by ``eos_id``, and every token belongs to exactly
    one piece. Remainders are split further only to keep the padding ratio below roughly ``most_padding``.

    Null text is treated as empty and produces only ``eos_id``. All rows are packed, including duplicates and rows
    with a null ``doc_id``. Which documents share a sequence depends on input partitioning, but not on row order
    within a partition or on Arrow batch size, so task retries are deterministic.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
        num_sequences = 0
        for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            token_ids, offsets = tokenizer.value["encoder"].encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            windows = plan_windows(lengths.tolist(), capacity, most_padding)
            first_sequence_id = (chunk["task"][0].as_py() << 32) + num_sequences
            num_sequences += len(windows)
            yield pa.record_batch(
                {
                    "sequence_id": first_sequence_id + np.arange(len(windows)),
                    "token_ids": _build_token_id_array(
                        windows, token_ids, lengths, capacity, pad_id
                    ),
                    "pieces": _describe(windows, chunk["doc_id"], lengths),
                }
            )

    num_partitions = math.ceil(min(input_bytes(docs) / _MIN_TASK_BYTES, 2**31 - 1))
    texts = docs.select(col("doc_id").cast("bigint"), "text").coalesce(
        max(num_partitions, 1)
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "task", spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and slice of ``token_ids``."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "token_ids")
    start, length = (
        col(name).cast("int") * TOKEN_ID_BYTES for name in ("offset", "length")
    )
    return pieces.withColumn("token_ids", substring("token_ids", start + 1, length))


def plan_windows(
    lengths: Sequence[int], capacity: int, most_padding: float
) -> list[list[Piece]]:
    """Split documents of the given lengths into pieces and pack them into windows of up to ``capacity`` tokens."""
    windows, remainders = [], []
    for doc_index, length in enumerate(lengths):
        remainder_start = length - length % capacity
        windows += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, remainder_start, capacity)
        ]
        if remainder_start < length:
            remainders.append(
                Piece(doc_index, remainder_start, length - remainder_start)
            )
    num_groups = math.ceil(
        _count_window_tokens(remainders) / (capacity * _WINDOWS_PER_GROUP)
    )
    for group in range(num_groups):
        windows += _fill_windows(remainders[group::num_groups], capacity, most_padding)
    return windows


def karmarkar_karp_partition(sizes: Sequence[int], num_bins: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into at most ``num_bins`` bins with nearly equal sums.

    Each size starts as its own partial partition. The two most imbalanced partitions are repeatedly merged,
    pairing the largest bin of one with the smallest of the other, until one remains. A partial partition
    stores only its non-empty bins, in ascending order of sum, each identified by a representative index.
    """
    parents = np.arange(len(sizes))
    heap = [
        (-size, index, np.array([[size], [index]])) for index, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(left.shape[1] + right.shape[1] - num_bins, 0)
        if overlap:
            left[0, :overlap] += right[0, overlap - 1 :: -1]
            parents[right[1, overlap - 1 :: -1]] = left[1, :overlap]
        merged = np.concatenate((left, right[:, overlap:]), axis=1)
        merged = merged.take(merged[0].argsort(kind="stable"), axis=1)
        min_sum = int(merged[0, 0]) if merged.shape[1] == num_bins else 0
        heapq.heappush(heap, (min_sum - int(merged[0, -1]), tiebreaker, merged))
    while not np.array_equal(parents, parents[parents]):
        parents = parents[parents]
    bins: dict[int, list[int]] = {}
    for index, root in enumerate(parents.tolist()):
        bins.setdefault(root, []).append(index)
    return list(bins.values())


def _fill_windows(
    pieces: list[Piece], capacity: int, most_padding: float
) -> list[list[Piece]]:
    """Partition pieces into windows, increasing the window count while any window overflows.

    Some inputs cannot be packed tightly, such as pieces that are all just over half a window. At the padding
    limit, each overflowing window is trimmed and finalized, and its overflow is repartitioned with the rest.
    """
    groups, finalized = [[piece] for piece in pieces], []
    min_windows = math.ceil(_count_window_tokens(pieces) / capacity)
    extra = 0
    max_extra = math.floor(min_windows * most_padding)
    while True:
        bins = karmarkar_karp_partition(
            list(map(_count_window_tokens, groups)),
            min_windows + extra - len(finalized),
        )
        windows = [
            [piece for index in indices for piece in groups[index]] for indices in bins
        ]
        if max(map(_count_window_tokens, windows)) <= capacity:
            return finalized + windows
        if extra < max_extra:
            extra = min(2 * extra + 1, max_extra)
        else:
            trimmed = [_split_overflow(window, capacity) for window in windows]
            finalized += [window for window, overflow in trimmed if overflow]
            groups = [overflow or window for window, overflow in trimmed]


def _count_window_tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _split_overflow(
    window: list[Piece], capacity: int
) -> tuple[list[Piece], list[Piece]]:
    """Return the pieces that fit and the overflow. Shortest pieces go first to avoid splitting short documents."""
    packed, overflow, remaining = [], [], capacity
    for doc_index, start, length in sorted(window, key=lambda piece: piece.length):
        packed_length = min(length, remaining)
        remaining -= packed_length
        if packed_length:
            packed.append(Piece(doc_index, start, packed_length))
        if packed_length < length:
            overflow.append(
                Piece(doc_index, start + packed_length, length - packed_length)
            )
    return packed, overflow


def _build_token_id_array(
    windows: list[list[Piece]],
    token_ids: np.ndarray,
    lengths: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.Array:
    doc_offsets = sizes_to_offsets(lengths).tolist()
    bounds = sizes_to_offsets(
        [
            size if size.bit_count() == 1 else capacity
            for size in map(_count_window_tokens, windows)
        ]
    )
    padded = np.full(bounds[-1], pad_id, "<u4")
    for offset, window in zip(bounds.tolist(), windows):
        for doc_index, start, length in window:
            padded[offset : offset + length] = token_ids[
                doc_offsets[doc_index] + start :
            ][:length]
            offset += length
    buffers = [
        None,
        pa.py_buffer((bounds * TOKEN_ID_BYTES).astype(np.int32)),
        pa.py_buffer(padded),
    ]
    return pa.Array.from_buffers(pa.binary(), len(windows), buffers)


def _describe(
    windows: list[list[Piece]], doc_ids: pa.Array, doc_tokens: np.ndarray
) -> pa.Array:
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_counts = [len(window) for window in windows]
    list_offsets = sizes_to_offsets(piece_counts)
    token_offsets = sizes_to_offsets(lengths)
    offsets = token_offsets[:-1] - np.repeat(
        token_offsets[list_offsets[:-1]], piece_counts
    )
    fields = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        offsets,
    ]
    pieces = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), pieces)
