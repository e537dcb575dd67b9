"""Helpers for processing Arrow text batches within a task, with bounded memory and no per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start``, ``start + 1``, ... of every run."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` bytes of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows like :func:`split_text_batches`, but independently of the input batch boundaries.

    A batch also ends after every ``max_rows`` input rows, which caps the row count when texts are short.
    """
    pending, pending_bytes, rows_seen = [], 0, 0
    for batch in batches:
        start = 0
        for row_index, size in enumerate(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().tolist()
        ):
            if rows_seen and (
                pending_bytes + size > max_bytes or rows_seen % max_rows == 0
            ):
                output_batch = pa.concat_batches([*pending, batch[start:row_index]])
                pending, pending_bytes, start = [], 0, row_index
                yield output_batch
            pending_bytes = pending_bytes + size
            rows_seen = rows_seen + 1
        pending.append(batch[start:])
    if rows_seen:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal ``key_columns``, which must be numeric and non-null."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch]) if pending else batch
            key_changed = np.any(
                [np.diff(combined[name].to_numpy()) != 0 for name in key_columns],
                axis=0,
            )
            starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
            yield from (
                combined.slice(start, stop - start) for start, stop in pairwise(starts)
            )
            pending = [combined.slice(starts[-1])]
    yield from pending


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function that diffuses the bits of 64-bit values."""
    mixed = hashes * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


@dataclass(frozen=True)
class EncodedWords:
    """Words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``. Text i starts at ``offsets[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        if not non_empty.all():
            tokens = tokens.filter(non_empty)
            offsets = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each lowercased word."""
        lowercase_vocab = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab),
            np.uint64,
            len(lowercase_vocab),
        )[self.codes]

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the sliding window of ``width`` words starting at each word, truncated at the end of its text."""
        padding_offsets = np.repeat(
            np.arange(len(self.counts)) * (width - 1), self.counts
        )
        positions = np.arange(len(self.codes)) + padding_offsets
        padded = np.zeros(
            len(self.codes) + (len(self.counts) + 1) * (width - 1), np.uint64
        )
        padded[positions] = self.hashes
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            windows = mix_hashes(windows + padded[offset : offset + len(windows)])
        return windows[positions]
