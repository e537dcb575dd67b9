"""Split texts into passages and extract a fixed-length vector of surface features for each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countrymart.llm.batches import EncodedWords, sizes_to_offsets, mix_hashes

PASSAGE_WORDS = 64

_LENGTH_BUCKETS = 16
_CASE_BUCKETS = 8
_ENDING_BUCKETS = 128
_WORD_BUCKETS = 64
_REPEAT_WIDTHS = (2, 5)

NUM_FEATURES = (
    _LENGTH_BUCKETS
    + _CASE_BUCKETS
    + _ENDING_BUCKETS
    + _WORD_BUCKETS
    + 2 ** len(_REPEAT_WIDTHS)
    + 2
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of ``NUM_FEATURES`` features per passage, and the passage count of each text.

    Each text is split into equal passages of at most ``PASSAGE_WORDS`` words; null or empty text yields one
    empty passage. Features are normalized histograms of the passage's words by length, case, last character,
    hash, and whether they start an n-gram seen earlier in the text, followed by the passage and text lengths.
    """
    words = EncodedWords.split(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(passage_counts)), words.counts)
    pos = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        sizes_to_offsets(passage_counts)[text_ids]
        + pos * passage_counts[text_ids] // words.counts[text_ids]
    )
    n_rows = int(passage_counts.sum())
    passage_sizes = np.bincount(passage_ids, minlength=n_rows)

    def build_histogram(buckets: np.ndarray, width: int) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * width + buckets, minlength=n_rows * width
        ).reshape(n_rows, width)
        return np.sqrt(
            histogram / np.maximum(passage_sizes, 1)[:, None], dtype=np.float32
        )

    length, case, ending = (
        buckets[words.codes] for buckets in _word_shape_features(words.vocabulary)
    )
    repeats = sum(
        _flag_repeated_phrases(words.window_hashes(n), text_ids) << bit
        for bit, n in enumerate(_REPEAT_WIDTHS)
    )
    features = [
        build_histogram(length, _LENGTH_BUCKETS),
        build_histogram(case, _CASE_BUCKETS),
        build_histogram(ending, _ENDING_BUCKETS),
        build_histogram((words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS),
        build_histogram(repeats, 2 ** len(_REPEAT_WIDTHS)),
        np.log1p(
            np.column_stack([passage_sizes, np.repeat(words.counts, passage_counts)])
        )
        / np.log1p(PASSAGE_WORDS),
    ]
    return np.hstack(features, dtype=np.float32), passage_counts


def _word_shape_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket each word by length, case and last character. Letters share one ending bucket and digits another."""
    length = np.minimum(pc.utf8_length(vocabulary).to_numpy(), _LENGTH_BUCKETS) - 1
    case_checks = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title)
    case = sum(
        check(vocabulary).to_numpy(zero_copy_only=False) << bit
        for bit, check in enumerate(case_checks)
    )
    end_offsets = sizes_to_offsets(pc.binary_length(vocabulary).to_numpy())[1:]
    last_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)[
        end_offsets - 1
    ]
    endings = [
        "0" if c.isdigit() else "a" if c.isalpha() else c
        for c in map(chr, range(_ENDING_BUCKETS))
    ]
    return (
        length,
        case,
        np.array([*map(ord, endings), *[ord("a")] * (256 - _ENDING_BUCKETS)])[
            last_bytes
        ],
    )


def _flag_repeated_phrases(
    ngram_hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return 1 for each n-gram that occurred earlier in the same text, and 0 otherwise."""
    keys = ngram_hashes + mix_hashes(text_ids.astype(np.uint64))
    order = keys.argsort(kind="stable")
    is_repeat = np.zeros(len(keys), np.int64)
    is_repeat[order[1:]] = np.diff(keys[order]) == 0
    return is_repeat
