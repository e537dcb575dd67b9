"""Task-level kernels for the Jaccard join: MinHash signatures, candidate pruning and exact verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from countrymart.llm.batches import (
    EncodedWords,
    sizes_to_offsets,
    mix_hashes,
    slice_by_size,
)

SIGNATURE_DTYPE = np.dtype("<u2")

# Texts are shingled in chunks of this size.
CHUNK_BYTES = 2 << 20

_SHINGLES_IN_CACHE = 1 << 15
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSearchConfig:
    """Similarity threshold and MinHash LSH search parameters.

    With the defaults, a pair exactly at the threshold shares no band with probability about 3e-6, and is
    falsely pruned with similar probability. Both false negative rates drop sharply as similarity increases.

    Each bucket is processed in tiles of two blocks, each limited to roughly ``block_texts`` texts and
    ``block_shingles`` shingles. These limits bound task memory and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    values_per_look: int = 32
    tolerance: float = 1e-6
    block_texts: int = 256
    block_shingles: int = 500_000

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def chance_of_reaching(self, matches: int, num_compared: int) -> float:
        """Return the posterior probability, under a uniform prior, that the similarity meets the threshold.

        The posterior is a beta distribution, whose upper tail equals the lower tail of a binomial.
        """
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    def looks(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning stage."""
        bounds = [*range(0, self.values, self.values_per_look), self.values]
        return [
            (
                slice(start, stop),
                sum(
                    self.chance_of_reaching(m, stop) < self.tolerance
                    for m in range(stop)
                ),
            )
            for start, stop in pairwise(bounds)
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is one shingle."""
    words = EncodedWords.split(texts)
    hashes = words.window_hashes(width)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        shingles = np.sort(hashes[start : min(max(stop - width + 1, start + 1), stop)])
        shingle_sets.append(shingles[_first_occurrence_mask(shingles)])
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Compute one MinHash signature per set, using the low bits of its minimum under each permutation."""
    multipliers = (
        mix_hashes(mix_hashes(np.arange(1, num_perm + 1, dtype=np.uint64))).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(shingle_sets), num_perm), SIGNATURE_DTYPE)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    non_empty_rows = np.flatnonzero(sizes)
    for span in slice_by_size(sizes[non_empty_rows], _SHINGLES_IN_CACHE):
        rows = non_empty_rows[span]
        elements = np.concatenate([shingle_sets[row] for row in rows]).astype(np.uint32)
        starts = sizes_to_offsets(sizes[rows])[:-1]
        signatures[rows] = np.transpose(
            [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
        )
    return signatures


def filter_candidate_pairs(
    signatures: np.ndarray,
    pair_mask: np.ndarray,
    band: int,
    band_size: int,
    stages: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in ``pair_mask`` that share no band before ``band`` and pass every pruning stage.

    Pairs that collide in an earlier band are handled there, so each pair is verified only once.
    """
    band_keys = np.zeros((band, len(signatures)), np.uint64)
    for offset in range(band_size if band else 0):
        band_keys = mix_hashes(
            band_keys + signatures[:, offset : band * band_size : band_size].T
        )
    left, right = np.nonzero(
        pair_mask & ~(band_keys[:, :, None] == band_keys[:, None, :]).any(axis=0)
    )
    matches = np.zeros(len(left), np.int64)
    for span, min_matches in stages:
        if not len(left):
            break
        matches += (signatures[left, span] == signatures[right, span]).sum(axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def compute_exact_jaccard(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of non-empty sets using incidence matrix products."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    elements = np.concatenate(shingle_sets)
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    order = elements.argsort(kind="stable")
    is_first = _first_occurrence_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_ids = set_ids[order][is_shared]
    intersection_sizes = np.zeros(len(left), np.int64)
    block_width = _MAX_MATRIX_CELLS // len(shingle_sets)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, block_width):
        span = slice(*np.searchsorted(columns, (start, start + block_width)))
        incidence = np.zeros(
            (len(shingle_sets), columns[span][-1] - start + 1), np.float32
        )
        incidence[set_ids[span], columns[span] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def majority(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the elements present in more than half of the sets."""
    elements, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return elements[2 * counts > len(shingle_sets)]


def distance(own: np.ndarray, other: np.ndarray) -> float:
    """Return the Jaccard distance between two sets. At least one must be non-empty."""
    intersection_size = len(np.intersect1d(own, other, assume_unique=True))
    return 1 - intersection_size / (len(own) + len(other) - intersection_size)


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node id in its connected component."""
    labels = np.arange(count)
    while not np.array_equal(labels[left], labels[right]):
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first
