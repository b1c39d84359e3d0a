"""Per-text and per-tile routines for the Jaccard join: shingling, MinHash signatures, pruning and exact similarity."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import xxhash

from safetylake.llm.documents import split_words

VALUE_BYTES = 2

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1_024
_MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_size`` words.

    A shorter text produces a single shingle. If it has no words, the raw text is hashed instead.
    """
    words = split_words(text) or [text.encode()]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(min(shingle_size, len(words))):
        shingles = (
            shingles * _ODD_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        )
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches among ``n_compared`` values for P(similarity >= threshold) to reach ``tolerance``.

    Under a uniform prior the posterior after m matches in n values is Beta(m + 1, n - m + 1), and its mass above
    t is the probability that a Binomial(n + 1, t) variable is at most m.
    """
    trials = n_compared + 1
    terms = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(n_compared)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(terms)) if posterior >= tolerance),
        n_compared,
    )


class BayesianMinHash:
    """Computes signatures of ``bands`` x ``band_rows`` MinHash values and uses them to prune candidate pairs.

    A signature stores 16 bits of each minimum. Hash collisions can cause false positives, but never drop a pair.
    """

    def __init__(
        self,
        threshold: float,
        bands: int,
        band_rows: int,
        values_per_look: int,
        tolerance: float,
    ) -> None:
        rng = np.random.default_rng(0)
        n_hashes = bands * band_rows
        self._permutations = (
            rng.integers(1 << 32, size=(n_hashes, 1), dtype=np.uint32) | 1
        )
        self._band_mixers = rng.integers(1 << 64, size=band_rows, dtype=np.uint64) | 1
        batches = (
            slice(start, min(start + values_per_look, n_hashes))
            for start in range(0, n_hashes, values_per_look)
        )
        self._looks = [
            (batch, min_required_matches(batch.stop, threshold, tolerance))
            for batch in batches
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        hashes = (shingles >> 32).astype(np.uint32) | 1
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.min(
            [(self._permutations * batch).min(axis=1) for batch in batches], axis=0
        )
        return (min_hashes >> 1).astype(np.uint16).tobytes()

    def survivors(
        self, signatures: Sequence[bytes], eligible: np.ndarray, band: int
    ) -> np.ndarray:
        """Return a same-shape mask of the ``eligible`` pairs in an LSH bucket of ``band`` that need verification.

        Pairs that collide in an earlier band are handled by that band. The rest are compared in small batches of
        signature values and pruned as soon as they are too unlikely to reach the threshold.
        """
        values = np.frombuffer(b"".join(signatures), np.uint16).reshape(
            len(signatures), -1
        )
        prev_band_keys = (
            values.reshape(len(values), -1, len(self._band_mixers))[:, :band]
            @ self._band_mixers
        ).T
        left, right = np.nonzero(
            eligible
            & ~(prev_band_keys[:, :, None] == prev_band_keys[:, None, :]).any(axis=0)
        )
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in self._looks if len(left) else ():
            matches += np.count_nonzero(
                values[left, batch] == values[right, batch], axis=1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        candidate_mask = np.zeros_like(eligible)
        candidate_mask[left, right] = True
        return candidate_mask


def jaccard_matrix(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities for a tile by multiplying slices of its incidence matrix."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, columns, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    n_shared = int(is_shared.sum())
    slice_width = _MAX_MATRIX_CELLS // len(shingle_sets)
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, n_shared, slice_width):
        in_slice = (columns >= start) & (columns < start + slice_width)
        incidence = np.zeros(
            (len(shingle_sets), min(slice_width, n_shared - start)), np.float32
        )
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
