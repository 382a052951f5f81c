"""Word shingling, circulant MinHash signatures and exact Jaccard similarity checks.

The signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (2022).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache
from typing import TypeVar

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pedalpulse.llm.text import HASH_MULTIPLIER, hash_shingles

Count = TypeVar("Count")

# Shingles are hashed to this many positions, which is the length of both permutations.
UNIVERSE_SIZE = 1 << 20

_SHINGLES_PER_BATCH = 1_024


@dataclass(frozen=True)
class MinHashSimilarity:
    """Near-duplicate criteria and the LSH banding used to find candidate pairs."""

    shingle_words: int = 5
    threshold: float = 0.8
    """The minimum Jaccard similarity between the shingle sets of near duplicates."""
    rows_per_band: int = 5
    miss_rate: float = 1e-6
    """The maximum probability that two texts exactly at the threshold share no band."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``miss_rate``."""
        band_miss_rate = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, intersection_size: Count, union_size: Count) -> Count:
        """Check whether Jaccard similarity meets the threshold. Accepts ints, arrays or columns."""
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        return intersection_size * denominator >= union_size * numerator

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in the ASCII-lowercased text.

        A text shorter than ``shingle_words`` has one shingle, and a text without words has none.
        """
        words = text.lower().split()
        hashes = np.sort(
            hash_shingles(words, max(1, min(self.shingle_words, len(words))))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the C-MinHash signature of a shingle set.

        Each value is the minimum under an initial permutation followed by one shift of a second.
        """
        initial_permutation, shifts = _generate_permutations(
            self.seed, self.bands * self.rows_per_band
        )
        positions = initial_permutation[shingles % UNIVERSE_SIZE]
        min_hashes = np.full(shifts.shape[1], UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            batch = shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, batch.min(axis=0), out=min_hashes)
        return min_hashes

    def sketch(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return a text's shingle count and the 64-bit LSH bucket for each band."""
        shingles = self.shingles(text)
        buckets = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in (
            self.signature(shingles).astype(np.uint64).reshape(self.rows_per_band, -1)
        ):
            buckets = (buckets ^ row) * HASH_MULTIPLIER
            buckets ^= buckets >> np.uint64(32)
        return len(shingles), buckets.view(np.int64)

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether two texts are near duplicates by exact Jaccard similarity."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size > 0 and self.reached(
            intersection_size, len(left) + len(right) - intersection_size
        )

    def holds_between(self, texts: list[bytes], count: int) -> np.ndarray:
        """Return a near-duplicate mask comparing the first ``count`` texts with all ``texts``."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        text_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
        _, shingle_ids, doc_frequency = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_frequency[shingle_ids] > 1
        text_ids = text_ids[is_shared]
        shingle_ids = ((doc_frequency > 1).cumsum() - 1)[shingle_ids[is_shared]]

        intersection_sizes = np.zeros((count, len(shingle_sets)), np.int64)
        for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
            in_batch = (shingle_ids >= start) & (
                shingle_ids < start + _SHINGLES_PER_BATCH
            )
            incidence = np.zeros((len(shingle_sets), _SHINGLES_PER_BATCH), np.float32)
            incidence[text_ids[in_batch], shingle_ids[in_batch] - start] = 1
            intersection_sizes += (incidence[:count] @ incidence.T).astype(np.int64)
        return (intersection_sizes > 0) & self.reached(
            intersection_sizes, sizes[:count, None] + sizes - intersection_sizes
        )


@lru_cache(maxsize=2)
def _generate_permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and, per position, ``length`` circulant shifts of the second.

    Each position's shifts are contiguous in memory, so the table is a zero-copy view.
    """
    rng = np.random.default_rng(seed)
    first, second = (rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2))
    return first, sliding_window_view(
        np.concatenate([second, second[: length - 1]]), length
    )
