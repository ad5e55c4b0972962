"""MinHash signatures with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import lengths_to_offsets
from shelfcast.llm.tiles import PairPredicate
from shelfcast.llm.words import NON_SPACE, Words, distinct_per_text, ngram_hashes, mix64

BAND_HASHES = 6
BATCH_HASHES = 32

_SHINGLES_PER_BATCH = 256
_POSTERIOR_GRID = 20_000


class MinHash:
    """Estimates the Jaccard similarity of word shingles, storing one byte per MinHash value.

    A pair at ``threshold`` shares no LSH band with probability at most ``miss_probability``. It is
    pruned only when its posterior probability of reaching the threshold drops below
    ``miss_probability`` divided by the number of batches in the sequential test.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-6,
    ) -> None:
        if not (
            0.5 <= threshold < 1 and 0 < miss_probability < 1 and shingle_words >= 1
        ):
            raise ValueError(
                "need 0.5 <= threshold < 1, 0 < miss_probability < 1 and shingle_words >= 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(threshold**BAND_HASHES))
        )
        n_batches = math.ceil(self.bands * BAND_HASHES / BATCH_HASHES)
        self.size = n_batches * BATCH_HASHES
        self.fewest_matches = [
            fewest_matches(n_compared, threshold, miss_probability / n_batches)
            for n_compared in range(BATCH_HASHES, self.size + 1, BATCH_HASHES)
        ]
        self._multipliers = mix64(np.arange(1, self.size + 1)).astype(np.uint32) | 1

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return sorted distinct shingle hashes per text. Short non-blank texts get one shingle."""
        words = Words.of(texts, NON_SPACE)
        padded, positions = words.spaced(self.shingle_words - 1)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        is_start = np.arange(len(positions)) < np.repeat(
            words.offsets[:-1] + counts, words.counts
        )
        shingles = ngram_hashes(padded, self.shingle_words)[positions[is_start]]
        shingles, offsets = distinct_per_text(shingles, lengths_to_offsets(counts))
        return np.split(shingles, offsets[1:-1])

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute one signature byte per permutation. Odd multipliers permute the 32-bit hashes."""
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.size, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_BATCH] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return mix64(min_hashes.astype(np.int64)).astype(np.uint8).tobytes()

    def plausible(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that prunes pairs with too few ``signature`` matches after each batch."""
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
        batches = signatures.reshape(len(rows), -1, BATCH_HASHES).swapaxes(0, 1).copy()

        def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            active = np.arange(len(left))
            matches = np.zeros(len(left), np.int64)
            for batch, min_matches in zip(batches, self.fewest_matches):
                is_equal = batch.take(left[active], axis=0) == batch.take(
                    right[active], axis=0
                )
                matches += is_equal.sum(axis=1, dtype=np.uint8)
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            return np.bincount(active, minlength=len(left)) > 0

        return predicate

    def verified(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that applies ``plausible``, then exact Jaccard on ``shingles``."""
        prefilter = self.plausible(rows)
        shingle_sets = [
            np.frombuffer(value.as_buffer(), np.int64) for value in rows["shingles"]
        ]

        def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = prefilter(left, right)
            candidates = zip(left[mask].tolist(), right[mask].tolist())
            mask[mask] = [
                self._reaches_threshold(shingle_sets[a], shingle_sets[b])
                for a, b in candidates
            ]
            return mask

        return predicate

    def _reaches_threshold(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        union = len(left) + len(right) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def fewest_matches(n_compared: int, threshold: float, probability: float) -> int:
    """Return the minimum matches out of ``n_compared`` bytes that a pair needs to avoid pruning.

    This is the count at which the posterior of similarity >= ``threshold`` reaches ``probability``.
    The prior is uniform, and the bytes of two different MinHash values collide 1 time in 256.
    """
    similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
    match_probability = similarity + (1 - similarity) / 256
    log_match = np.log(match_probability)
    log_mismatch = np.log1p(-match_probability)

    def compute_posterior(matches: int) -> float:
        log_likelihood = matches * log_match + (n_compared - matches) * log_mismatch
        return np.average(
            similarity >= threshold,
            weights=np.exp(log_likelihood - log_likelihood.max()),
        )

    return bisect_left(range(n_compared), probability, key=compute_posterior)
