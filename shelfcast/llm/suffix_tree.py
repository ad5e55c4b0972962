"""Task-local subtrees of a probabilistic suffix tree, stored level by level.

Counts are lists of columns: the context words (nearest first), the next token, and its frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from shelfcast.llm.batches import lengths_to_offsets, run_starts
from shelfcast.llm.words import non_space_hashes

# Hash of the end-of-text token, also used to pad contexts at the start of a text.
END = 0
# Hash of the empty context.
ROOT = 1
# Additive smoothing constant, applied to every known token and to one out-of-vocabulary token.
PSEUDO_COUNT = 0.1

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def tokenize(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with ``END`` appended to each text, and the token count per text."""
    hashes, lengths = non_space_hashes(texts)
    return np.insert(hashes, lengths.cumsum(), END), lengths + 1


def get_preceding_tokens(
    tokens: np.ndarray, lengths: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the ``depth`` tokens before each token in its text, nearest first."""
    columns = [tokens]
    text_starts = lengths_to_offsets(lengths)[:-1]
    for _ in range(depth):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][text_starts] = END
    return columns[1:]


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the given word columns into one hash per row."""
    hashes = np.full(len(columns[0]), ROOT, np.uint64)
    high_bits = np.empty_like(hashes)
    for column in columns:
        hashes += column.view(np.uint64)
        hashes *= _MULTIPLIER
        hashes ^= np.right_shift(hashes, 32, out=high_bits)
    return hashes.view(np.int64)


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort the keys, ignoring their low bits, which hold the row indices during the sort."""
    index_mask = 2 ** len(keys).bit_length() - 1
    packed = keys & ~index_mask
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= index_mask
    return packed


def aggregate_counts(counts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the counts by context and token."""
    *words, frequencies = counts
    order, starts = _group_by_hash(hash_rows(words))
    rows = order.take(starts)
    totals = np.diff(
        lengths_to_offsets(frequencies.take(order)).take(starts),
        append=frequencies.sum(),
    )
    return [*(column.take(rows) for column in words), totals]


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the start offset of each run of equal hashes."""
    order = approximate_argsort(hashes)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(sorted_hashes.argsort(kind="stable"))
        sorted_hashes = hashes.take(order)
    return order, np.flatnonzero(run_starts(sorted_hashes))


def filter_frequent_contexts(
    counts: Sequence[np.ndarray], min_count: int
) -> list[np.ndarray]:
    """Drop contexts that occur fewer than ``min_count`` times, since they cannot be retained."""
    order, starts = _group_by_hash(hash_rows(counts[:-2]))
    boundaries = np.append(starts, len(order))
    totals = np.diff(lengths_to_offsets(counts[-1].take(order)).take(boundaries))
    rows = order.compress((totals >= min_count).repeat(np.diff(boundaries)))
    return [column.take(rows) for column in counts]


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation: each context mixes its own counts with its suffix's distribution.

    The suffix's weight is ``strength`` times the number of distinct tokens seen after the context.
    ``total`` is the corpus token count and ``variety`` is the vocabulary size.
    """

    total: int
    variety: int
    strength: float

    def unigram(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        denominator = self.total - left_out + PSEUDO_COUNT * (self.variety + 1)
        return (counts - left_out + PSEUDO_COUNT) / denominator


class ContextLevel:
    """A set of contexts of equal depth, with their complete counts. An entry is one count row."""

    def __init__(self, counts: Sequence[np.ndarray], strength: float) -> None:
        *context, _, self._seen = counts
        self.owners, unique_hashes = pd.factorize(hash_rows(context))
        self.totals = np.bincount(self.owners, self._seen)
        self._priors = strength * np.bincount(self.owners)
        self._contexts = pd.Index(unique_hashes)
        self._entries = pd.Index(hash_rows(counts[:-1]))

    def contexts_of(self, context: Sequence[np.ndarray]) -> np.ndarray:
        """Return the index of each context, or -1 if it is not in this level."""
        return self._contexts.get_indexer(hash_rows(context))

    def entries_of(
        self, context: Sequence[np.ndarray], tokens: np.ndarray
    ) -> np.ndarray:
        return self._entries.get_indexer(hash_rows([*context, tokens]))

    def chances(self, suffix_probs: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return each entry's interpolated probability, with ``left_out`` occurrences held out."""
        priors = self._priors[self.owners]
        totals = self.totals[self.owners]
        return (self._seen - left_out + priors * suffix_probs) / (
            totals - left_out + priors
        )

    def divergences(self, ratios: np.ndarray) -> np.ndarray:
        """Return each context's mean log ratio, weighted by next-token frequency."""
        return np.bincount(self.owners, self._seen * np.log(ratios)) / self.totals

    def unseen_ratios(self) -> np.ndarray:
        """Return each context's backoff weight, applied to tokens never seen after it."""
        return self._priors / (self.totals + self._priors)


def select_retained_entries(
    levels: Sequence[Sequence[np.ndarray]],
    unigrams: np.ndarray,
    smoothing: Smoothing,
    min_count: int,
    min_divergence: float,
) -> list[np.ndarray]:
    """Return a mask per depth that selects the entries of divergent contexts and their suffixes.

    ``unigrams`` holds the corpus frequency of the token of each first-level entry.
    """
    tree = [ContextLevel(counts, smoothing.strength) for counts in levels]
    probs = smoothing.unigram(unigrams, left_out=1)
    retained = []
    for depth, (level, (*context, tokens, _)) in enumerate(zip(tree, levels)):
        suffix_probs = (
            probs[tree[depth - 1].entries_of(context[:-1], tokens)] if depth else probs
        )
        probs = level.chances(suffix_probs, left_out=1)
        diverges = level.divergences(probs / suffix_probs) >= min_divergence
        retained.append(diverges & (level.totals >= min_count))
    for depth in range(len(tree) - 1, 0, -1):
        entry_mask = retained[depth][tree[depth].owners]
        suffixes = tree[depth - 1].contexts_of(
            [words[entry_mask] for words in levels[depth][:depth]]
        )
        retained[depth - 1][suffixes] = True
    return [context_mask[level.owners] for context_mask, level in zip(retained, tree)]


class RetainedContexts:
    """Retained contexts, with their log10 probability ratios relative to their suffixes."""

    def __init__(
        self,
        levels: Sequence[Sequence[np.ndarray]],
        unigrams: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        tree = [ContextLevel(counts, smoothing.strength) for counts in levels]
        probs = smoothing.unigram(unigrams)
        self._steps = []
        for depth, (level, (*context, tokens, _)) in enumerate(zip(tree, levels)):
            suffix_probs = (
                probs[tree[depth - 1].entries_of(context[:-1], tokens)]
                if depth
                else probs
            )
            probs = level.chances(suffix_probs)
            self._steps.append(
                (level, np.log10(probs / suffix_probs), np.log10(level.unseen_ratios()))
            )

    def gains(self, context: Sequence[np.ndarray], tokens: np.ndarray) -> np.ndarray:
        """Return each token's gain in log10 probability from its longest retained context."""
        gains, rows = np.zeros(len(tokens)), np.arange(len(tokens))
        for depth, (level, seen_gains, backoff_gains) in enumerate(self._steps, 1):
            context_ids = level.contexts_of([words[rows] for words in context[:depth]])
            rows, level_gains = (
                rows[context_ids >= 0],
                backoff_gains[context_ids[context_ids >= 0]],
            )
            entry_ids = level.entries_of(
                [words[rows] for words in context[:depth]], tokens[rows]
            )
            level_gains[entry_ids >= 0] = seen_gains[entry_ids[entry_ids >= 0]]
            gains[rows] += level_gains
        return gains
