"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets, run_starts

# The golden-ratio constant and the two finalising multipliers of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64).view(np.int64)


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: a word-character flag and the offset to its lower-case form.

    The last entry applies to all higher code points.
    """

    in_word: np.ndarray
    to_lower: np.ndarray

    @classmethod
    def up_to(
        cls, max_code_point: int, is_word_char: Callable[[str], bool]
    ) -> Alphabet:
        characters = [chr(code) for code in range(max_code_point + 1)]
        return cls(
            np.array([is_word_char(char) for char in characters]),
            np.array(
                [ord(char.lower()[0]) - ord(char) for char in characters], np.int32
            ),
        )


# Everything but ASCII whitespace; only A-Z are lower-cased.
NON_SPACE = Alphabet.up_to(0x80, lambda char: char not in " \t\n\v\f\r")
# ASCII letters and digits and all non-ASCII characters; only A-Z are lower-cased.
NON_PUNCTUATION = Alphabet.up_to(
    0x80, lambda char: char.isalnum() or not char.isascii()
)
# Letters, marks and digits of any script, all lower-cased.
LETTERS_AND_DIGITS = Alphabet.up_to(
    0x20000, lambda char: unicodedata.category(char)[0] in "LMN"
)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts, and their offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    codes = np.frombuffer(joined, np.int32).astype(np.int64)
    return codes, lengths_to_offsets([len(text) + 1 for text in texts])


class Words:
    """The words in a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self, codes: np.ndarray, text_starts: np.ndarray, alphabet: Alphabet
    ) -> None:
        boundaries = np.flatnonzero(
            np.diff(alphabet.in_word.take(codes, mode="clip"), prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = text_starts
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

        # Polynomial rolling hash: prefix sums give the hash of any substring with one subtraction.
        terms = (codes + alphabet.to_lower.take(codes, mode="clip")).view(np.uint64)
        terms *= _powers(_BASE, len(codes))
        self._sums = lengths_to_offsets(terms.view(np.int64)).view(np.uint64)
        self._rewind = _powers(pow(_BASE, -1, 2**64), len(codes))[self.starts]
        self.hashes = self._hash_until(self.ends)

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: Alphabet) -> Words:
        return cls(*code_points(texts), alphabet)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def stems(self, length: int) -> np.ndarray:
        """Return a hash of each word's first ``length`` code points, distinct from word hashes."""
        return ~self._hash_until(np.minimum(self.ends, self.starts + length))

    def spaced(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with ``padding`` zeros around each text, and the new word positions."""
        gaps_before = np.repeat(np.arange(1, len(self.offsets)), self.counts)
        positions = np.arange(len(self.hashes)) + padding * gaps_before
        padded = np.zeros(len(self.hashes) + padding * (len(self.counts) + 1), np.int64)
        padded[positions] = self.hashes
        return padded, positions

    def _hash_until(self, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[self.starts]) * self._rewind
        return chain(mix64(polynomial.view(np.int64)), ends - self.starts)


def non_space_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every ``NON_SPACE`` word, and the word count of each text.

    Faster than ``Words`` because it reads eight bytes at a time and does not track word positions.
    The hashes are not compatible with those of ``Words``.
    """
    encoded = [text.encode() for text in texts]
    joined = b"\n".join([b"", *encoded, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    boundaries = np.flatnonzero(np.diff((codes == 32) | (codes - 9 < 5)))
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    blocks = np.ndarray(len(joined) - 7, "<i8", joined, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return chain(
            mix64(blocks[positions] & _BYTE_MASKS.take(remaining_bytes, mode="clip")),
            remaining_bytes,
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) >> 3
    block_offsets = lengths_to_offsets(n_extra_blocks)[:-1]
    word_indices = long_words.repeat(n_extra_blocks)
    byte_offsets = 8 * (
        np.arange(1, len(word_indices) + 1) - block_offsets.repeat(n_extra_blocks)
    )
    extra_hashes = mix64(
        hash_blocks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        )
    )
    hashes[long_words] += np.add.reduceat(extra_hashes, block_offsets)
    text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
    return hashes, np.diff(starts.searchsorted(text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(_MIXERS[0])
    bits = (bits ^ (bits >> 27)) * np.uint64(_MIXERS[1])
    return (bits ^ (bits >> 31)).view(np.int64)


def chain(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return (hashes.view(np.uint64) * np.uint64(_BASE)).view(np.int64) + next_hashes


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:count]
    for step in range(1, length):
        ngrams = chain(ngrams, hashes[step : step + count])
    return mix64(ngrams)


def distinct_per_text(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the keys within each text, and return them with their new offsets."""
    keys = keys.copy()
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    is_first = run_starts(keys)
    is_first[offsets[offsets < len(keys)]] = True
    unique_indices = np.flatnonzero(is_first)
    return keys[unique_indices], np.searchsorted(unique_indices, offsets)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
