"""Dense features for toxicity prediction and the lexicon used to compute them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from shelfcast.llm.batches import count_per_segment, lengths_to_offsets
from shelfcast.llm.words import LETTERS_AND_DIGITS, Words, chain, code_points

# Common English insults and profanity. Corpus-specific terms are learned from labelled documents.
SEED_WORDS = """
    asshole bastard bitch dumb dumbass fuck fucking idiot idiots imbecile jerk loser moron
    pathetic scum scumbag shit stupid worthless"""
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu toi ton vous votre t\u00fa usted eres"
# Leetspeak substitutions, as in "id1ot", mapped to the letters they replace.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

# Stems are proper prefixes, so a short harmless word does not inherit a matching stem's score.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# A text gives a term one vote per distinct matching word, up to this cap. Several forms of one
# stem rarely co-occur by chance, so a whole word family can be learned from a few labels.
MAX_VOTES = 3
# Word strength ranges from 0 (equally common in clean documents) to 1 (only in toxic documents).
STRENGTH_THRESHOLDS = (0.45, 0.58, 0.7, 0.85)
# Pseudo-count that smooths a term's share of toxic votes towards the average toxicity.
PRIOR_VOTES = 2
FEATURES = (
    *(f"lexicon_density_{threshold}" for threshold in STRENGTH_THRESHOLDS),
    "second_person_density",
    "addressed_density",
    "peak_hits",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "lookalike_rate",
    "stretch_rate",
)

_PROXIMITY_WORDS = 5
# Sliding window size for peak hits at the highest threshold; detects toxic passages in long texts.
_PEAK_WORDS = 100
# Added to density denominators so that one hit in a short text does not produce an extreme value.
_DAMPING_WORDS = 30
_SEED_HASHES = Words.of([SEED_WORDS], LETTERS_AND_DIGITS).hashes
_SECOND_PERSON_HASHES = Words.of([SECOND_PERSON], LETTERS_AND_DIGITS).hashes
_LOOKALIKE_TABLE = np.array(
    [ord(LOOKALIKES.get(chr(code), "\0")) for code in range(129)], np.uint8
)


class NormalisedTexts:
    """Tokenised texts with look-alike characters replaced by the corresponding letters."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes, text_starts = code_points(texts)
        self.in_word = LETTERS_AND_DIGITS.in_word.take(self.codes, mode="clip")
        self.letters = self.in_word & (self.codes > ord("9"))
        self.lookalikes = _LOOKALIKE_TABLE.take(self.codes, mode="clip") > 0
        self.lookalikes &= np.roll(self.letters, 1) & np.roll(self.letters, -1)
        self.codes[self.lookalikes] = _LOOKALIKE_TABLE[self.codes[self.lookalikes]]
        self.words = Words(self.codes, text_starts, LETTERS_AND_DIGITS)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and term hashes for whole words, then for each stem length."""
        words = self.words
        yield np.arange(len(words.hashes)), words.hashes
        for length in STEM_LENGTHS:
            positions = np.flatnonzero(words.ends - words.starts > length)
            yield positions, words.stems(length)[positions]

    def votes(
        self, positions: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote count and first-occurrence flag of each word's (term, text) pair."""
        text_ids = self.words.owners_of(positions)
        term_text_keys = pd.Index(chain(terms, text_ids))
        group_ids, _ = term_text_keys.factorize()
        is_new_form = ~pd.Index(
            chain(self.words.hashes[positions], text_ids)
        ).duplicated()
        form_counts = np.bincount(group_ids[is_new_form])
        return (
            np.minimum(form_counts, MAX_VOTES)[group_ids],
            ~term_text_keys.duplicated(),
        )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their vote counts from toxic and clean training texts."""

    terms: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def features(
        self, texts: Sequence[str], labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute one row of ``FEATURES`` per text.

        Pass ``labels`` for training texts to exclude each text's own votes (leave-one-out). This
        prevents target leakage, so the trees train on features like those of unseen texts.
        """
        normalised = NormalisedTexts(texts)
        words, codes = normalised.words, normalised.codes
        strength = self._strength(normalised, labels)
        damped_counts = words.counts + _DAMPING_WORDS
        hits = [strength >= threshold for threshold in STRENGTH_THRESHOLDS]
        second_person = np.isin(words.hashes, _SECOND_PERSON_HASHES)
        word_masks = (
            *hits,
            second_person,
            _filter_near_targets(hits[1], second_person, words),
        )
        char_masks = (
            LETTERS_AND_DIGITS.to_lower.take(codes, mode="clip") != 0,
            ~normalised.in_word & (codes > ord(" ")),
            (codes == ord("!")) | (codes == ord("?")),
            normalised.lookalikes,
            normalised.letters
            & (codes == np.roll(codes, 1))
            & (codes == np.roll(codes, 2)),
        )
        starts = words.text_starts
        return np.column_stack(
            [
                *(
                    count_per_segment(mask, words.offsets) / damped_counts
                    for mask in word_masks
                ),
                _count_peak_hits(hits[-1], words),
                *(
                    count_per_segment(mask, starts) / np.diff(starts)
                    for mask in char_masks
                ),
            ]
        )

    def _strength(
        self, normalised: NormalisedTexts, labels: np.ndarray | None
    ) -> np.ndarray:
        """Return each word's maximum strength across the whole word and its stems."""
        words = normalised.words
        strength = np.isin(words.hashes, _SEED_HASHES).astype(np.float64)
        for positions, terms in normalised.terms():
            term_ids = self.terms.get_indexer(terms)
            matched = np.flatnonzero(term_ids >= 0)
            idx = positions[matched]
            term_ids = term_ids[matched]
            toxic = self.toxic[term_ids]
            clean = self.clean[term_ids]
            if labels is not None:
                y, (votes, _) = labels[words.owners_of(idx)], normalised.votes(
                    idx, terms[matched]
                )
                toxic = toxic - votes * y
                clean = clean - votes * (1 - y)
            strength[idx] = np.maximum(
                strength[idx], term_strength(toxic, clean, self.toxic_share)
            )
        return strength


def term_strength[Counts](toxic: Counts, clean: Counts, toxic_share: float) -> Counts:
    """Return a term's smoothed toxic vote share, scaled so the average is 0 and the maximum 1."""
    return (toxic - clean * (toxic_share / (1 - toxic_share))) / (
        toxic + clean + PRIOR_VOTES
    )


def _filter_near_targets(
    hit_mask: np.ndarray, target_mask: np.ndarray, words: Words
) -> np.ndarray:
    """Return a mask of hits within ``_PROXIMITY_WORDS`` of a target word in the same text."""
    positions = np.flatnonzero(hit_mask)
    target_prefix_sums = lengths_to_offsets(target_mask)
    text_ids = words.owners_of(positions)
    start = np.maximum(positions - _PROXIMITY_WORDS, words.offsets[text_ids])
    end = np.minimum(positions + _PROXIMITY_WORDS + 1, words.offsets[text_ids + 1])
    is_near_target = np.zeros_like(hit_mask)
    is_near_target[positions] = target_prefix_sums[end] > target_prefix_sums[start]
    return is_near_target


def _count_peak_hits(hit_mask: np.ndarray, words: Words) -> np.ndarray:
    positions = np.flatnonzero(hit_mask)
    text_ids = words.owners_of(positions)
    ends = np.searchsorted(
        positions, np.minimum(positions + _PEAK_WORDS, words.offsets[text_ids + 1])
    )
    peaks = np.zeros(len(words.counts), np.int64)
    np.maximum.at(peaks, text_ids, ends - np.arange(len(positions)))
    return peaks
