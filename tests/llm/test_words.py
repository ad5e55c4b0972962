import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.batches import slice_by_bytes, decode_strings
from shelfcast.llm.words import NON_PUNCTUATION, NON_SPACE, Words, distinct_per_text

PATTERNS = [(NON_SPACE, r"[^ \t-\r]+"), (NON_PUNCTUATION, r"[^\x00-/:-@\[-`{-\x7f]+")]


@settings(deadline=None)
@given(st.lists(st.text("aAbé É\t\n\x00.0 \U0001f6d2", max_size=12), max_size=6))
def test_words_match_regex_reference_without_hash_collisions(texts):
    for alphabet, pattern in PATTERNS:
        words = Words.of(texts, alphabet)
        expected = [
            [word.encode().lower() for word in re.findall(pattern, text)]
            for text in texts
        ]
        assert words.counts.tolist() == list(map(len, expected))
        flat_words = [word for text_words in expected for word in text_words]
        assert (
            len(set(zip(flat_words, words.hashes)))
            == len(set(flat_words))
            == len(set(words.hashes))
        )
        _, offsets = distinct_per_text(words.hashes, words.offsets)
        assert np.diff(offsets).tolist() == [
            len(set(text_words)) for text_words in expected
        ]


def test_slices_cover_all_texts_and_invalid_utf8_is_replaced():
    texts = pa.array([b"abcd", None, b"x" * 50, b"\xff", b""]).view(pa.string())
    batches = [
        decode_strings(texts[row_slice]) for row_slice in slice_by_bytes(texts, 10)
    ]
    assert batches == [["abcd", "", "x" * 50], ["�", ""]]
