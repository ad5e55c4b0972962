from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.suffix_tree import tokenize

# Synthetic fragments covering control characters, unusual whitespace and eight-byte sequences.
TEXT_FRAGMENTS = [
    *"aAéÉ🛒 \t\n\v\f\r\0\x08\x0e\x1f\x85\xa0",
    "abcdefgh",
    "ABCDEFGH",
    "12345678",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=8
    )
)
def test_hashes_match_iff_tokens_are_equal(texts):
    expected = [[*text.encode().lower().split(), None] for text in texts]
    hashes, counts = tokenize(texts)
    tokens = [token for text_tokens in expected for token in text_tokens]
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
