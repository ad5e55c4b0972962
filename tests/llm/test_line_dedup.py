from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.line_dedup import drop_repeated_blocks, remove_repeated_blocks
from shelfcast.llm.patience import find_common_blocks
from shelfcast.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from tests.tables import collect_sorted


def text(pattern):
    """Generate a line per character: 40 characters if lowercase, 120 if upper, blank for ``_``."""
    lines = (
        generate_text(ord(c), 60).replace(" ", "-")[: 120 if c.isupper() else 40]
        for c in pattern
    )
    return "\n".join("" if c == "_" else line for c, line in zip(pattern, lines))


@settings(deadline=None)
@given(st.text("abcde", max_size=14), st.text("abcde", max_size=14))
def test_common_blocks_match_in_order_with_no_shared_items_in_gaps(left, right):
    left_end = right_end = 0
    for left_start, right_start, length in [
        *find_common_blocks(left, right),
        (len(left), len(right), 0),
    ]:
        assert left_start >= left_end and right_start >= right_end
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert not set(left[left_end:left_start]) & set(right[right_end:right_start])
        left_end = left_start + length
        right_end = right_start + length


def test_alignment_prefers_unique_items_as_anchors():
    assert find_common_blocks("xxxxab", "abxxxx") == [(4, 0, 2)]


def test_removes_repeated_blocks_from_later_documents_and_keeps_short_matches(spark):
    cases = [
        ("fabcdegh", "fabcdegh"),
        ("fiabcj", "ij"),
        ("kabl", "kabl"),
        ("m_a_bc_n", "m__n"),
        ("eghoabc", "o"),
        ("abcpabcqabc", "pq"),
        ("rAsA", "rAsA"),
        ("tAuf", "tuf"),
        ("cbav", "cbav"),
        ("fabcdegh", ""),
    ]
    rows = [(doc_id, text(before)) for doc_id, (before, _) in enumerate(cases)]
    expected = [(doc_id, text(after)) for doc_id, (_, after) in enumerate(cases)]
    boilerplate_rows = [(100 + n, f"own line {n}\n {text('B')}\r") for n in range(300)]
    deduped_rows = [
        boilerplate_rows[0],
        *((100 + n, f"own line {n}") for n in range(1, 300)),
    ]
    result_df = remove_repeated_blocks(
        make_documents(spark, [*rows, *boilerplate_rows, *EDGE_CASE_ROWS])
    )
    assert collect_sorted(result_df, "doc_id", "text") == sort_rows(
        [*expected, *deduped_rows, *EDGE_CASE_ROWS]
    )
    assert result_df.filter("doc_id = 3").first().removed_lines == [2, 3, 4, 5]
    assert_preserves_columns(result_df)


def test_detects_block_whose_lines_first_appear_in_separate_documents(spark):
    initial_cases = [*zip("abcdefAg", "abcdefAg"), ("abcdef", "abcdef"), ("Ag", "g")]
    cases = [
        *initial_cases,
        ("xabcdef", "x"),
        ("abcdefy", "y"),
        ("zcde", "z"),
        ("Agw", "w"),
    ]
    rows = [(doc_id, text(before)) for doc_id, (before, _) in enumerate(cases)]
    expected = [(doc_id, text(after)) for doc_id, (_, after) in enumerate(cases)]
    assert (
        collect_sorted(
            remove_repeated_blocks(make_documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_removes_short_matches_only_when_documents_share_a_block(spark):
    cases = [("aAbcd", "aAbcd"), ("dxAyaz", "xyz"), ("dcbw", "dcbw")]
    rows = [(doc_id, text(before)) for doc_id, (before, _) in enumerate(cases)]
    expected = [(doc_id, text(after)) for doc_id, (_, after) in enumerate(cases)]
    assert (
        collect_sorted(
            remove_repeated_blocks(make_documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_drops_fully_duplicated_documents_and_updates_n_chars(spark):
    docs = make_documents(
        spark, [(1, text("A")), (2, text("A")), (3, text("aA")), (4, ""), (5, None)]
    )
    deduped_df = drop_repeated_blocks(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted(deduped_df, "doc_id", "n_chars") == [
        (1, 120),
        (3, 40),
        (4, 0),
        (5, None),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_documents(spark, []))
    assert deduplicated_lines(spark, data_dir).isEmpty()
