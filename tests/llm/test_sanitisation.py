"""All names, addresses and numbers in these tests are synthetic."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import sanitisation
from shelfcast.llm.identifiers import find_identifiers
from shelfcast.llm.queries import personal_data
from shelfcast.llm.sanitisation import Sanitiser
from shelfcast.llm.staging import join_staged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_documents,
    sort_rows,
    write_corpus,
)
from tests.tables import collect_sorted

TEXT_FRAGMENTS = [
    *"a@.+- ()0",
    "255",
    "256",
    "1.2.3",
    "4111111111111111",
    "x@y.z",
    "+1 555 0100 ",
]


def find_identifiers_by_regex(text):
    def passes_luhn(digits):
        doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
        return sum(map(int, doubled + "".join(digits[::-2]))) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda _, digits: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_find_identifiers_matches_regex_reference(text):
    assert find_identifiers(text) == find_identifiers_by_regex(text)


def test_find_identifiers_scans_long_runs_in_linear_time():
    text = f"{'a' * 300_000} @ {'7' * 300_000}.1.2.3 {'0' * 9_000}1.2.3.4"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    padding = " the" * 12
    rows = [
        (1, f"🛒 the Zyxwell baker wrote ann@example.org once{padding} ZYXWELL"),
        (2, "ANN@example.org, the baker of zyxwell"),
        (3, "the florist wrote bob@example.org"),
        *((10 + i, "the bakery of the town wrote") for i in range(40)),
    ]
    result_df = Sanitiser().sanitise(make_documents(spark, [*rows, *EDGE_CASE_ROWS]))
    masked = [
        (1, f"🛒 the [removed] bak* wrote [email] once{padding} [removed]"),
        (2, "[email], the bak* of [removed]"),
        (3, "the florist wrote [email]"),
    ]
    actual = collect_sorted(result_df, "doc_id", "sanitised", "spans")
    assert [row[:2] for row in actual] == sort_rows(
        [*masked, *rows[3:], *EDGE_CASE_ROWS]
    )
    spans_by_doc = {
        doc_id: list(map(tuple, spans)) for doc_id, _, spans in actual if spans
    }
    assert spans_by_doc.keys() == {1, 2, 3}
    assert spans_by_doc[1][:3] == [
        ("email", 26, 41),
        ("generalised", 14, 19),
        ("removed", 6, 13),
    ]
    assert_preserves_columns(result_df, replaced=["spans"])


def test_quasi_identifier_is_removed_even_when_far_from_email(spark):
    body = " the" * 200
    pii_rows = [
        (1, f"Zyxwell{body} ann@example.org"),
        (2, f"{body} Zyxwell ann@example.org"),
    ]
    clean_rows = [(10 + i, "the town") for i in range(40)]
    result_df = Sanitiser().sanitise(make_documents(spark, [*pii_rows, *clean_rows]))
    masked = [(1, f"[removed]{body} [email]"), (2, f"{body} [removed] [email]")]
    assert collect_sorted(result_df, "doc_id", "sanitised") == [*masked, *clean_rows]


def test_personal_data_report_counts_and_hashes_overlapping_spans(spark, tmp_path):
    rows = [(1, "é +4222222222222, 10.0.0.1 a@b.c"), (2, None)]
    expected_spans = "email:27:32,ip:18:26,card:3:16,phone:2:16"
    data_dir = write_corpus(tmp_path, documents=make_documents(spark, rows))
    assert collect_sorted(personal_data(spark, data_dir)) == [
        (1, 1, 1, 1, 1, sha256(expected_spans.encode()).hexdigest(), expected_spans),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert Sanitiser().sanitise(make_documents(spark, [])).collect() == []


def test_term_lookups_are_deduplicated_across_partitions(spark, monkeypatch):
    terms = []

    def join_staged_spy(*args, **kwargs):
        joined_df = join_staged(*args, **kwargs)
        if joined_df.columns == ["term", "n_term"]:
            terms.extend(collect_sorted(joined_df, "term"))
        return joined_df

    monkeypatch.setattr(sanitisation, "join_staged", join_staged_spy)
    rows = [(doc_id, "the baker wrote ann@example.org") for doc_id in range(12)]
    Sanitiser().sanitise(make_documents(spark, rows).repartition(4))
    assert len(terms) == len(set(terms)) > 0
