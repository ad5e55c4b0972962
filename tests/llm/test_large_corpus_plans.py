"""Test large-corpus query plans by forcing them on a small corpus. Email addresses are fake."""

import pytest

from shelfcast.llm import components
from shelfcast.llm.line_dedup import remove_repeated_blocks
from shelfcast.llm.mixing import mix_sources, compute_sampling_rates
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.sanitisation import Sanitiser
from shelfcast.llm.tiles import Tiling
from shelfcast.operators import joins
from shelfcast.operators.skew import hot_values
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.tables import override_conf, collect_sorted

OPERATORS = {
    "near duplicates": lambda docs: find_near_duplicates(
        docs, tiling=Tiling(block_rows=128)
    ),
    "repeated lines": lambda docs: remove_repeated_blocks(docs).select(
        "doc_id", "text"
    ),
    "personal data": lambda docs: Sanitiser()
    .sanitise(docs)
    .select("doc_id", "sanitised"),
    "source mix": lambda docs: mix_sources(docs, compute_sampling_rates(docs)).select(
        "doc_id", "copy_no"
    ),
}


def make_skewed_rows():
    """Build rows of which about 75% are near duplicates sharing a source, passage and email."""
    passage = f"{generate_text(0, 80)} zyxwell ann@example.org"
    hot_key_rows = [(n, f"{passage}\nnumber {n}", "en", "hot") for n in range(300)]
    unique_rows = [
        (n, generate_text(n, 40), "en", f"site{n % 3}") for n in range(300, 400)
    ]
    return [*hot_key_rows, *unique_rows, *EDGE_CASE_ROWS]


@pytest.mark.parametrize("name", OPERATORS)
def test_salted_shuffle_joins_match_broadcast_joins(spark, monkeypatch, name):
    operator = OPERATORS[name]
    docs = make_documents(spark, make_skewed_rows())
    expected = collect_sorted(operator(docs))

    hot_keys = []

    def record_hot_values(df, value):
        hot_keys.extend(detected_keys := hot_values(df, value))
        return detected_keys

    monkeypatch.setattr(joins, "hot_values", record_hot_values)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(components, "_BROADCAST_LINKS", -1)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(operator(docs)) == expected
    assert hot_keys
