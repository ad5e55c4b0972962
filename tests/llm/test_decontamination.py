import random
import re
from hashlib import sha256

import pytest

from shelfcast.llm.decontamination import drop_contaminated, find_benchmark_overlap
from shelfcast.llm.queries import benchmark_overlap
from shelfcast.operators import joins
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from tests.tables import collect_sorted

ITEM_SCHEMA = "item_id long, text string"


def overlap_by_brute_force(text, items):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        sorted(matched_positions),
    )


@pytest.mark.parametrize(
    ("gram", "broadcast_bytes"), [(6, joins.BROADCAST_BYTES), (2, 0)]
)
def test_overlap_matches_brute_force_on_repetitive_text(
    spark, monkeypatch, gram, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_repetitive_text(n_words):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [(size, generate_repetitive_text(size)) for size in (7, 8, 9, 10, 11, 30)]
    items += [
        (1, "Rare"),
        (2, "a " * 12),
        (3, None),
        (4, "..."),
        (None, generate_repetitive_text(10)),
        items[0],
    ]
    rows = [(n, generate_repetitive_text(n)) for n in range(60)]
    rows += [
        (70, "rare rarely RARE"),
        (71, "a " * 30),
        (72, items[5][1]),
        (72, items[5][1]),
    ]
    rows += EDGE_CASE_ROWS
    benchmark_df = create_small_dataframe(spark, items, ITEM_SCHEMA)
    overlap_df = find_benchmark_overlap(
        make_documents(spark, rows), benchmark_df, gram=gram
    )
    actual = (
        (*row[:4], [pos for span in row.spans for pos in range(*span)])
        for row in overlap_df.collect()
    )
    expected = ((doc_id, *overlap_by_brute_force(text, items)) for doc_id, text in rows)
    assert sort_rows(actual) == sort_rows(expected)


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents(
            spark,
            [
                (1, f"{generate_text(9, 12)} and {generate_text(10, 10)}"),
                (2, generate_text(9, 9)),
            ],
        ),
        benchmark=create_small_dataframe(
            spark,
            [(item_id, generate_text(item_id, 20)) for item_id in (9, 10)],
            ITEM_SCHEMA,
        ),
    )
    assert collect_sorted(benchmark_overlap(spark, data_dir)) == [
        (1, 23, 22, 2, sha256(b"10,9").hexdigest(), True),
        (2, 9, 0, 0, sha256(b"").hexdigest(), False),
    ]


def test_drop_contaminated_handles_empty_benchmark_and_empty_corpus(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, create_small_dataframe(spark, [], ITEM_SCHEMA))
    assert clean_df.dtypes == docs.dtypes and collect_sorted(
        clean_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    assert drop_contaminated(
        make_documents(spark, []),
        create_small_dataframe(spark, [(1, "a")], ITEM_SCHEMA),
    ).isEmpty()
