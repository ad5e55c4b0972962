import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm.queries import token_counts
from shelfcast.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from tests.tables import collect_sorted

TEXT_FRAGMENTS = [
    *" \t\n\x00\x1c\x85  ́'.!1½İΣß中🛒",
    *(
        "  ",
        "'s",
        "'LL",
        "aaa",
        "the",
        "Hello",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "<|",
        "|>",
    ),
]


def tokenizer_file(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    texts += [generate_text(1, 3000).replace(" ", ""), "ab" * 501, "." * 777]
    tokenizer_json = tokenizer_file(name).read_text()
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    counts = TokenCounter(tokenizer_json).count(pa.array(["skipped", *texts])[1:])
    assert counts.tolist() == list(map(len, expected))


def test_edge_case_rows_are_counted_without_truncation(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    sizes = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    counts_df = token_counts(
        spark, write_corpus(tmp_path, documents=make_documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted(counts_df) == sort_rows(
        (*row, row[2] > 2048) for row in sizes
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "only null"])
def test_empty_or_null_input_has_no_tokens(spark, rows):
    counts_df = count_tokens(make_documents(spark, rows), tokenizer_file())
    assert collect_sorted(counts_df, "n_tokens") == [(0,)] * len(rows)


def test_rejects_tokenizer_with_bpe_dropout():
    tokenizer_config = json.loads(tokenizer_file().read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(json.dumps(tokenizer_config))
