"""Exact BPE token counts, computed with vectorized merges over ragged arrays.

Thousands of pre-tokens are concatenated into one array of symbol ids. Each iteration merges the
lowest-ranked pair of every pre-token in a few numpy calls and drops the pre-tokens that have no
mergeable pair. Token strings are never materialized: only the remaining symbols are counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.batches import (
    lengths_to_offsets,
    run_starts,
    slice_by_bytes,
    decode_strings,
    make_text_udf,
)
from shelfcast.llm.staging import with_struct_fields

# Words are deduplicated before tokenization within batches of this many bytes.
_SHARING_BYTES = 24 * 2**20
_NO_MERGE = np.iinfo(np.uint32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text under a byte-level BPE ``tokenizer.json``.

    No special tokens are added and no truncation or padding is applied. A special token inside a
    text counts as one token, and null or empty texts count as zero. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. The file is read
    on the driver; executors do not need it.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    count_udf = make_text_udf(
        lambda texts: [counter.count(texts)], "n_tokens long", _SHARING_BYTES
    )
    return with_struct_fields(docs, count_udf("text"))


class MergeTable:
    """The ranked merges of a BPE model, applied to many symbol sequences at once."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        self._width = max(vocabulary.values()) + 1
        self._pairs = pd.Index(
            [vocabulary[a] * self._width + vocabulary[b] for a, b in merges]
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the fully merged length of each non-empty sequence concatenated in ``symbols``."""
        merged_lengths = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(merged_lengths[active])
            ranks = np.empty(len(symbols), np.uint32)
            # A pair missing from the merge table has index -1, which wraps around to _NO_MERGE.
            ranks[:-1] = self._pairs.get_indexer(
                symbols[:-1] * self._width + symbols[1:]
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, merged_lengths[active])
            keep_mask = target_ranks != _NO_MERGE
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )

            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            merged_lengths[active] -= np.diff(np.searchsorted(merge_positions, offsets))
            symbols = symbols[keep_mask]
            active = active[min_ranks != _NO_MERGE]
        return merged_lengths


class TokenCounter:
    """Counts tokens using the configured normalizer and pre-tokenizer and a ``MergeTable``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, merges)

        alphabet = ByteLevel.alphabet()
        self._inner, self._closing = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for character in alphabet:
            self._inner[ord(character)] = vocabulary[character]
            self._closing[ord(character)] = vocabulary[character + suffix]

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def count(self, texts: pa.Array) -> np.ndarray:
        words, offsets = _split_before_spaces(texts)
        encoded = words.dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int32)
        for chunk in slice_by_bytes(encoded.dictionary):
            counts[chunk] = self._count_each(decode_strings(encoded.dictionary[chunk]))
        return np.diff(lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets])

    def _count_each(self, words: Sequence[str]) -> np.ndarray:
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words:
            plain_parts = self._special.split(word)
            for part in plain_parts:
                pre_tokens += [
                    pre_token for pre_token, _ in pre_tokenize(normalize(part))
                ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(plain_parts) - 1)

        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        codes = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), np.uint16)
        symbols = self._inner[codes]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._closing[codes[last_positions]]
        return (
            np.diff(
                lengths_to_offsets(self._merges.surviving(symbols, lengths))[offsets]
            )
            + special_counts
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without copying, and return the words and per-text offsets.

    Splits fall between a visible ASCII character and a space, a boundary that no pre-token spans.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[int(text_offsets[0]) : int(text_offsets[-1])]
    text_offsets = text_offsets - text_offsets[0]
    signed_bytes = np.frombuffer(data, np.int8)
    is_boundary = np.zeros(len(signed_bytes) + 1, bool)
    is_boundary[1:-1] = (signed_bytes[1:] == ord(" ")) & (signed_bytes[:-1] > ord(" "))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), data]
    return pa.Array.from_buffers(
        texts.type, len(word_offsets) - 1, buffers
    ), np.searchsorted(word_offsets, text_offsets)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaa" merges only its first pair."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        "normalized" * bool(config["normalizer"]),
    )
    if model["type"] != "BPE" or '"ByteLevel"' not in pre_tokenizer_json:
        raise ValueError("only byte-level BPE tokenizers are supported")
    if any(map(model.get, options)) or '"add_prefix_space": true' in pre_tokenizer_json:
        raise ValueError(
            f"tokenizers with add_prefix_space or any of {options} are not supported"
        )
    if any(
        " " in t["content"] or any(map(t.get, flags)) for t in config["added_tokens"]
    ):
        raise ValueError("added tokens must match literally and hold no space")
