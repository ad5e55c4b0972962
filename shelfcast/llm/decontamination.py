"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical
windows select the same k-gram, so joining document and benchmark fingerprints finds every shared
window. Each fingerprint stores its context words. A candidate match is extended over that context
in both directions and kept if it covers a full window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.batches import (
    list_array,
    lengths_to_offsets,
    run_starts,
    iter_text_slices,
)
from shelfcast.llm.staging import (
    DOC_ID,
    ROW_KEY,
    join_staged,
    stage,
    join_staged_results,
)
from shelfcast.llm.words import NON_PUNCTUATION, Words, ngram_hashes
from shelfcast.operators.frames import aggregate, assign, project

# ``before`` and ``after`` hold context word hashes, nearest first, zero-padded at text boundaries.
_FINGERPRINTS = """array<struct<
    hash: long, position: long, gram: long, span: long, before: array<long>, after: array<long>>>"""
_FILTER_BITS_PER_HASH = 2**12
_MAX_FILTER_BITS = 2**28


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find the words in each document row that match a window of a benchmark item (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window`` consecutive words of an item, or the entire item if it is shorter. ``gram`` trades
    fingerprint count against false-positive candidates and does not affect the result.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (distinct, ascending) and ``spans``,
    the maximal runs of matched words (zero-based, end-exclusive). Null and empty texts have no
    words. Duplicate rows and rows with null ids each get their own result. Duplicate items count
    once, and an item with a null id can match but is omitted from ``item_ids``. Other columns are
    ignored. An empty benchmark produces no matches, and an empty ``docs`` produces no rows.
    """
    scanned, hits = _scan(docs, benchmark, window, gram)
    return project(
        join_staged(scanned, hits, ["row_key"], "left"),
        "doc_id",
        "n_words",
        n_hit="coalesce(n_hit, 0L)",
        item_ids="coalesce(item_ids, array())",
        spans="coalesce(spans, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop documents with a match in ``find_benchmark_overlap`` and return the rest unchanged."""
    hits = _scan(docs, benchmark, window, gram)[1].select("row_key")
    return join_staged_results(docs, hits, "left_anti", row_key=ROW_KEY).select("doc.*")


def winnow(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the rightmost minimum k-gram in each ``span``-word window."""
    hashes = ngram_hashes(words.hashes, gram)
    n_windows = max(len(words.hashes) - span + 1, 0)
    min_hashes = hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int64)
    for offset in range(1, span - gram + 1):
        candidates = hashes[offset : offset + n_windows]
        min_offsets = np.where(candidates <= min_hashes, offset, min_offsets)
        min_hashes = np.minimum(candidates, min_hashes)
    starts = np.arange(n_windows)
    in_bounds = starts + span <= np.repeat(words.offsets[1:], words.counts)[:n_windows]
    positions = (starts + min_offsets)[in_bounds]
    positions = positions[run_starts(positions)]
    return positions, hashes[positions]


@dataclass(frozen=True)
class _BitmapFilter:
    """A bitmap of benchmark hashes that filters out most document fingerprints before the join.

    Its size is capped at 32 MB. A larger benchmark only raises the false-positive rate.
    """

    blocks: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, n_hashes: int) -> _BitmapFilter:
        n_bits = min(
            2 ** (n_hashes * _FILTER_BITS_PER_HASH + 63).bit_length(), _MAX_FILTER_BITS
        )
        slots = project(fingerprints, "hash", block=f"(hash & {n_bits - 1}) div 64")
        masks = aggregate(
            slots, ["block"], bits="bit_or(shiftleft(1L, int(hash & 63)))"
        ).toArrow()
        blocks = np.zeros(n_bits // 64, np.int64)
        blocks[masks["block"].to_numpy()] = masks["bits"].to_numpy()
        return cls(blocks)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.blocks[(hashes >> 6) & (len(self.blocks) - 1)] >> (hashes & 63)
        ) & 1 == 1


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of each document row and the matches aggregated by ``row_key``."""
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    items = benchmark.select("item_id", "text").mapInArrow(
        partial(_fingerprint_items, window=window, gram=gram),
        f"item_id {benchmark.select('item_id').dtypes[0][1]}, fingerprints {_FINGERPRINTS}",
    )
    items = stage(
        items.selectExpr("item_id", "inline(fingerprints)").drop("position").distinct()
    )
    count, spans = items.selectExpr("count(*)", "collect_set(span)").first()
    scanned = project(docs, "text", doc_id=DOC_ID, row_key=ROW_KEY).mapInArrow(
        partial(
            _fingerprint_docs,
            spans=spans or [window],
            gram=gram,
            sieve=_BitmapFilter.of(items, count),
        ),
        f"doc_id long, row_key long, n_words long, fingerprints {_FINGERPRINTS}",
    )
    scanned = stage(scanned)
    candidates = join_staged(
        scanned.selectExpr("row_key", "inline(fingerprints)"),
        project(
            items, "hash", "span", "item_id", item_before="before", item_after="after"
        ),
        ["hash", "span"],
        "inner",
        salt_by="row_key",
    )
    return scanned.drop("fingerprints"), stage(_merged(_extend_matches(candidates)))


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend candidates to word ranges ``[start, end)`` and keep those covering a full window."""

    def match_length(side: str) -> str:
        is_match = (
            f"zip_with({side}, item_{side}, (own, other) -> own = other and own != 0)"
        )
        return f"(array_position(array_append({is_match}, false), false) - 1)"

    start = f"position - {match_length('before')}"
    end = f"position + gram + {match_length('after')}"
    return assign(candidates, start=start, end=end).filter("end - start >= span")


def _merged(hits: DataFrame) -> DataFrame:
    ranges = "transform(collect_set(struct(start, end)), hit -> sequence(hit.start, hit.end - 1))"
    hits_by_row = aggregate(
        hits,
        ["row_key"],
        item_ids="sort_array(collect_set(item_id))",
        words=f"sort_array(array_distinct(flatten({ranges})))",
    )
    starts = "filter(words, (word, i) -> not word - 1 <=> get(words, i - 1))"
    ends = "filter(words, (word, i) -> not word + 1 <=> get(words, i + 1))"
    spans = (
        f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b + 1))"
    )
    return project(
        hits_by_row, "row_key", "item_ids", n_hit="bigint(size(words))", spans=spans
    )


def _fingerprint_items(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        spans = np.minimum(Words.of(texts, NON_PUNCTUATION).counts, window)
        for span in set(spans.tolist()) - {0}:
            indices = np.flatnonzero(spans == span)
            words = Words.of([texts[i] for i in indices], NON_PUNCTUATION)
            fingerprints = _compute_fingerprints(words, [span], gram)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(indices),
                    "fingerprints": fingerprints,
                }
            )


def _fingerprint_docs(
    batches: Iterator[pa.RecordBatch],
    spans: Sequence[int],
    gram: int,
    sieve: _BitmapFilter,
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        words = Words.of(texts, NON_PUNCTUATION)
        result = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield result.append_column(
            "fingerprints", _compute_fingerprints(words, spans, gram, sieve)
        )


def _compute_fingerprints(
    words: Words,
    spans: Sequence[int],
    max_gram: int,
    sieve: _BitmapFilter | None = None,
) -> pa.ListArray:
    """Compute each text's fingerprints for every window length in ``spans``."""
    chunks, row_index_chunks = [], []
    for span in spans:
        gram = min(max_gram, span)
        positions, hashes = winnow(words, span, gram)
        if sieve is not None:
            mask = sieve.passes(hashes)
            positions, hashes = positions[mask], hashes[mask]
        row_indices = words.owners_of(positions)
        steps = np.arange(span - gram)
        fields = {
            "hash": hashes,
            "position": positions - words.offsets[row_indices],
            "gram": np.full(len(hashes), gram),
            "span": np.full(len(hashes), span),
            "before": _gather_context_hashes(
                words, row_indices, positions[:, None] - 1 - steps
            ),
            "after": _gather_context_hashes(
                words, row_indices, positions[:, None] + gram + steps
            ),
        }
        chunks.append(pa.record_batch(fields).to_struct_array())
        row_index_chunks.append(row_indices)
    row_indices = np.concatenate(row_index_chunks)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(words.counts)))
    return list_array(
        offsets, pa.concat_arrays(chunks).take(np.argsort(row_indices, kind="stable"))
    )


def _gather_context_hashes(
    words: Words, row_indices: np.ndarray, positions: np.ndarray
) -> pa.ListArray:
    start = words.offsets[row_indices, None]
    end = words.offsets[row_indices + 1, None]
    in_bounds = (positions >= start) & (positions < end)
    hashes = np.zeros(positions.shape, np.int64)
    hashes[in_bounds] = words.hashes[positions[in_bounds]]
    return list_array(
        np.arange(len(row_indices) + 1) * positions.shape[1], hashes.ravel()
    )
