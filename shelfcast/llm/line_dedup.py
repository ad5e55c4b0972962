"""Cross-document deduplication of line blocks using pairwise alignment.

A line shingle (the ``stretch`` column) is the shortest run of lines, starting or ending at a given
line, that meets the minimum block size. For each shingle of previously seen lines, a document is
paired with the earliest document containing the shingle's rarest line and with the earliest one
containing the whole shingle. This finds every duplicate block regardless of how often it or its
lines occur, generates no pairs for a short common footer, and yields at most four pairs per line.
Each pair is aligned by patience diff on line hashes; the texts themselves are not compared.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import accumulate, batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, struct, when

from shelfcast.llm.patience import find_common_blocks
from shelfcast.llm.staging import (
    DOC_ID,
    ROW_KEY,
    join_staged,
    stage,
    flatten_doc,
    join_staged_results,
)
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import ScratchFolder

_LINES = r"split(text, '\n')"
_DOCS_PER_BATCH = 256
_SHINGLES_PER_BATCH = 8192
_SHINGLE_SCHEMA = pa.schema(
    dict.fromkeys(("later_key", "later_id", "stretch", "line_holder"), pa.int64())
)


def remove_repeated_blocks(docs: DataFrame, *, min_block_chars: int = 100) -> DataFrame:
    """Remove blocks from ``text`` that also appear in a document with a smaller ``doc_id``.

    A block is a run of whole lines, consecutive in both documents, of at least ``min_block_chars``
    characters. Once a paired document shares such a block, shorter runs shared with it are removed
    too. Lines are trimmed before comparison; blank lines are ignored when matching and removed with
    their enclosing block. Adds ``removed_lines``, the zero-based indices of the removed lines.

    All rows are preserved, even if their text becomes empty. Null and empty texts, rows with a null
    id and duplicates within one text are unchanged. Rows that share an id are not deduplicated
    against each other. Empty input gives empty output.
    """
    return flatten_doc(
        _strip_duplicate_blocks(docs, min_block_chars), struct("text", "removed_lines")
    )


def drop_repeated_blocks(docs: DataFrame, *, min_block_chars: int = 100) -> DataFrame:
    """Like ``remove_repeated_blocks``, but keep the input schema and drop rows that become blank.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changes.
    """
    deduped = _strip_duplicate_blocks(docs, min_block_chars).filter(
        r"removed is null or text rlike '\\S'"
    )
    columns = {name.lower(): col("doc")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(isnull("removed"), columns["n_chars"]).otherwise(
            length
        )
    return deduped.select(*(columns[name.lower()].alias(name) for name in docs.columns))


def _strip_duplicate_blocks(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each row as ``doc``, its new ``text`` and ``removed`` line indices (null if none)."""
    with ScratchFolder(docs.sparkSession) as scratch:
        fingerprints = scratch.stage(_fingerprint_lines(docs))
        pairs = _pairs(
            _find_shared_lines(fingerprints, scratch), min_block_chars, scratch
        )
        joined = lookup_join(
            scratch.stage(pairs), fingerprints, ["doc_id"], "inner", salt_by="later_key"
        )
        joined = joined.filter("doc_id < later_id or row_key = later_key").repartition(
            "later_key"
        )
        ordered = joined.sortWithinPartitions("later_key", desc("doc_id"))
        align = partial(_align_documents, min_chars=min_block_chars)
        removals = stage(ordered.mapInArrow(align, "row_key long, removed array<long>"))

    retained_indices = "array_except(sequence(0L, size(lines) - 1), removed)"
    retained_lines = f"transform(array(split(doc.text, '\\n')), lines -> transform({retained_indices}, i -> lines[i]))[0]"
    return assign(
        join_staged_results(docs, removals, "left", row_key=ROW_KEY),
        text=f"if(removed is null, doc.text, array_join({retained_lines}, '\\n'))",
        removed_lines="coalesce(removed, array())",
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the line number, hash and length of each non-blank line for every distinct row."""
    trimmed = f"transform({_LINES}, line -> btrim(line, ' \\t\\r'))"
    line_struct = (
        "named_struct('number', number, 'hash', xxhash64(line), 'size', length(line))"
    )
    lines = f"filter(transform({trimmed}, (line, number) -> {line_struct}), line -> line.size > 0)"
    valid_docs = project(docs, "text", doc_id=DOC_ID).dropna()
    return project(valid_docs, "doc_id", row_key=ROW_KEY, lines=lines).dropDuplicates(
        ["row_key"]
    )


def _find_shared_lines(fingerprints: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the lines each row shares with others, with document frequency and earliest id."""
    line_hashes = project(
        fingerprints, "doc_id", hash="explode(array_distinct(lines.hash))"
    )
    line_stats = aggregate(
        line_hashes, ["hash"], n_docs="count(*)", first_id="min(doc_id)"
    )
    lines = fingerprints.selectExpr(
        "doc_id", "row_key", "posexplode(lines) as (place, line)"
    )
    lines = lines.select("doc_id", "row_key", "place", "line.hash", "line.size")
    shared_hashes = scratch.stage(line_stats.filter("n_docs > 1"))
    lines = join_staged(lines, shared_hashes, ["hash"], "inner", "row_key")
    lines_expr = "sort_array(collect_list(struct(place, hash, size, n_docs, first_id)))"
    return aggregate(lines, ["row_key", "doc_id"], lines=lines_expr)


def _pairs(
    shared_lines: DataFrame, min_chars: int, scratch: ScratchFolder
) -> DataFrame:
    """Build candidate pairs, plus self-pairs so each document's own fingerprints are fetched."""
    schema = ", ".join(f"{name} long" for name in _SHINGLE_SCHEMA.names)
    hash_shingles = partial(_hash_line_shingles, min_chars=min_chars)
    shingles = scratch.stage(shared_lines.mapInArrow(hash_shingles, schema))
    id_ranges = aggregate(
        shingles, ["stretch"], first_id="min(later_id)", last_id="max(later_id)"
    )
    duplicates = scratch.stage(id_ranges.filter("first_id < last_id").drop("last_id"))
    shingles = join_staged(
        shingles.filter("line_holder is not null"),
        duplicates,
        ["stretch"],
        "left",
        "later_key",
    )
    candidate_ids = "explode(array(later_id, line_holder, first_id))"
    return (
        project(shingles, "later_key", "later_id", doc_id=candidate_ids)
        .dropna()
        .distinct()
    )


def _hash_line_shingles(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's hash and, if it has no new lines, its rarest line's ``first_id``."""

    def iter_shingle_records() -> Iterator[dict]:
        for doc in _iter_rows(batches):
            for _, run in groupby(
                enumerate(doc["lines"]), key=lambda x: x[1]["place"] - x[0]
            ):
                lines = [line for _, line in run]
                for hashes, starts in _build_line_shingles(lines, min_chars).items():
                    shingle = lines[starts[0] : starts[0] + len(hashes)]
                    rarest_line = min(
                        shingle, key=lambda x: (x["n_docs"], -x["first_id"])
                    )
                    all_lines_seen = all(
                        line["first_id"] < doc["doc_id"] for line in shingle
                    )
                    digest = blake2b(repr(hashes).encode(), digest_size=8).digest()
                    yield {
                        "later_key": doc["row_key"],
                        "later_id": doc["doc_id"],
                        "stretch": int.from_bytes(digest, signed=True),
                        "line_holder": (
                            rarest_line["first_id"] if all_lines_seen else None
                        ),
                    }

    for rows in batched(iter_shingle_records(), _SHINGLES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), _SHINGLE_SCHEMA)


def _build_line_shingles(
    lines: Sequence[dict], min_chars: int
) -> dict[tuple[int, ...], list[int]]:
    """Map the line hashes of each shingle in a run of consecutive lines to its start positions.

    Shingles ending at each line are also needed, as only they cover the end of every block.
    """
    offsets = [0, *accumulate(line["size"] for line in lines)]
    min_size = max(min_chars, 1)
    spans = {
        (i, bisect_left(offsets, offset + min_size)) for i, offset in enumerate(offsets)
    }
    spans |= {
        (bisect_right(offsets, offset - min_size) - 1, i)
        for i, offset in enumerate(offsets)
    }
    hashes = tuple(line["hash"] for line in lines)
    starts_by_shingle = defaultdict(list)
    for start, stop in spans:
        if start >= 0 and stop <= len(lines):
            starts_by_shingle[hashes[start:stop]].append(start)
    return starts_by_shingle


def _align_documents(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Find the lines to remove per document. Its own row must come first, then its candidates."""

    def iter_removals() -> Iterator[dict]:
        for key, group in groupby(
            _iter_rows(batches), key=lambda row: row["later_key"]
        ):
            fingerprints = (row["lines"] for row in group)
            if removed := _find_duplicate_lines(
                next(fingerprints), fingerprints, min_chars
            ):
                yield {"row_key": key, "removed": sorted(removed)}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_removals(), _DOCS_PER_BATCH)
    )


def _find_duplicate_lines(
    lines: Sequence[dict], candidates: Iterable[Sequence[dict]], min_chars: int
) -> set[int]:
    positions_by_hash = defaultdict(list)
    for pos, line in enumerate(lines):
        positions_by_hash[line["hash"]].append(pos)
    removed = set()
    shingles = _build_line_shingles(lines, min_chars)
    for candidate in candidates:
        shared = shingles.keys() & _build_line_shingles(candidate, min_chars).keys()
        if not shared:
            continue
        earlier_hashes = [line["hash"] for line in candidate]
        # Collapse each run of lines missing from the candidate into one None, which never matches.
        positions = []
        for pos in sorted(
            pos for key in set(earlier_hashes) for pos in positions_by_hash.get(key, ())
        ):
            positions += [pos] if positions[-1:] == [pos - 1] else [None, pos]
        later_hashes = [
            None if pos is None else lines[pos]["hash"] for pos in positions
        ]
        # Include whole shingles, since alignment may split one and leave its blank lines behind.
        shingle_spans = (
            (start, len(hashes)) for hashes in shared for start in shingles[hashes]
        )
        aligned_spans = (
            (positions[start], length)
            for start, length in _iter_matching_blocks(later_hashes, earlier_hashes)
        )
        for start, length in chain(shingle_spans, aligned_spans):
            removed.update(
                range(lines[start]["number"], lines[start + length - 1]["number"] + 1)
            )
    return removed


def _iter_matching_blocks(
    later_hashes: list[int | None], earlier_hashes: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the start and length in ``later_hashes`` of each aligned block and its duplicates.

    A single alignment preserves order, so unmatched lines are realigned to find moved blocks.
    """
    starts_by_hash = defaultdict(list)
    for start, key in enumerate(later_hashes):
        starts_by_hash[key].append(start)
    while blocks := find_common_blocks(later_hashes, earlier_hashes):
        matches = [
            (block.start, later_hashes[block.start : block.start + block.length])
            for block in blocks
        ]
        patterns = sorted(
            {tuple(keys) for _, keys in matches}, key=lambda keys: (-len(keys), keys)
        )
        candidates = (
            (start, keys)
            for keys in map(list, patterns)
            for start in starts_by_hash[keys[0]]
        )
        for start, keys in chain(matches, candidates):
            if (
                later_hashes[start] is not None
                and later_hashes[start : start + len(keys)] == keys
            ):
                later_hashes[start : start + len(keys)] = [None] * len(keys)
                yield start, len(keys)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
