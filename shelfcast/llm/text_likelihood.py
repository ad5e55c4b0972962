"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The tree grows with the corpus, so it is stored in a table, sharded by the nearest word of each
context. Skewed shards are split into buckets (the ``lane`` column) by the second-nearest word, and
one task builds and prunes each bucket's subtrees. Tokens are shuffled to their context's bucket in
compressed chunks (the ``parcel`` column), and per-document sums are shuffled back the same way.
Buckets are scored in passes, so only one pass's shuffle files are on disk at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.batches import (
    rebatch_arrays,
    lengths_to_offsets,
    run_starts,
    count_by_key,
    iter_text_slices,
)
from shelfcast.llm.packing import pack, unpack
from shelfcast.llm.staging import DOC_ID, ROW_KEY, stage
from shelfcast.llm.suffix_tree import (
    END,
    RetainedContexts,
    Smoothing,
    aggregate_counts,
    filter_frequent_contexts,
    hash_rows,
    get_preceding_tokens,
    select_retained_entries,
    approximate_argsort,
    tokenize,
)
from shelfcast.llm.words import mix64
from shelfcast.operators.frames import aggregate, project, aggregate_scalar
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.skew import get_shuffle_partitions
from shelfcast.sources.scratch import ScratchFolder

_SLICE_BYTES = 2**17
_BLOCK_TOKENS = 2**19
_BLOCK_QUERIES = 2**16
_BLOCK_SUMS = 2**19
_SHARD_TOKENS = 2**20
_SCORING_PASSES = 2
# Once all cores are in use, each task processes several buckets sequentially.
_BUCKETS_PER_TASK = 3
# Number of most frequent words to encode by rank, which compresses better than a hash.
_RANKED_WORDS = 2**18
_SUM_COLUMNS = ("row_key", "ends", "tokens", "known", "base", "gain")
# Fixed-point unit for log probabilities, which makes their sums independent of the order.
_LOG_UNIT = 2.0**-30
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Chunk kinds, in the order a bucket must read them: the shard's bigram counts, its retained
# one-word contexts, the counts of longer contexts, and the input rows to process.
_PAIRS, _RETAINED, _COUNTS, _ROWS = range(4)
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "lane": pa.int32(),
        "kind": pa.int32(),
        "width": pa.int32(),
        "length": pa.int64(),
        "parcel": pa.binary(),
    }
)
_CHUNK_SPARK_SCHEMA = from_arrow_schema(_CHUNK_ARROW_SCHEMA)

type _Columns = list[np.ndarray]


@dataclass(frozen=True)
class ContextPartitioner:
    """Encodes words for chunks and assigns contexts to buckets. Does not affect scores."""

    ranked: np.ndarray
    first_lanes: np.ndarray

    @property
    def shards(self) -> int:
        return len(self.first_lanes) - 1

    @property
    def lanes(self) -> int:
        return int(self.first_lanes[-1])

    def lanes_of(self, context: Sequence[np.ndarray]) -> np.ndarray:
        shards = context[0] % self.shards
        buckets = self.first_lanes.take(shards)
        buckets_per_shard = np.diff(self.first_lanes)
        skewed = np.flatnonzero((buckets_per_shard > 1).take(shards))
        buckets[skewed] += (
            hash_rows([words[skewed] for words in context[:2]])
            % buckets_per_shard[shards[skewed]]
        )
        return buckets

    def events(
        self,
        batches: Iterator[pa.RecordBatch],
        depth: int,
        *carried: str,
        size: int = _BLOCK_TOKENS,
    ) -> Iterator[_Columns]:
        """Yield blocks of per-token rows: context words, token and ``carried`` document columns."""
        rank_index = pd.Index(self.ranked)

        def encode_slices() -> Iterator[_Columns]:
            for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
                hashes, lengths = tokenize(texts)
                tokens = _encode_words(hashes, rank_index)
                doc_columns = (
                    batch[name].to_numpy().repeat(lengths) for name in carried
                )
                yield [
                    *get_preceding_tokens(tokens, lengths, depth),
                    tokens,
                    *doc_columns,
                ]

        return rebatch_arrays(encode_slices(), size)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. ``tree`` stores contexts and counts as chunks, by shard or bucket."""

    smoothing: Smoothing
    max_depth: int
    routing: ContextPartitioner
    tree: DataFrame
    shard_tokens: np.ndarray

    @property
    def train_tokens(self) -> int:
        return self.smoothing.total

    def contexts(self) -> DataFrame:
        """Return the ``depth`` and ``context`` hash of each non-empty retained context."""
        retained = self.tree.where(f"kind != {_PAIRS}")
        return retained.mapInArrow(
            _list_contexts, "depth long, context long"
        ).distinct()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Text is split on ASCII whitespace, A-Z is lower-cased, and an end token is appended; a null
        or empty text has only the end token. ``score`` is the text's log10 probability, with each
        token predicted from its longest retained context, and ``base_score`` is the unigram
        equivalent. Duplicate rows and null ids each get their own result. Other columns are
        ignored, and empty input returns an empty result.
        """
        texts = project(docs, "text", doc_id=DOC_ID, row_key=ROW_KEY)
        pass_size = math.ceil(self.routing.lanes / _SCORING_PASSES)
        buckets = range(self.routing.lanes)
        pass_sums = (
            self._sums(texts, buckets[start : start + pass_size])
            for start in buckets[::pass_size]
        )
        sum_exprs = {name: f"sum({name})" for name in _SUM_COLUMNS[1:]}
        # Duplicate rows share a key and are summed. Each has one end token, so divide by that count.
        scores = project(
            aggregate(reduce(DataFrame.union, pass_sums), ["row_key"], **sum_exprs),
            "row_key",
            n_tokens="tokens div ends",
            n_known="known div ends",
            base_score=f"base / ends * {_LOG_UNIT}d",
            score=f"(base + gain) / ends * {_LOG_UNIT}d",
        )
        return lookup_join(texts.drop("text"), scores, ["row_key"]).drop("row_key")

    def _sums(self, texts: DataFrame, lanes: range) -> DataFrame:
        """Return per-document sums over the tokens whose context is in the given buckets."""
        emit_queries = partial(
            _emit_queries, routing=self.routing, depth=self.max_depth, lanes=lanes
        )
        queries = texts.drop("doc_id").mapInArrow(emit_queries, _CHUNK_SPARK_SCHEMA)
        tasks = min(get_shuffle_partitions(texts), len(lanes))
        score_queries = partial(_score_queries, smoothing=self.smoothing, tasks=tasks)
        partial_scores = _with_tree(queries, self.tree, self.routing, lanes).mapInArrow(
            score_queries, _CHUNK_SPARK_SCHEMA
        )
        schema = (
            "row_key long, ends long, tokens long, known long, base double, gain double"
        )
        return _stage_and_release(
            _partition_by_bucket(partial_scores, tasks).mapInArrow(
                _merge_partial_scores, schema
            )
        )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 2,
    min_divergence: float = 0.01,
    smoothing_strength: float = 4.0,
    shards: int | None = None,
) -> SuffixTreeModel:
    """Fit a suffix tree on all texts, retaining the contexts that help predict the next token.

    A context of up to ``max_depth`` tokens is retained, together with its suffixes, if it occurs at
    least ``min_count`` times and its next-token distribution diverges from its suffix's by at least
    ``min_divergence`` nats. The divergence is a leave-one-out estimate, so it is 0 for a context
    seen once, and with the defaults it is the only effective criterion. ``shards`` scales with the
    corpus unless specified; it does not affect the tree. A model fitted on an empty corpus assigns
    every token probability 1.
    """
    if max_depth < 1 or min_count < 1 or smoothing_strength <= 0:
        raise ValueError("max_depth, min_count and smoothing_strength must be positive")
    texts = docs.select("text")
    ranked, shard_tokens, vocab_size = _build_vocabulary(texts, shards)
    smoothing = Smoothing(int(shard_tokens.sum()), vocab_size, smoothing_strength)
    skew_ratios = shard_tokens / max(shard_tokens.mean(), 1)
    routing = ContextPartitioner(
        ranked, lengths_to_offsets(np.maximum(skew_ratios.round(), 1).astype(np.int64))
    )

    bigrams = texts.mapInArrow(
        partial(_count_bigrams, routing=routing), _CHUNK_SPARK_SCHEMA
    )
    for step in (partial(_add_unigrams, shards=routing.shards), _merge_bigrams):
        bigrams = _partition_by_bucket(bigrams, routing.shards).mapInArrow(
            step, _CHUNK_SPARK_SCHEMA
        )
    bigrams = _stage_and_release(bigrams)

    counts = texts.mapInArrow(
        partial(_count_ngrams, routing=routing, depth=max_depth), _CHUNK_SPARK_SCHEMA
    )
    build_subtrees = partial(
        _build_subtrees,
        smoothing=smoothing,
        min_count=min_count,
        min_divergence=min_divergence,
    )
    bucketed = _with_tree(counts, bigrams, routing, range(routing.lanes))
    subtrees = _stage_and_release(
        bucketed.mapInArrow(build_subtrees, _CHUNK_SPARK_SCHEMA)
    )
    return SuffixTreeModel(
        smoothing, max_depth, routing, bigrams.union(subtrees), shard_tokens
    )


def _build_vocabulary(
    texts: DataFrame, shards: int | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the most frequent words (``END`` first), tokens per shard, and vocabulary size."""
    with ScratchFolder(texts.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(
            _count_token_frequencies, "token long, n long"
        )
        vocab = scratch.stage(aggregate(partial_counts, ["token"], n="sum(n)"))
        shards = shards or math.ceil(
            aggregate_scalar(vocab, "nvl(sum(n), 1)") / _SHARD_TOKENS
        )
        by_frequency = vocab.where(f"token != {END}").orderBy(desc("n"), "token")
        ranked = np.append(
            END, by_frequency.limit(_RANKED_WORDS).toArrow()["token"].to_numpy()
        )
        compute_sizes = partial(_compute_shard_sizes, ranked=ranked, shards=shards)
        sizes = aggregate(
            vocab.mapInArrow(compute_sizes, "shard long, n long"), ["shard"], n="sum(n)"
        )
        shard_ids, token_counts = (
            column.to_numpy() for column in sizes.toArrow().columns
        )
        return ranked, np.bincount(shard_ids, token_counts, shards), vocab.count()


def _count_token_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    token_slices = (
        tokenize(texts)[:1] for _, texts in iter_text_slices(batches, _SLICE_BYTES)
    )
    for (tokens,) in rebatch_arrays(token_slices, 4 * _BLOCK_TOKENS):
        yield pa.record_batch(list(count_by_key(tokens)), ["token", "n"])


def _compute_shard_sizes(
    batches: Iterator[pa.RecordBatch], ranked: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    rank_index = pd.Index(ranked)
    for batch in batches:
        words = _encode_words(batch["token"].to_numpy(), rank_index)
        yield pa.record_batch({"shard": words % shards, "n": batch["n"]})


def _encode_words(words: np.ndarray, ranked: pd.Index) -> np.ndarray:
    """Encode each word as its rank, or else rehash it, since all-NUL words have tiny hashes."""
    codes = ranked.get_indexer(words)
    unranked = np.flatnonzero(codes < 0)
    codes[unranked] = mix64(words[unranked])
    return codes


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], routing: ContextPartitioner
) -> Iterator[pa.RecordBatch]:
    """Count bigrams, sharding first by the second word so its unigram count can be derived."""
    for words in routing.events(batches, 1):
        counts = _run_length_encode(words)
        yield from _pack_chunks(counts[1] % routing.shards, _ROWS, counts)


def _add_unigrams(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for _, _, rows in _iter_buckets(batches):
        words, tokens, frequencies = _sort_for_compression(_merged(rows))
        token_ids = pd.factorize(tokens)[0]
        unigrams = np.bincount(token_ids, frequencies).astype(np.int64)[token_ids]
        yield from _pack_chunks(
            words % shards, _ROWS, [words, tokens, frequencies, unigrams]
        )


def _merge_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, _, rows in _iter_buckets(batches):
        words, tokens, *count_columns = map(np.concatenate, zip(*rows))
        tokens, words, *count_columns = _sort_for_compression(
            [tokens, words, *count_columns]
        )
        yield _pack_chunk(shard, _PAIRS, [words, tokens, *count_columns])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], routing: ContextPartitioner, depth: int
) -> Iterator[pa.RecordBatch]:
    """Count only the highest-order n-grams; each bucket derives the lower orders from them."""
    for words in routing.events(batches, depth):
        counts = _run_length_encode(words)
        yield from _pack_chunks(routing.lanes_of(counts[:depth]), _ROWS, counts)


def _build_subtrees(
    batches: Iterator[pa.RecordBatch],
    smoothing: Smoothing,
    min_count: int,
    min_divergence: float,
) -> Iterator[pa.RecordBatch]:
    for bucket, tree_chunks, rows in _iter_buckets(batches):
        ((*bigrams, unigrams),) = tree_chunks[_PAIRS]
        levels, counts = [bigrams], _combine_counts(rows)
        for depth in range(2, len(counts) - 1):
            levels.append(
                aggregate_counts(
                    filter_frequent_contexts([*counts[:depth], *counts[-2:]], min_count)
                )
            )
        bigram_mask, *deeper_masks = select_retained_entries(
            levels, unigrams, smoothing, min_count, min_divergence
        )
        yield _pack_chunk(bucket, _RETAINED, [np.unique(bigrams[0][bigram_mask])])
        for counts, mask in zip(levels[1:], deeper_masks):
            yield _pack_chunk(
                bucket,
                _COUNTS,
                _sort_for_compression([column[mask] for column in counts]),
            )


def _list_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, kind, columns in _unpack_chunks(batches):
        context = columns if kind == _RETAINED else columns[:-2]
        hashes = pd.unique(hash_rows(context))
        yield pa.record_batch(
            {"depth": np.full(len(hashes), len(context)), "context": hashes}
        )


def _emit_queries(
    batches: Iterator[pa.RecordBatch],
    routing: ContextPartitioner,
    depth: int,
    lanes: range,
) -> Iterator[pa.RecordBatch]:
    """Emit a (context, token, row key) query for each token whose bucket is in ``lanes``."""

    def route_tokens() -> Iterator[_Columns]:
        for columns in routing.events(batches, depth, "row_key", size=1):
            buckets = routing.lanes_of(columns[:depth])
            rows = np.flatnonzero((buckets >= lanes.start) & (buckets < lanes.stop))
            yield [column.take(rows) for column in (buckets, *columns)]

    for buckets, *columns in rebatch_arrays(
        route_tokens(), _BLOCK_TOKENS // _SCORING_PASSES
    ):
        yield from _pack_chunks(buckets, _ROWS, columns)


def _score_queries(
    batches: Iterator[pa.RecordBatch], smoothing: Smoothing, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's per-document sums and route them by row key to ``tasks`` reducers."""

    def score_buckets() -> Iterator[_Columns]:
        for _, tree_chunks, rows in _iter_buckets(batches):
            (bigrams,) = tree_chunks[_PAIRS] or [np.zeros((4, 0), np.int64)]
            word_counts = pd.Series(bigrams[2]).groupby(bigrams[0]).sum()
            is_retained = np.zeros(len(bigrams[0]), bool)
            for (words,) in tree_chunks[_RETAINED]:
                is_retained |= pd.Index(bigrams[0]).isin(words)
            *first_level, unigrams = (column[is_retained] for column in bigrams)
            subtrees = RetainedContexts(
                [first_level, *sorted(tree_chunks[_COUNTS], key=len)],
                unigrams,
                smoothing,
            )
            for queries in rebatch_arrays(rows, _BLOCK_QUERIES):
                yield _compute_document_sums(queries, word_counts, subtrees, smoothing)

    for columns in rebatch_arrays(score_buckets(), _BLOCK_SUMS):
        yield from _pack_chunks(columns[0] % tasks, _ROWS, columns)


def _merge_partial_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, _, rows in _iter_buckets(batches):
        sums = None
        for columns in rebatch_arrays(rows, _BLOCK_SUMS):
            partial_sums = pd.DataFrame(dict(zip(_SUM_COLUMNS, columns))).astype(
                {"base": float, "gain": float}
            )
            sums = (
                pd.concat([sums, partial_sums])
                .groupby("row_key", as_index=False, sort=False)
                .sum()
            )
        yield pa.RecordBatch.from_pandas(sums, preserve_index=False)


def _compute_document_sums(
    queries: _Columns,
    word_counts: pd.Series,
    subtrees: RetainedContexts,
    smoothing: Smoothing,
) -> _Columns:
    """Compute ``_SUM_COLUMNS`` for each document in a block of queries.

    Each word of a text precedes exactly one token, and the start padding stands in for the end
    token. The unigram sums can therefore be taken over the preceding words, whose ``word_counts``
    are available in this bucket.
    """
    *context, tokens, row_keys = queries
    starts = run_starts(row_keys)
    doc_indices = starts.cumsum() - 1
    doc_keys = row_keys.compress(starts)
    frequencies = word_counts.reindex(context[0], fill_value=0).to_numpy()

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values).round().astype(np.int64)

    return [
        doc_keys,
        sum_by_doc(tokens == END),
        np.bincount(doc_indices),
        sum_by_doc(frequencies > 0),
        sum_by_doc(np.log10(smoothing.unigram(frequencies)) / _LOG_UNIT),
        sum_by_doc(subtrees.gains(context, tokens) / _LOG_UNIT),
    ]


def _with_tree(
    rows: DataFrame, tree: DataFrame, routing: ContextPartitioner, lanes: range
) -> DataFrame:
    """Co-partition the row chunks for the given buckets with those buckets' tree chunks."""
    tree_chunks = tree.mapInArrow(
        partial(_replicate_shared_contexts, first_lanes=routing.first_lanes),
        _CHUNK_SPARK_SCHEMA,
    )
    tree_chunks = tree_chunks.where(f"lane >= {lanes.start} and lane < {lanes.stop}")
    return _partition_by_bucket(tree_chunks.union(rows), len(lanes))


def _replicate_shared_contexts(
    batches: Iterator[pa.RecordBatch], first_lanes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replicate a shard's one-word contexts to all its buckets, whichever bucket retained them."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        source_id = row["lane"][0].as_py()
        kind = row["kind"][0].as_py()
        if kind == _COUNTS:
            yield row
            continue
        shard = (
            source_id
            if kind == _PAIRS
            else first_lanes.searchsorted(source_id, "right") - 1
        )
        for bucket in range(first_lanes[shard], first_lanes[shard + 1]):
            yield row.set_column(0, "lane", pa.array([bucket], pa.int32()))


def _stage_and_release(rows: DataFrame) -> DataFrame:
    """Stage rows and have Spark delete their shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _partition_by_bucket(chunks: DataFrame, lanes: int) -> DataFrame:
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(lanes, cores), math.ceil(lanes / _BUCKETS_PER_TASK))
    return chunks.repartitionById(n_partitions, "lane").sortWithinPartitions(
        "lane", "kind"
    )


def _merged(partial_counts: Iterable[_Columns]) -> _Columns:
    return aggregate_counts(_combine_counts(partial_counts))


def _combine_counts(partial_counts: Iterable[_Columns]) -> _Columns:
    """Concatenate partial counts, aggregating only as needed to limit memory use."""
    blocks = rebatch_arrays(partial_counts, 2 * _SHARD_TOKENS)
    return reduce(
        lambda *pair: aggregate_counts(list(map(np.concatenate, zip(*pair)))), blocks
    )


def _run_length_encode(words: _Columns) -> _Columns:
    """Sort rows for compression and count adjacent duplicates; the rest are merged per bucket."""
    sort_key = (
        words[0] << 48 ^ (words[1] & 0xFFFF) << 32 ^ hash_rows(words) & 0xFFFFFFFF
    )
    order = approximate_argsort(sort_key)
    words = [column.take(order) for column in words]
    starts = np.flatnonzero(reduce(np.logical_or, map(run_starts, words)))
    return [
        *(column.take(starts) for column in words),
        np.diff(starts, append=len(order)),
    ]


def _sort_for_compression(columns: _Columns) -> _Columns:
    """Sort rows so that equal words are adjacent, which improves compression."""
    sort_key = (
        columns[0] << 46 ^ (columns[1] & 0x3FFFF) << 28 ^ (columns[2] & 0xFFFF) << 12
    )
    order = approximate_argsort(sort_key)
    return [column.take(order) for column in columns]


def _pack_chunks(
    lanes: np.ndarray, kind: int, columns: _Columns
) -> Iterator[pa.RecordBatch]:
    order = approximate_argsort(lanes << 32)
    lanes, *columns = (column.take(order) for column in (lanes, *columns))
    bounds = pairwise([*np.flatnonzero(run_starts(lanes)), len(lanes)])
    yield pa.concat_batches(
        [
            _pack_chunk(lanes[start], kind, [column[start:end] for column in columns])
            for start, end in bounds
        ]
    )


def _pack_chunk(lane: int, kind: int, columns: _Columns) -> pa.RecordBatch:
    """Compress the columns into a single-row record batch."""
    fields = (lane, kind, len(columns), len(columns[0]), pack(columns))
    return pa.record_batch([[value] for value in fields], schema=_CHUNK_ARROW_SCHEMA)


def _unpack_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, _Columns]]:
    for batch in batches:
        *metadata, payloads = batch.columns
        for bucket, kind, width, length, payload in zip(
            *(column.to_pylist() for column in metadata), payloads
        ):
            yield bucket, kind, unpack(payload.as_buffer(), width, length)


def _iter_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict[int, list[_Columns]], Iterator[_Columns]]]:
    """Yield (bucket, tree chunks by kind, row chunk iterator) for each bucket that has rows."""
    for bucket, chunks in groupby(_unpack_chunks(batches), key=lambda chunk: chunk[0]):
        tree_chunks = defaultdict(list)
        for kind, group in groupby(chunks, key=lambda chunk: chunk[1]):
            contents = (columns for _, _, columns in group)
            if kind == _ROWS:
                yield bucket, tree_chunks, contents
            else:
                tree_chunks[kind] = list(contents)
