"""Mask personal data and the terms that could re-identify it (Sánchez and Batet, 2016).

Every distinct identifier is a protected entity c with information content -log p(c), where p(c) is
the fraction of documents that mention it. The disclosure risk of a term t is the pointwise mutual
information log(p(c, t) / (p(c) p(t))), where p(c, t) is the fraction of documents that contain
both, at any distance. When the ratio of risk to information content is 1, the term occurs only with
the entity, so masking the entity alone gives no protection.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.batches import (
    rebatch_arrays,
    decode_strings,
    count_by_key,
    make_text_udf,
    iter_text_slices,
)
from shelfcast.llm.identifiers import Span, normalise_identifier, find_identifiers
from shelfcast.llm.staging import (
    ROW_KEY,
    join_staged,
    stage,
    flatten_doc,
    join_staged_results,
)
from shelfcast.llm.words import LETTERS_AND_DIGITS, Words, distinct_per_text
from shelfcast.operators.frames import aggregate, project
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import ScratchFolder

GENERALISED, REMOVED = "generalised", "removed"

_TERMS_PER_BATCH = 2**22
_MENTIONS_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "entities": pa.list_(pa.string()),
        "context": pa.list_(pa.struct({"word": pa.int64(), "stem": pa.int64()})),
    }
)


@dataclass(frozen=True)
class Sanitiser:
    """Masks identifiers and the unsafe terms that could reveal them.

    A term is unsafe if it discloses at least ``threshold`` of an entity's information content and
    co-occurs with the entity, anywhere in the text, in at least ``min_support`` documents, since a
    single co-occurrence is not evidence. An unsafe word is generalised to its first ``stem_length``
    characters if that stem is safe by the same test, and is removed otherwise.
    """

    threshold: float = 0.9
    min_support: int = 2
    stem_length: int = 3

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` (kind, start, end, in code points) and the ``sanitised`` text.

        Spans are ordered by kind (email, ip, card, phone, generalised, removed), then start. A word
        that is unsafe for an entity is masked in every document that mentions the entity; documents
        without identifiers are unchanged. Null and empty texts have no spans and are unchanged.
        Every row counts as a document, including duplicates and rows with a null id. Empty input
        returns an empty result.
        """
        texts = project(docs, "text", row_key=ROW_KEY)
        with ScratchFolder(docs.sparkSession) as scratch:
            mentions = self._recurring_mentions(texts, scratch)
            unsafe_terms = scratch.stage(self._unsafe_terms(texts, mentions, scratch))
            to_mask = stage(_terms_to_mask(mentions, unsafe_terms))
        schema = "spans array<struct<kind: string, start: long, end: long>>, sanitised string"
        rewritten = make_text_udf(self._rewrite, schema)(
            "doc.text", "unsafe_words", "unsafe_stems"
        )
        return flatten_doc(
            join_staged_results(docs, to_mask, "left", row_key=ROW_KEY), rewritten
        )

    def _recurring_mentions(
        self, texts: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return ``n_entity`` and ``context`` per document and ``entity`` with enough support."""
        extracted = scratch.stage(
            texts.mapInArrow(self._mentions, from_arrow_schema(_MENTIONS_SCHEMA))
        )
        mentions = project(
            extracted,
            "row_key",
            entity="explode(transform(entities, e -> xxhash64(e)))",
        )
        entity_counts = aggregate(mentions, ["entity"], n_entity="count(*)")
        entity_counts = scratch.stage(
            entity_counts.where(f"n_entity >= {self.min_support}")
        )
        mentions = join_staged(
            mentions, entity_counts, ["entity"], "inner", salt_by="row_key"
        )
        contexts = extracted.select("row_key", "context").dropDuplicates(["row_key"])
        return lookup_join(mentions, contexts, ["row_key"], "inner", small=False)

    def _unsafe_terms(
        self, texts: DataFrame, mentions: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return the ``entity`` and ``term`` (word or stem) pairs that reach the risk threshold."""
        cooccurrences = project(
            mentions,
            "entity",
            "n_entity",
            term="explode(array_union(context.word, context.stem))",
        )
        pairs = aggregate(
            cooccurrences, ["entity", "n_entity", "term"], n_both="count(*)"
        )
        pairs = scratch.stage(pairs.where(f"n_both >= {self.min_support}"))

        partial_counts = texts.select("text").mapInArrow(
            self._term_tallies, "term long, n_term long"
        )
        candidate_terms = scratch.stage(pairs.select("term").distinct())
        # Every task emits counts for the common terms, so aggregate first to join each term once.
        # Use an inner join because Spark would push a semi join below the aggregation.
        term_counts = aggregate(partial_counts, ["term"], n_term="sum(n_term)")
        terms = scratch.stage(
            join_staged(term_counts, candidate_terms, ["term"], "inner")
        )

        n_docs = texts.count()
        pmi = f"ln({n_docs}d * n_both / n_term / n_entity)"
        is_unsafe = f"n_entity < {n_docs} and {pmi} >= {self.threshold} * ln({n_docs}d / n_entity)"
        return join_staged(pairs, terms, ["term"], "inner", salt_by="entity").where(
            is_unsafe
        )

    def _mentions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the distinct entities and shared context of each document that has identifiers."""
        for batch, texts in iter_text_slices(batches):
            records = [
                {
                    "row_key": key,
                    "entities": sorted(
                        {normalise_identifier(text, span) for span in spans}
                    ),
                    "context": self._context(text, spans),
                }
                for key, text in zip(batch["row_key"].to_pylist(), texts)
                if (spans := find_identifiers(text))
            ]
            yield pa.RecordBatch.from_pylist(records, _MENTIONS_SCHEMA)

    def _context(self, text: str, spans: Sequence[Span]) -> list[tuple[int, int]]:
        """Return the distinct (word, stem) hashes of the words outside the identifier spans."""
        words = Words.of([text], LETTERS_AND_DIGITS)
        terms = np.column_stack([words.hashes, words.stems(self.stem_length)])
        return sorted(set(map(tuple, terms[_is_outside_spans(words, spans)].tolist())))

    def _term_tallies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial document frequencies for the words and stems in a partition."""
        tokenised = (
            Words.of(texts, LETTERS_AND_DIGITS)
            for _, texts in iter_text_slices(batches)
        )
        distinct_terms = (
            distinct_per_text(terms, words.offsets)[:1]
            for words in tokenised
            for terms in (words.hashes, words.stems(self.stem_length))
        )
        for (terms,) in rebatch_arrays(distinct_terms, _TERMS_PER_BATCH):
            yield pa.record_batch(list(count_by_key(terms)), names=["term", "n_term"])

    def _rewrite(
        self, texts: pa.Array, words: pa.Array, stems: pa.Array
    ) -> tuple[list, list]:
        all_spans, sanitised = [], []
        columns = (
            decode_strings(texts),
            texts.is_valid().to_pylist(),
            words.to_pylist(),
            stems.to_pylist(),
        )
        for text, is_not_null, unsafe_words, unsafe_stems in zip(*columns):
            spans = find_identifiers(text)
            if unsafe_words:
                spans += self._term_spans(text, spans, unsafe_words, unsafe_stems)
            all_spans.append(spans)
            sanitised.append(self._masked(text, spans) if is_not_null else None)
        return all_spans, sanitised

    def _term_spans(
        self,
        text: str,
        spans: Sequence[Span],
        unsafe_words: list[int],
        unsafe_stems: list[int],
    ) -> list[Span]:
        words = Words.of([text], LETTERS_AND_DIGITS)
        is_unsafe = np.isin(words.hashes, unsafe_words) & _is_outside_spans(
            words, spans
        )
        stem_is_safe = ~np.isin(
            words.stems(self.stem_length), np.array(unsafe_stems, np.int64)
        )
        longer_than_stem = words.ends - words.starts > self.stem_length
        kinds = np.where(
            (stem_is_safe & longer_than_stem)[is_unsafe], GENERALISED, REMOVED
        ).tolist()
        return sorted(
            map(
                Span,
                kinds,
                words.starts[is_unsafe].tolist(),
                words.ends[is_unsafe].tolist(),
            )
        )

    def _masked(self, text: str, spans: Sequence[Span]) -> str:
        """Replace each span with its mask. Overlapping spans are merged and use the first mask."""
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
            if start >= cursor:
                stem = text[start : start + self.stem_length]
                parts += [
                    text[cursor:start],
                    f"{stem}*" if kind == GENERALISED else f"[{kind}]",
                ]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _terms_to_mask(mentions: DataFrame, unsafe_terms: DataFrame) -> DataFrame:
    """Collect each document's unsafe words, and any of their stems that are also unsafe."""
    words = project(unsafe_terms, "entity", word="term")
    stems = project(unsafe_terms, "entity", stem="term", unsafe_stem="term")
    doc_terms = mentions.selectExpr("row_key", "entity", "inline(context)")
    doc_terms = join_staged(
        doc_terms, words, ["entity", "word"], "left_semi", salt_by="row_key"
    )
    doc_terms = join_staged(
        doc_terms, stems, ["entity", "stem"], "left", salt_by="row_key"
    )
    return aggregate(
        doc_terms,
        ["row_key"],
        unsafe_words="collect_set(word)",
        unsafe_stems="collect_set(unsafe_stem)",
    )


def _is_outside_spans(words: Words, spans: Sequence[Span]) -> np.ndarray:
    """Return a boolean mask of the words in a single text that overlap no span."""
    is_outside = np.ones(len(words.starts), bool)
    for span in spans:
        first_overlap = words.ends.searchsorted(span.start, "right")
        is_outside[first_overlap : words.starts.searchsorted(span.end)] = False
    return is_outside
