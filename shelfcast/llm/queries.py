"""Queries over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Models are trained with one fold of the documents held out, so each result also shows how well they
generalise to unseen text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import find_benchmark_overlap
from shelfcast.llm.identifiers import KINDS
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.line_dedup import remove_repeated_blocks
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.mixing import mix_sources, compute_sampling_rates
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.sanitisation import Sanitiser
from shelfcast.llm.text_likelihood import fit_suffix_tree
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from shelfcast.operators.frames import project


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), MinHash(threshold=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = fit_language_model(docs.filter(f"not {held_out}")).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{held_out} as held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks found in earlier documents, counting the lines and characters removed."""
    docs = project(
        read_corpus_table(spark, data_dir), "doc_id", "text", before="length(text)"
    )
    return project(
        remove_repeated_blocks(docs),
        "doc_id",
        "text",
        n_lines_removed="bigint(size(removed_lines))",
        n_chars_removed="bigint(coalesce(before - length(text), 0))",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, a digest of those spans, and all spans to mask."""

    def serialise_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return project(
        Sanitiser().sanitise(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        ),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
            for kind in KINDS
        },
        base_sha256=f"sha2({serialise_spans(f'filter(spans, s -> s.kind in {KINDS})')}, 256)",
        spans=serialise_spans("spans"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than ``limit`` tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer_path).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) as n_bytes",
        "n_tokens",
        f"n_tokens > {limit} as over_limit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"not {held_out}"
    )
    return project(
        fit_toxicity_model(docs, train_labels).score(docs),
        "doc_id",
        held_out=held_out,
        score="toxicity",
        predicted=f"int(toxicity >= {TOXICITY_THRESHOLD}d)",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = fit_suffix_tree(docs.filter(f"not {held_out}"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{held_out} as held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L as train_tokens",
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return project(
        find_benchmark_overlap(read_corpus_table(spark, data_dir), benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256)",
        contaminated="n_hit > 0",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs))


def _in_fold(fold: int, of: int) -> str:
    """Build an SQL predicate selecting one fold of the ids. A null id is in no fold (yields null)."""
    return f"(crc32(string(doc_id)) % {of} = {fold})"
