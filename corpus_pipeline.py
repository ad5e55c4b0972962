"""Pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.line_dedup import drop_repeated_blocks
from shelfcast.llm.mixing import mix_sources, compute_sampling_rates
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import read_corpus_table
from shelfcast.llm.toxicity import fit_toxicity_model
from shelfcast.sources.scratch import ScratchFolder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``labels`` and drop toxic documents. Null text is scored as empty."""
    return fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines seen in earlier documents. Null or empty input texts are kept."""
    return drop_repeated_blocks(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per cluster and all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by sqrt(size)."""
    return mix_sources(docs, compute_sampling_rates(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in shared scratch storage.

    Extra columns are passed through. An empty input produces an empty result.
    """
    scratch = ScratchFolder(spark)
    docs = read_corpus_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = scratch.stage(apply_stage(spark, docs, sf_dir))
    return docs
