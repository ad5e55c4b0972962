"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct, xxhash64

from shelfcast.llm.batches import (
    rebatch_arrays,
    list_array,
    decode_strings,
    count_by_key,
    make_text_udf,
    iter_text_slices,
)
from shelfcast.llm.staging import DOC_ID, flatten_doc
from shelfcast.llm.toxicity_features import (
    MAX_VOTES,
    STRENGTH_THRESHOLDS,
    Lexicon,
    NormalisedTexts,
    term_strength,
)
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.sources.scratch import ScratchFolder

TOXICITY_THRESHOLD = 0.3

_IS_CALIBRATION_ROW = "pmod(text_key, 4) = 0"
_TERMS_PER_BATCH = 2**21
_ROWS_PER_TRAINING_TASK = 10_000
# Isotonic calibration produces many ties; blending in the raw score at this weight keeps the ranking.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Without trees, every text scores ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the calibrated probability that the whole text is toxic.

        Only the text column is used, and null is scored as an empty string. Rows are processed
        independently, so duplicates are preserved and empty input gives empty output.
        """
        return flatten_doc(self._scored(docs), struct("toxicity"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        return self._scored(docs).where(col("toxicity") < threshold).select("doc.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        df = project(docs, "text", doc="struct(*)")
        if self.trees is None:
            return df.withColumn("toxicity", lit(self.toxic_share))
        df = _with_raw_score(
            df.withColumn("features", _build_feature_vector(self.lexicon)), self.trees
        )
        score = col("calibrated") * (1 - _TIE_BREAK) + col("raw_score") * _TIE_BREAK
        return self.calibration.transform(df).withColumn("toxicity", score)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_docs: int = 50_000,
    max_lexicon_terms: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 3,
    min_leaf_docs: int = 5,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic).

    Up to ``max_training_docs`` labelled ids are sampled by hash. The lexicon is built from this
    sample and limited to the ``max_lexicon_terms`` strongest terms. The sample is split 75/25 into
    training and calibration sets; if either would lack a class, the full sample is used for both.
    To avoid overfitting to label noise, each tree split considers a third of the features and each
    leaf needs at least ``min_leaf_docs`` texts, or half the minority class if that is smaller.

    Labels with a null id or value are skipped. Texts are deduplicated and treated as toxic if any
    of their labels is. With only one class the model scores every text as that class, and without
    labels as 0.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        sample = scratch.stage(_sample_labelled_texts(docs, labels, max_training_docs))
        n_texts, toxic_share, n_strata = sample.selectExpr(
            "count(*)",
            "nvl(avg(label), 0d)",
            f"count(distinct label, {_IS_CALIBRATION_ROW})",
        ).first()
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)
        lexicon = _learn_lexicon(sample, toxic_share, max_lexicon_terms)
        features_df = sample.select(
            "text_key",
            "label",
            _build_feature_vector(lexicon, "label").alias("features"),
        )
        train_df = calibration_df = features_df = scratch.stage(features_df)
        if n_strata == 4:
            train_df, calibration_df = features_df.where(
                f"not {_IS_CALIBRATION_ROW}"
            ), features_df.where(_IS_CALIBRATION_ROW)

        # A deterministic order makes the trees independent of how the input was partitioned.
        train_df = train_df.orderBy("text_key").limit(n_texts)
        minority_count = round(n_texts * min(toxic_share, 1 - toxic_share))
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=max(min(min_leaf_docs, minority_count // 2), 1),
            featureSubsetStrategy="onethird",
            stepSize=0.2,
            maxBins=128,
            seed=0,
        )
        trees = classifier.fit(
            train_df.repartition(math.ceil(n_texts / _ROWS_PER_TRAINING_TASK))
        )
        calibrator = IsotonicRegression(
            featuresCol="raw_score", predictionCol="calibrated"
        )
        return ToxicityModel(
            toxic_share,
            lexicon,
            trees,
            calibrator.fit(_with_raw_score(calibration_df, trees)),
        )


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    labels = project(labels, doc_id=DOC_ID, label="int(int(toxic) > 0)").dropna()
    doc_labels = aggregate(labels, ["doc_id"], label="max(label)").orderBy(
        xxhash64("doc_id")
    )
    texts = project(docs, doc_id=DOC_ID, text="coalesce(text, '')")
    texts = texts.join(broadcast(doc_labels.limit(limit)), "doc_id")
    texts = assign(texts, text_key="xxhash64(text)")
    return aggregate(texts, ["text_key"], text="first(text)", label="max(label)")


def _learn_lexicon(sample: DataFrame, toxic_share: float, limit: int) -> Lexicon:
    partial_counts = sample.drop("text_key").mapInArrow(
        _term_tallies, "term long, label int, n long"
    )
    term_counts = aggregate(
        partial_counts, ["term"], toxic="sum(n * label)", clean="sum(n * (1 - label))"
    )
    # Allow for leave-one-out features: excluding a clean text's own votes raises term strength.
    adjusted_clean = expr(f"greatest(clean - {MAX_VOTES}, 0)")
    strength = term_strength(col("toxic"), adjusted_clean, toxic_share)
    top_terms = (
        term_counts.where(strength >= STRENGTH_THRESHOLDS[0])
        .orderBy(strength.desc(), "term")
        .limit(limit)
        .toArrow()
    )
    terms, toxic_votes, clean_votes = (
        column.to_numpy() for column in top_terms.columns
    )
    return Lexicon(pd.Index(terms), toxic_votes, clean_votes, toxic_share)


def _term_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial vote counts by term and label for the documents in one partition."""

    def iter_term_labels() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch, texts in iter_text_slices(batches):
            normalised = NormalisedTexts(texts)
            labels = batch["label"].to_numpy().astype(np.int8)
            for positions, terms in normalised.terms():
                votes, is_first = normalised.votes(positions, terms)
                vote_indices = np.repeat(np.flatnonzero(is_first), votes[is_first])
                yield terms[vote_indices], labels[
                    normalised.words.owners_of(positions[vote_indices])
                ]

    for terms, labels in rebatch_arrays(iter_term_labels(), _TERMS_PER_BATCH):
        for label in (0, 1):
            unique_terms, counts = count_by_key(terms[labels == label])
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "label": np.full(len(counts), label, np.int32),
                    "n": counts,
                }
            )


def _build_feature_vector(lexicon: Lexicon, *label_cols: str) -> Column:
    def compute_features(texts: pa.Array, *labels: pa.Array) -> list[pa.Array]:
        matrix = lexicon.features(
            decode_strings(texts), *(column.to_numpy() for column in labels)
        )
        return [
            list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
        ]

    return array_to_vector(
        make_text_udf(compute_features, "values array<double>")("text", *label_cols)[
            "values"
        ]
    )


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw_score", vector_to_array(col("probability"))[1]
    )
