"""Language identification with a byte-level convolutional neural network (CNN).

Each text is split into fixed-length windows. A window passes through a byte embedding, convolution
filters of several widths, global max pooling and a softmax output layer. The probabilities for a
text are the mean over all its windows, weighted by their number of non-padding bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from shelfcast.llm.batches import lengths_to_offsets, slice_by_bytes, make_text_udf
from shelfcast.llm.staging import with_struct_fields
from shelfcast.sources.tables import create_small_dataframe

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Padding byte for the last window of a text; it never occurs in UTF-8.
_PAD = 0xFF
_WINDOWS_PER_BATCH = 64
_WINDOWS_PER_SAMPLED_TEXT = 8


@dataclass
class ByteNetwork:
    """Byte-level CNN. Filters share one matrix; ``mask`` zeroes weights beyond a filter's width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    mask: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteNetwork:
        fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * _EMBEDDING_SIZE
        mask = np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None] < fan_in
        weights = (
            rng.normal(size=(256, _EMBEDDING_SIZE)),
            rng.normal(size=mask.shape) * mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), n_classes)) / len(fan_in),
            np.zeros(n_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights), mask)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``parameters``."""
        ngrams, patches, feature_maps = self._convolve(windows)
        pooled, d_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(labels))
        d_logits[rows, labels] -= 1
        d_logits /= len(labels)
        d_max = (d_logits @ self.output.T) * (pooled > 0)

        # Max pooling backpropagates only through each filter's argmax position.
        max_indices = (feature_maps.argmax(axis=0), rows[:, None])
        d_filters = np.einsum("wfi,wf->if", patches[max_indices], d_max) * self.mask
        d_embedding = np.zeros_like(self.embedding)
        d_patches = (d_max[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        np.add.at(d_embedding, ngrams[max_indices].ravel(), d_patches)
        return [
            d_embedding,
            d_filters,
            d_max.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, indexed by (position, window)."""
        padded = np.full(
            (windows.shape[1] + _MAX_FILTER_WIDTH - 1, len(windows)), _PAD, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        ngrams = sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (*ngrams.shape[:2], -1)
        return ngrams, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, max_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_features + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    network: ByteNetwork

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, using only the full ``text``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model has no languages. Ties are broken alphabetically. Rows are scored independently, so
        duplicate rows are preserved and empty input gives empty output.
        """
        predict_udf = make_text_udf(self._predict, "lang_pred string, score double")
        return with_struct_fields(docs, predict_udf("text"))

    def _predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(pc.match_substring_regex(texts, _LETTER))
        if not self.languages:
            return predictions, scores
        windows, offsets = split_into_windows(texts.take(valid_indices))
        weights = (windows != _PAD).sum(axis=1).astype(np.float64)
        for row, start, end in zip(valid_indices.to_pylist(), offsets, offsets[1:]):
            # Batches never span texts, so rounding cannot make a score depend on adjacent rows.
            batches = (
                slice(batch_start, min(batch_start + _WINDOWS_PER_BATCH, end))
                for batch_start in range(start, end, _WINDOWS_PER_BATCH)
            )
            totals = sum(
                weights[batch] @ self.network.probabilities(windows[batch])
                for batch in batches
            )
            predictions[row], scores[row] = (
                self.languages[totals.argmax()],
                totals.max() / totals.sum(),
            )
        return predictions, scores


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    max_training_windows: int = 40_000,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Training uses at most ``max_training_windows`` distinct windows. They are sampled by hash,
    roughly balanced across languages, and spread over the full length of each text.
    """
    sample = _sample_windows(labelled_docs, max_training_windows)
    languages = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(len(languages), filters_per_width, rng)
    if languages:
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        windows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8)
        _train(network, windows.reshape(-1, WINDOW_BYTES), labels, steps, rng)
    return LanguageModel(languages, network)


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows with A-Z lowercased, and the offsets of each text's windows."""
    encoded = texts.cast(pa.binary()).to_pylist()
    padded = [
        text.lower() + bytes([_PAD]) * (-len(text) % WINDOW_BYTES) for text in encoded
    ]
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, lengths_to_offsets([len(text) // WINDOW_BYTES for text in padded])


def _sample_windows(labelled_docs: DataFrame, limit: int) -> pa.Table:
    docs = labelled_docs.selectExpr("string(lang) as lang", "text").filter(
        "lang is not null"
    )
    lang_counts = docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Short texts yield fewer windows, so sample twice the minimum number of texts.
    texts_per_lang = 2 * limit / _WINDOWS_PER_SAMPLED_TEXT / max(len(lang_counts), 1)
    fractions = [(lang, texts_per_lang / count) for lang, count in lang_counts]
    fractions_df = create_small_dataframe(
        labelled_docs.sparkSession, fractions, "lang string, share double"
    )
    sampled = docs.join(broadcast(fractions_df), "lang").filter(
        expr(f"pmod(xxhash64(text), {2**40}) < share * {2**40}")
        & col("text").rlike(_LETTER)
    )
    windows = sampled.mapInArrow(
        _select_spaced_windows, "lang string, window binary"
    ).distinct()
    return windows.orderBy(xxhash64("window"), "lang").limit(limit).toArrow()


def _select_spaced_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        windows, offsets = split_into_windows(chunk["text"])
        positions = np.linspace(
            offsets[:-1], offsets[1:] - 1, _WINDOWS_PER_SAMPLED_TEXT
        )
        indices = np.unique(positions.round().astype(np.int64))
        langs = chunk["lang"].take(np.searchsorted(offsets, indices, side="right") - 1)
        yield pa.record_batch(
            {"lang": langs, "window": [row.tobytes() for row in windows[indices]]}
        )


def _train(
    network: ByteNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train with Adam and learning rate decay, cropping half the windows to mimic short texts."""
    first_moments = [np.zeros_like(param) for param in network.parameters()]
    second_moments = [np.zeros_like(param) for param in network.parameters()]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_BATCH)
        lengths = rng.integers(4, 2 * WINDOW_BYTES, size=(len(batch_indices), 1))
        cropped = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], _PAD
        )
        lr = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradients(cropped, labels[batch_indices])
        for param, grad, m, v in zip(
            network.parameters(), gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
