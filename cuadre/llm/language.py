"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., 2013).
Probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from cuadre.llm.batches import Columns, map_partitions, map_texts, slice_text_batches
from cuadre.llm.corpus import sample_training_data
from cuadre.llm.features import (
    FEATURE_BITS,
    NUM_FEATURES,
    SPARSE_COLUMNS,
    SparseRow,
    SparseRows,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 3

# Hold out every fifth example of each language to select the temperature from the grid below.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)
# 32-bit golden ratio constant for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: ``alpha`` and ``beta`` for the learning rate, and the L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 3

    def fit(
        self,
        features: Sequence[SparseRow],
        train_indices: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Train on the rows at ``train_indices`` and return a feature-by-class weight matrix, mostly exact zeros."""
        z, n = np.zeros((2, NUM_FEATURES, targets.max() + 1), np.float32)
        for row_index in np.tile(train_indices, self.epochs):
            indices, values = features[row_index]
            z_old = z.take(indices, axis=0)
            n_old = n.take(indices, axis=0)
            weights = self._weights(z_old, n_old)
            errors = softmax(values @ weights)
            errors[targets[row_index]] -= 1
            gradient = np.outer(values, errors)
            n[indices] = n_new = n_old + gradient * gradient
            z[indices] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier fitted by ``train_language_model``. Its size depends only on the number of languages."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, including duplicate and null IDs.

        Predictions use only the text, without truncation. The result is ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages. Ties go to the first language in code point order.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"), _valid_text_or_null("text").alias("text")
        )
        return map_texts(
            texts, self._predict, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, batch: pa.RecordBatch) -> Columns:
        can_predict = batch["text"].is_valid().to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        predictions = np.full(len(can_predict), -1)
        scores = np.zeros(len(can_predict))
        if can_predict.any():
            features = _tf_idf(count_ngrams(batch["text"].drop_null()), self.idf)
            probabilities = softmax(features.dot(self.weights) / self.temperature)
            predictions[can_predict], scores[can_predict] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[predictions],
            "score": scores,
        }


def train_language_model(
    docs: DataFrame, max_examples: int = 5000, optimizer: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Weights and temperature are fitted on up to
    ``max_examples`` rows, sampled and deduplicated by ``doc_id``. If there are no training examples, such as
    for an empty table, the model has no languages.
    """
    labelled = docs.select(
        "doc_id",
        _valid_text_or_null("text").alias("text"),
        F.col("lang").alias("label"),
    )
    labelled = labelled.where(F.isnotnull("label"))
    idf = _inverse_document_frequencies(labelled.select("text"))

    def featurize(batch: pa.RecordBatch) -> Columns:
        features = _tf_idf(count_ngrams(batch["text"]), idf)
        return {"lot": batch["lot"], "label": batch["label"], **features.columns()}

    sample = sample_training_data(labelled.drop("label"), labelled, max_examples).where(
        F.isnotnull("text")
    )
    sample = sample.withColumn("lot", F.xxhash64("doc_id", "label"))
    examples = map_texts(sample, featurize, f"lot long, label string, {SPARSE_COLUMNS}")
    model = _fit(examples.toArrow(), idf, optimizer)
    # Arrow would otherwise retain the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def _fit(examples: pa.Table, idf: np.ndarray, optimizer: FtrlConfig) -> LanguageModel:
    if not examples.num_rows:
        return LanguageModel((), idf, np.zeros((NUM_FEATURES, 0), np.float32), 1.0)

    order = np.argsort(examples["lot"].to_numpy())
    languages, targets = np.unique(examples["label"].to_numpy(), return_inverse=True)
    features = [
        row for batch in examples.to_batches() for row in SparseRows.from_table(batch)
    ]
    is_holdout = np.zeros(len(targets), bool)
    for target in range(len(languages)):
        is_holdout[
            order[targets[order] == target][
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    weights = optimizer.fit(features, order[~is_holdout[order]], targets)
    logits = [
        values @ weights[indices] for indices, values in compress(features, is_holdout)
    ]
    temperature = (
        fit_temperature(np.array(logits, np.float64), targets[is_holdout])
        if logits
        else 1.0
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams in each lowercased text, treating non-letter ASCII characters as spaces."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer(
        "".join([*padded, " " * LONGEST_NGRAM]).encode("utf-32-le"), np.uint32
    )
    code_points = np.where(
        (code_points - ord("a") < 26) | (code_points > 127),
        code_points,
        np.uint32(ord(" ")),
    )

    features = np.empty((LONGEST_NGRAM, offsets[-1]), np.uint32)
    hash_state = np.zeros(offsets[-1], np.uint32)
    for lookahead, hashes in enumerate(features):
        hash_state = (
            hash_state
            ^ hash_state >> 15
            ^ code_points[lookahead : lookahead + len(hash_state)]
        ) * _HASH_FACTOR
        hashes[:] = hash_state >> (32 - FEATURE_BITS)
        # Map n-grams that cross a text boundary to feature 0. It occurs in every text, so it acts as the bias term.
        hashes[offsets[1:, None] - np.arange(1, lookahead + 1)] = 0
    return SparseRows.count(offsets_to_row_indices(offsets), features, len(padded))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples.

    Label smoothing with the weight of one example keeps a perfectly classified sample from driving it to zero.
    """
    num_examples, num_classes = logits.shape
    smoothed_labels = (
        np.eye(num_classes)[targets] * num_examples + 1 / num_classes
    ) / (num_examples + 1)
    scaled_logits = (logits / temperature for temperature in _TEMPERATURES)
    losses = [
        np.logaddexp.reduce(scaled, axis=1).sum() - (smoothed_labels * scaled).sum()
        for scaled in scaled_logits
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _valid_text_or_null(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\p{L}"), F.make_valid_utf8(column))


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.with_values(
        np.sqrt(counts.values) * idf[counts.indices]
    ).unit_length()


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    partial_counts = map_partitions(
        texts, _count_document_frequencies, "feature int, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(NUM_FEATURES)
    doc_freq[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freq[0]) / (1 + doc_freq))).astype(np.float32)


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    doc_freq = np.zeros(NUM_FEATURES, np.int64)
    for batch in slice_text_batches(batches):
        np.add.at(doc_freq, count_ngrams(batch["text"].drop_null()).indices, 1)
    observed_features = np.flatnonzero(doc_freq)
    yield {"feature": observed_features, "documents": doc_freq[observed_features]}
