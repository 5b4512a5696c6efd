"""Quality scoring with a factorisation machine (Rendle, 2010) on hashed words, text statistics and metadata.

Each pairwise feature interaction is the inner product of two latent vectors. The sum over all pairs equals
half of "the square of the sum minus the sum of the squares", so scoring is linear in the length of the text.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cuadre.llm.arrays import offsets_to_row_indices, row_sums
from cuadre.llm.batches import (
    Columns,
    list_column,
    flatten_lists,
    map_texts,
    flatten_texts,
)
from cuadre.llm.corpus import sample_training_data
from cuadre.llm.features import NUM_FEATURES, SPARSE_COLUMNS, SparseRows
from cuadre.llm.words import split_words

# Byte classes whose relative frequencies describe a text's structure. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b" \t\r",
    b"\n",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
NUM_STATISTICS = _NUM_BYTE_CLASSES + 6


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a global ``bias`` and, per feature, a weight (column 0 of ``parameters``) and latent factors."""

    bias: float
    parameters: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Compute each row's logit as the sum of the bias, linear terms and pairwise feature interactions."""
        terms = (
            self.parameters.take(features.indices, axis=0) * features.values[:, None]
        )
        sums = row_sums(terms, features.bounds).astype(np.float64)
        sum_squares = row_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.bounds
        )
        return (
            self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2
        )

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        rank: int = 4,
        *,
        steps: int = 15_000,
        learning_rate: float = 0.05,
        l2: float = 0.002,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad, over full shuffled epochs totalling about ``steps`` examples."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros((NUM_FEATURES + NUM_STATISTICS, 1 + rank), np.float32)
        seen_indices = np.unique(features.indices)
        parameters[seen_indices, 1:] = rng.normal(0, 0.02, (len(seen_indices), rank))
        # A positive initial accumulator stops a word that occurs once from taking a full step towards its label.
        grad_squares = np.full_like(parameters, 0.1)
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        bias_grad_squares = 1.0

        for _ in range(math.ceil(steps / max(len(labels), 500))):
            for row in rng.permutation(len(labels)):
                indices, values = features[row]
                active_params = parameters.take(indices, axis=0)
                terms = active_params * values[:, None]
                sums = terms.sum(axis=0)
                partials = sums - terms
                logit = bias + sums[0] + np.vdot(terms[:, 1:], partials[:, 1:]) / 2
                error = float(sigmoid(logit) - labels[row])
                partials[:, 0] = 1
                gradient = error * values[:, None] * partials + l2 * active_params
                grad_squares[indices] = accumulated = (
                    grad_squares.take(indices, axis=0) + gradient * gradient
                )
                parameters[indices] = (
                    active_params - learning_rate * gradient / np.sqrt(accumulated)
                )
                bias_grad_squares += error * error
                bias -= learning_rate * error / math.sqrt(bias_grad_squares)
        return cls(bias, parameters)


@dataclass(frozen=True)
class QualityModel:
    """The fixed-size quality classifier returned by ``train_quality_model``."""

    machine: FactorisationMachine
    centres: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row, even with duplicate or null ids.

        Scores depend only on the full text and the metadata columns. Null text is treated as empty, null metadata
        is a distinct value, and identical inputs get identical scores. Empty input returns an empty result.
        """
        return map_texts(
            _prepare_inputs(docs, self.metadata),
            self._score,
            "doc_id long, score double",
        )

    def _score(self, batch: pa.RecordBatch) -> Columns:
        features = _with_statistics(
            *_extract_features(batch), self.centres, self.spreads
        )
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(self.machine.logits(features)),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    max_examples: int = 5000,
    rank: int = 4,
) -> QualityModel:
    """Train a quality model on at most ``max_examples`` documents whose ``label`` in ``labels`` is 0 or 1.

    ``metadata`` lists columns of ``docs`` to use as extra features; numeric ones are bucketed by order of magnitude.
    Other label values and labels with no matching document are ignored. Duplicate ids count once, with their
    maximum label. If there are no training examples, every text scores 0.5.
    """

    def featurize(batch: pa.RecordBatch) -> Columns:
        hashed_features, statistics = _extract_features(batch)
        dense = list_column(
            statistics.ravel(), NUM_STATISTICS * np.arange(len(statistics) + 1)
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "statistics": dense,
            **hashed_features.columns(),
        }

    inputs = _prepare_inputs(docs, metadata)
    labels = labels.where(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    sample = sample_training_data(
        inputs, labels.join(inputs, "doc_id", "left_semi"), max_examples
    )
    schema = f"doc_id long, label int, statistics array<double>, {SPARSE_COLUMNS}"
    examples = map_texts(sample, featurize, schema).toArrow().sort_by("doc_id")

    statistics = flatten_lists(examples["statistics"])[0].reshape(-1, NUM_STATISTICS)
    observed = statistics if len(statistics) else np.zeros((1, NUM_STATISTICS))
    means = observed.mean(axis=0)
    scales = observed.std(axis=0) + 0.02
    features = _with_statistics(
        SparseRows.from_table(examples), statistics, means, scales
    )
    fm_model = FactorisationMachine.fit(features, examples["label"].to_numpy(), rank)
    return QualityModel(fm_model, means, scales, tuple(metadata))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_column(name: str):
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        magnitude = F.round(F.asinh(F.col(name).cast("double")))
        return F.xxhash64(F.lit(name), magnitude if is_numeric else F.col(name))

    hashes = F.array(*map(hash_column, metadata)).cast("array<long>")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        hashes.alias("metadata"),
    )


def _extract_features(batch: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
    """Return each text's hashed word and metadata features, and its ``NUM_STATISTICS`` dense statistics."""
    data, offsets = flatten_texts(batch["text"])
    words = split_words(data, offsets)
    num_rows = batch.num_rows
    word_rows = offsets_to_row_indices(words.bounds)
    term_counts = SparseRows.count(word_rows, words.hashes % NUM_FEATURES, num_rows)
    metadata_hashes, metadata_offsets = flatten_lists(batch["metadata"])
    metadata_counts = SparseRows.count(
        offsets_to_row_indices(metadata_offsets),
        metadata_hashes % NUM_FEATURES,
        num_rows,
    )
    hashed_features = (
        term_counts.with_values(np.sqrt(term_counts.values))
        .unit_length()
        .beside(metadata_counts.unit_length())
    )

    byte_class_counts = np.bincount(
        offsets_to_row_indices(offsets) * _NUM_BYTE_CLASSES + _CLASS_OF_BYTE.take(data),
        minlength=num_rows * _NUM_BYTE_CLASSES,
    )
    repeats_previous_word = np.zeros(len(word_rows), bool)
    repeats_previous_word[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    word_counts = np.diff(words.bounds)
    divisor = np.maximum(word_counts, 1)
    statistics = [
        np.sqrt(
            byte_class_counts.reshape(num_rows, _NUM_BYTE_CLASSES)
            / np.maximum(np.diff(offsets), 1)[:, None]
        ),
        np.log1p(word_counts),
        1 / np.sqrt(divisor),
        np.log1p(row_sums(words.lengths, words.bounds) / divisor),
        row_sums(words.lengths <= 3, words.bounds, np.int64) / divisor,
        row_sums(repeats_previous_word, words.bounds, np.int64) / divisor,
        np.diff(term_counts.bounds) / divisor,
    ]
    return hashed_features, np.column_stack(statistics)


def _with_statistics(
    hashed_features: SparseRows,
    statistics: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
) -> SparseRows:
    """Standardise the statistics and append them after the hashed features."""
    values = ((statistics - means) / scales).clip(-6, 6).astype(np.float32).ravel() / 2
    indices = np.tile(
        np.arange(NUM_FEATURES, NUM_FEATURES + NUM_STATISTICS, dtype=np.int32),
        len(statistics),
    )
    return hashed_features.beside(
        SparseRows(indices, values, NUM_STATISTICS * np.arange(len(statistics) + 1))
    )
