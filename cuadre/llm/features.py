"""Sparse feature rows, as the classifiers compute them in tasks and train on them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cuadre.llm.arrays import row_sums, find_run_offsets
from cuadre.llm.batches import Columns, list_column, flatten_lists

# Features are hashed into a space of fixed size, which bounds every model that is sent to the executors.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
SPARSE_COLUMNS = "indices array<int>, values array<float>"

# The indices of a row's features, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """Row ``i`` has ``values`` at ``indices``, both from ``bounds[i]`` to ``bounds[i + 1]``."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, features: np.ndarray, row_count: int
    ) -> "SparseRows":
        """How often each feature occurs in each row, from the row and the feature of every occurrence."""
        key = np.promote_types(np.min_scalar_type(row_count << FEATURE_BITS), np.uint32)
        keys = np.sort(
            rows.astype(key) << FEATURE_BITS | features.astype(key, copy=False),
            axis=None,
        )
        runs = find_run_offsets(keys)
        distinct = keys[runs[:-1]]
        bounds = np.searchsorted(
            distinct, np.arange(row_count + 1, dtype=key) << FEATURE_BITS
        )
        return cls(
            (distinct & (NUM_FEATURES - 1)).astype(np.int32),
            np.diff(runs).astype(np.float32),
            bounds,
        )

    @classmethod
    def from_table(cls, table: pa.Table | pa.RecordBatch) -> "SparseRows":
        """The inverse of ``columns``."""
        return cls(flatten_lists(table["indices"])[0], *flatten_lists(table["values"]))

    def columns(self) -> Columns:
        """The rows as ``SPARSE_COLUMNS``."""
        return {
            "indices": list_column(self.indices, self.bounds),
            "values": list_column(self.values, self.bounds),
        }

    def __iter__(self) -> Iterator[SparseRow]:
        return (self[row] for row in range(len(self.bounds) - 1))

    def __getitem__(self, row: int) -> SparseRow:
        span = slice(self.bounds[row], self.bounds[row + 1])
        return self.indices[span], self.values[span]

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(self.indices, values, self.bounds)

    def beside(self, other: "SparseRows") -> "SparseRows":
        """Every row followed by the same row of ``other``."""
        ends = np.repeat(self.bounds[1:], np.diff(other.bounds))
        indices = np.insert(self.indices, ends, other.indices)
        values = np.insert(self.values, ends, other.values)
        return SparseRows(indices, values, self.bounds + other.bounds)

    def unit_length(self) -> "SparseRows":
        """Every row divided by its Euclidean norm."""
        norms = np.sqrt(row_sums(self.values * self.values, self.bounds))
        return self.with_values(self.values / np.repeat(norms, np.diff(self.bounds)))

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix that has a row per feature."""
        return row_sums(
            matrix.take(self.indices, axis=0) * self.values[:, None], self.bounds
        ).astype(np.float64)
