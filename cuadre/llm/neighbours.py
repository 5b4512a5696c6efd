"""Cosine nearest-neighbour search using a block matrix join on int8-quantised vectors with exact rescoring."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import concat_ranges, find_run_offsets
from cuadre.llm.batches import Columns, flatten_lists, map_groups, map_partitions
from cuadre.llm.corpus import deduplicate_by_id

# Maximum number of elements a task holds in one matrix product or one rescoring batch.
_WORKING_CELLS = 1 << 20
# Allows for rounding error in the bounds themselves, which are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_INT8_MAX = 127


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    *,
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each is partitioned into blocks of about ``block_rows`` vectors,
    and each pair of blocks is processed as one tile; neither input is broadcast. A tile multiplies int8-quantised
    vectors, prunes pairs that cannot reach the top ``k`` even with worst-case quantisation error, and rescores
    the rest in double precision. The bounds are conservative, so the result matches a brute-force search.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Vectors that are
    null, empty, all zero or contain a null or non-finite value are excluded, and vectors of different dimensions
    are not compared. Rows with a null id are ignored, and duplicate ids keep the maximum vector.
    The result is empty if either input is empty.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    grid_rows, grid_cols = (
        math.ceil(df.count() / block_rows) or 1 for df in (queries, vectors)
    )
    tiled_queries = queries.withColumns(
        {
            "is_query": F.lit(True),
            "row": _assign_block_id(grid_rows),
            "column": _explode_block_ids(grid_cols),
        }
    )
    tiled_vectors = vectors.withColumns(
        {
            "is_query": F.lit(False),
            "row": _explode_block_ids(grid_rows),
            "column": _assign_block_id(grid_cols),
        }
    )
    tiles = tiled_queries.unionByName(tiled_vectors).withColumn(
        "dimension", F.size("embedding")
    )
    top_k_per_tile = map_groups(
        tiles,
        ["row", "column", "dimension"],
        lambda tile: _search_tile(tile, k, skip_own_id),
        "query_id long, vec_ids array<long>, scores array<double>",
    )
    return map_partitions(
        top_k_per_tile.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _merge_tiles(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vectors = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id")
    return vectors.where(is_finite & F.exists("embedding", lambda x: x != 0))


def _assign_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


@dataclass(frozen=True)
class Block:
    """Vectors and their int8 quantisation: ``codes * scales`` is within L2 distance ``errors`` of the unit vector."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, values: np.ndarray) -> "Block":
        # Scaling by a power of two prevents overflow when squaring and leaves the cosines bit-identical.
        values = np.ldexp(
            values.astype(np.float64),
            -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1],
        )
        norms = np.sqrt((values * values).sum(axis=1))
        unit_vectors = values / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(
            ids,
            values,
            norms,
            codes,
            scales.astype(np.float32),
            errors.astype(np.float32),
        )

    def __getitem__(self, rows: slice) -> "Block":
        return Block(*(column[rows] for column in vars(self).values()))

    def cosine_bounds(self, other: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine similarity, using the Cauchy-Schwarz inequality."""
        # NumPy matrix multiplication is only fast for floats, so pick one that represents the integer sums exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
        )
        estimate = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimate *= np.outer(self.scales, other.scales)
        error_bound = np.outer(1 + self.errors, 1 + other.errors) - np.float32(
            1 - _ROUNDING_TOLERANCE
        )
        return estimate - error_bound, estimate + error_bound

    def cosines(
        self, rows: np.ndarray, other: "Block", columns: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarity for the given pairs, summing each separately so equal vectors tie exactly."""
        num_batches = len(rows) * self.values.shape[1] // _WORKING_CELLS + 1
        batches = zip(
            np.array_split(rows, num_batches), np.array_split(columns, num_batches)
        )
        dot_products = np.concatenate(
            [
                (self.values[left] * other.values[right]).sum(axis=1)
                for left, right in batches
            ]
        )
        return dot_products / (self.norms[rows] * other.norms[columns])


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> Columns:
    """Return the top ``k`` candidates within a tile for each of its queries, nearest first."""
    results = {"query_id": [], "vec_ids": [], "scores": []}
    sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
    if not all(side.num_rows for side in sides):
        return results
    all_queries, candidates = (
        Block.quantise(
            side["vec_id"].to_numpy(),
            flatten_lists(side["embedding"])[0].reshape(side.num_rows, -1),
        )
        for side in sides
    )
    batch_size = max(1, _WORKING_CELLS // len(candidates.ids))
    kth = max(0, len(candidates.ids) - k)
    for start in range(0, len(all_queries.ids), batch_size):
        queries = all_queries[start : start + batch_size]
        lower, upper = queries.cosine_bounds(candidates)
        is_excluded = (queries.ids[:, None] == candidates.ids) & skip_own_id
        lower[is_excluded] = -np.inf
        kth_lower_bound = np.partition(lower, kth, axis=1)[:, kth]
        rows, columns = np.nonzero((upper >= kth_lower_bound[:, None]) & ~is_excluded)

        scores = queries.cosines(rows, candidates, columns)
        ids = candidates.ids[columns]
        offsets = find_run_offsets(rows)
        counts = np.minimum(np.diff(offsets), k)
        top_k_indices = np.lexsort((ids, -scores, rows))[
            concat_ranges(offsets[:-1], counts)
        ]
        results["query_id"] += queries.ids[rows[offsets[:-1]]].tolist()
        results["vec_ids"] += np.split(ids[top_k_indices], np.cumsum(counts))[:-1]
        results["scores"] += np.split(scores[top_k_indices], np.cumsum(counts))[:-1]
    return results


def _merge_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Merge each query's per-tile results by streaming them through a heap of size ``k``."""

    def iter_ranked_rows() -> Iterator[tuple]:
        tile_results = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, group in groupby(tile_results, key=itemgetter(0)):
            entries = (
                (-score, vec_id)
                for _, vec_ids, scores in group
                for vec_id, score in zip(vec_ids, scores)
            )
            for rank, (negated_score, vec_id) in enumerate(
                heapq.nsmallest(k, entries), start=1
            ):
                yield query_id, rank, vec_id, -negated_score

    rows = iter_ranked_rows()
    while chunk := list(islice(rows, 10_000)):
        yield dict(zip(("query_id", "rank", "vec_id", "score"), zip(*chunk)))
