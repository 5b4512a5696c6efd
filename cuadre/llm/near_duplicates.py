"""Near-duplicate clustering by weighted Jaccard similarity: BagMinHash, LSH banding and exact verification.

Documents that share an LSH bucket are candidates, but candidate pairs are never enumerated. The smallest id in a
bucket is its *pivot*, and the documents in all buckets with that pivot are its *members*. Each member is first
verified against the pivot, which resolves a group of duplicates of any size in linear time. Only members that
remain in different connected components are compared pairwise, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project
from cuadre.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from cuadre.llm.bagminhash import Bags, build_shingle_bags, compute_signatures
from cuadre.llm.batches import Columns, list_column, map_groups, map_texts
from cuadre.llm.corpus import prepare_texts, workspace
from cuadre.operators.graphs import connected_components
from cuadre.operators.joins import skew_aware_join
from cuadre.sources.scratch import Materializer, materialize

_EDGE_SCHEMA = "node long, other long"
# Number of shingle columns per matrix multiplication within a tile.
_MATMUL_BLOCK_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and tiling settings for near-duplicate detection.

    LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``, which by default
    is 5e-8 at the threshold. Each side of a tile is limited to roughly ``tile_shingles`` shingles and
    ``tile_documents`` documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    tile_shingles: int = 1 << 17
    tile_documents: int = 512


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` per document.

    Two documents match if the weighted Jaccard similarity of their shingle multisets is at least the threshold.
    Clusters are the connected components of the matches, and ``class_id`` is the smallest id in the cluster.

    Words are case-sensitive and split on ASCII whitespace. A text shorter than one shingle only matches texts
    with the same words. Null text is treated as empty, and long texts are not truncated. Rows with a null id are
    ignored, and duplicate ids keep the maximum text. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as materializer:
        texts = prepare_texts(docs)
        members = _find_bucket_members(texts, config, materializer)
        # The id tables joined to the texts grow with the corpus. The hints stop Spark from broadcasting them on
        # small inputs, so the query plan and its resource usage per byte are the same at every scale.
        candidate_ids = members.select("doc_id").distinct().hint("shuffle_hash")
        candidate_texts = materializer(texts.join(candidate_ids, "doc_id")).hint(
            "merge"
        )
        members = members.where("doc_id <> pivot")
        pivot_edges = materializer(_find_pivot_edges(members, candidate_texts, config))
        components = connected_components(pivot_edges).toDF("doc_id", "component")

        members = materializer(
            _filter_cross_component(
                _with_component(members, components), "pivot", materializer
            )
        )
        candidates = materializer(
            _prune_candidates(members, candidate_texts, config, materializer)
        )
        if not candidates.isEmpty():
            members = materializer(
                _filter_cross_component(
                    members.join(candidates.drop("text"), "doc_id"),
                    "pivot",
                    materializer,
                )
            )
            cross_edges = materializer(
                _find_cross_component_edges(
                    members, candidates.drop("size"), config, materializer
                )
            )
            if not cross_edges.isEmpty():
                components = connected_components(cross_edges.union(components)).toDF(
                    "doc_id", "component"
                )

        component_stats = components.groupBy("component").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("members")
        )
        components = skew_aware_join(
            components, materializer(component_stats), "component", spread_by="doc_id"
        )
        class_id = F.coalesce("first_id", "doc_id")
        return materialize(
            project(
                texts.join(components, "doc_id", "left"),
                doc_id="doc_id",
                class_id=class_id,
                class_size=F.coalesce("members", F.lit(1)),
                kept=class_id == F.col("doc_id"),
            )
        )


def _find_bucket_members(
    texts: DataFrame, config: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Return distinct ``(pivot, doc_id)`` pairs for buckets with multiple documents, including the pivot itself."""

    def compute_bucket_keys(batch: pa.RecordBatch) -> Columns:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        signatures = compute_signatures(bags, config.bands * config.band_rows)
        band_hashes = (
            mix64(signatures).reshape(batch.num_rows, config.bands, -1).sum(axis=2)
        )
        # Add a bucket keyed on the whole bag, so exact duplicates are always compared with an identical pivot.
        bag_hashes = row_sums(
            mix64(bags.elements + bags.weights.view(np.uint64)), bags.bounds
        )
        keys = np.column_stack([band_hashes, bag_hashes]).view(np.int64)
        buckets = list_column(keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1))
        return {"doc_id": batch["doc_id"], "buckets": buckets}

    doc_buckets = materializer(
        map_texts(texts, compute_bucket_keys, "doc_id long, buckets array<long>")
    )
    members = doc_buckets.select(F.explode("buckets").alias("bucket"), "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("count")
    )
    pivots = materializer(buckets.where("count > 1"))
    members = skew_aware_join(
        members, pivots, "bucket", "inner", spread_by="doc_id", counts=pivots
    )
    return materializer(members.select("pivot", "doc_id").distinct())


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the member-to-pivot edges whose exact similarity meets the threshold."""

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        member_bags, pivot_bags = (
            build_shingle_bags(batch[name], config.shingle_words)
            for name in ("text", "pivot_text")
        )
        overlaps = np.array(
            [
                _overlap(*member_bags[row], *pivot_bags[row])
                for row in range(batch.num_rows)
            ]
        )
        matches = batch.filter(
            overlaps / (member_bags.sizes + pivot_bags.sizes - overlaps)
            >= config.threshold
        )
        return {"node": matches["doc_id"], "other": matches["pivot"]}

    pairs = skew_aware_join(
        members, texts.toDF("pivot", "pivot_text"), "pivot", "inner", spread_by="doc_id"
    )
    return map_texts(pairs.join(texts, "doc_id"), verify_pairs, _EDGE_SCHEMA)


def _overlap(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> int:
    positions = np.searchsorted(other_elements[:-1], elements)
    return np.minimum(weights, other_weights[positions]) @ (
        other_elements[positions] == elements
    )


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _filter_cross_component(
    df: DataFrame, key: str, materializer: Materializer
) -> DataFrame:
    """Keep the rows whose ``key`` appears in more than one ``component``."""
    has_multiple_components = (F.min("component") < F.max("component")).alias("mixed")
    shared_keys = materializer(
        df.groupBy(key).agg(has_multiple_components).where("mixed")
    )
    return skew_aware_join(df, shared_keys, key, "left_semi", spread_by="doc_id")


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``text`` for the members that could still match another component.

    A match requires the fraction of a document's shingles found in other components to meet the threshold. This
    exact check runs in linear time and prunes large buckets of documents that only share a passage.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        row_indices = offsets_to_row_indices(bags.bounds)
        id_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "component")
        }
        return {
            **id_columns,
            "size": bags.sizes[row_indices],
            "shingle": bags.elements.view(np.int64),
            "weight": bags.weights,
        }

    texts = texts.join(members.select("doc_id", "component").distinct(), "doc_id")
    # Exact duplicates share a component and all their buckets, so keep a single representative.
    texts = materializer(
        texts.groupBy("component", "text").agg(F.min("doc_id").alias("doc_id"))
    )
    schema = "doc_id long, component long, size long, shingle long, weight long"
    shingles = materializer(map_texts(texts, explode_shingles, schema))
    shared_shingles = _filter_cross_component(shingles, "shingle", materializer)
    shared_ratios = shared_shingles.groupBy("doc_id", "size").agg(
        (F.sum("weight") / F.col("size")).alias("share")
    )
    candidates = shared_ratios.where(F.col("share") >= config.threshold)
    return candidates.join(texts.hint("merge"), "doc_id").select(
        "doc_id", "size", "text"
    )


def _find_cross_component_edges(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Find edges between components by comparing the members of each pivot that are not yet connected.

    Members are hash-partitioned into chunks, and a tile is a pair of chunks. The largest component gets the last
    chunks, which are never paired with each other, so a few outliers in a huge group cost one pass over the group.
    """
    load = F.greatest(
        F.col("size") / config.tile_shingles, F.lit(1 / config.tile_documents)
    )
    component_loads = members.groupBy("pivot", "component").agg(
        F.sum(F.least(load, F.lit(1))).alias("load")
    )
    layouts = component_loads.groupBy("pivot").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.max("load")).alias("main_chunks"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_chunks"),
    )
    in_main = F.col("component") == F.col("main")
    doc_hash = F.xxhash64("doc_id")
    other_chunks = F.col("other_chunks")
    partner_chunks = F.sequence(
        F.lit(0), other_chunks - 1 + F.when(in_main, 0).otherwise(F.col("main_chunks"))
    )
    tiles = (
        skew_aware_join(
            members, materializer(layouts), "pivot", "inner", spread_by="doc_id"
        )
        .withColumn(
            "chunk",
            F.when(in_main, other_chunks + F.pmod(doc_hash, "main_chunks")).otherwise(
                F.pmod(doc_hash, other_chunks)
            ),
        )
        .join(texts.hint("merge"), "doc_id")
        .withColumn(
            "partner", F.explode(F.array_remove(partner_chunks, F.col("chunk")))
        )
        .select(
            "pivot",
            F.sort_array(F.array("chunk", "partner")).alias("tile"),
            "component",
            "text",
        )
    )
    return map_groups(
        tiles,
        ["pivot", "tile"],
        lambda tile: _build_tile_spanning_forest(tile, config),
        _EDGE_SCHEMA,
    ).distinct()


def _build_tile_spanning_forest(tile: pa.Table, config: SimilarityConfig) -> Columns:
    """Build a spanning forest of the tile's matches, which has fewer edges than rows however many pairs match."""
    bags = build_shingle_bags(tile["text"], config.shingle_words)
    overlaps = _pairwise_overlaps(bags)
    adjacency = (
        overlaps / (bags.sizes[:, None] + bags.sizes - overlaps) >= config.threshold
    )
    components = tile["component"].to_numpy().copy()
    src_nodes = []
    dst_nodes = []
    for row, is_match in enumerate(adjacency):
        to_merge = np.unique(components[is_match & (components != components[row])])
        src_nodes += to_merge.tolist()
        dst_nodes += [int(components[row])] * len(to_merge)
        components[np.isin(components, to_merge)] = components[row]
    return {"node": src_nodes, "other": dst_nodes}


def _pairwise_overlaps(bags: Bags) -> np.ndarray:
    """Compute the multiset overlap of each pair of different bags, using one column per n-th shingle occurrence."""
    occurrences = (
        np.repeat(bags.elements, bags.weights)
        + concat_ranges(0, bags.weights).view(np.uint64) * GOLDEN_GAMMA
    )
    rows = np.repeat(offsets_to_row_indices(bags.bounds), bags.weights)
    _, columns, doc_frequencies = np.unique(
        occurrences, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[columns] > 1
    rows = rows[is_shared]
    columns = (np.cumsum(doc_frequencies > 1) - 1)[columns[is_shared]]

    num_bags = len(bags.bounds) - 1
    block_ids = columns // _MATMUL_BLOCK_COLUMNS
    overlaps = np.zeros((num_bags, num_bags))
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        incidence = np.zeros((num_bags, _MATMUL_BLOCK_COLUMNS), np.float32)
        incidence[rows[in_block], columns[in_block] % _MATMUL_BLOCK_COLUMNS] = 1
        overlaps += incidence @ incidence.T
    return overlaps
