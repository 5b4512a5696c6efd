"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Text blocks are sorted and ranked, then pairs of adjacent ranks are ranked repeatedly until a single rank
represents each document. Ranks are assigned by comparing actual values, so hash collisions cannot cause
false matches. Hashes only affect partitioning and sort order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import union_by_name
from cuadre.llm.batches import Columns, map_partitions
from cuadre.llm.corpus import prepare_texts, workspace
from cuadre.operators.joins import skew_aware_join
from cuadre.sources.scratch import Materializer, materialize

# A rank (the `name` column) is the partition ID followed by this many bits for the rank within the partition.
_RANK_BITS = 40
# Block metadata: `position` is the block's index and `width` is its document's block count at the current level.
_BLOCK_COLUMNS = ["doc_id", "position", "width", "text_sha256"]
_RANKED_SCHEMA = "doc_id long, position long, width long, text_sha256 string, name long, edge_value binary"


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips runs that are already a single space."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<!\x20))", " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they match after ``collapse_whitespace``; the smallest ID in each group is kept.
    The checksum of the normalized text is provided for comparing corpora and is not used for matching.

    Null texts are treated as empty. Each doubling of a text's block count adds one pass. Rows with a null ID
    are ignored, and the greatest text is used for duplicate IDs. Empty input produces empty output.
    """
    with workspace(docs.sparkSession) as materializer:
        blocks, completed_by_level = (
            _split_into_blocks(prepare_texts(docs), block_bytes),
            [],
        )
        while True:
            ranks = _assign_ranks(blocks, materializer)
            completed_by_level.append(
                ranks.where("width = 1").withColumn(
                    "level", F.lit(len(completed_by_level))
                )
            )
            pending = ranks.where("width > 1")
            if pending.isEmpty():
                break
            blocks = _pair_adjacent_ranks(pending)

        doc_ranks = union_by_name(completed_by_level).select(
            "level", "name", "doc_id", "text_sha256"
        )
        groups = doc_ranks.groupBy("level", "name").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        keep_id = F.coalesce("first_id", "doc_id")
        return materialize(
            skew_aware_join(
                doc_ranks,
                materializer(groups.where("copies > 1")),
                ["level", "name"],
                spread_by="doc_id",
            ).select(
                "doc_id",
                keep_id.alias("keep_id"),
                F.coalesce("copies", F.lit(1)).alias("group_size"),
                (keep_id == F.col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Build the first level by splitting each normalized text into one or more blocks."""
    position = F.col("position")
    return (
        texts.select(
            "doc_id", collapse_whitespace("text").cast("binary").alias("content")
        )
        .withColumn(
            "width", F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1))
        )
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn("text_sha256", F.when(position == 0, F.sha2("content", 256)))
        .select(
            *_BLOCK_COLUMNS,
            F.substring(
                "content", (position * block_bytes + 1).cast("int"), block_bytes
            ).alias("value")
        )
    )


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Build the next level by merging each pair of adjacent ranks. An unpaired final rank forms its own value."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    parent_columns = F.shiftright("position", 1).alias("position"), F.shiftright(
        F.col("width") + 1, 1
    ).alias("width")
    return ranks.groupBy("doc_id", *parent_columns).agg(
        F.max("text_sha256").alias("text_sha256"),
        F.concat_ws(":", F.hex(left), F.hex(right)).cast("binary").alias("value"),
    )


def _assign_ranks(blocks: DataFrame, materializer: Materializer) -> DataFrame:
    """Replace ``value`` with a rank (``name``) that two rows share if and only if their values are equal.

    Range partitioning can split runs of equal values, which spreads hot keys across tasks. Each partition
    is ranked independently, then values at partition boundaries are reconciled to their minimum rank.
    """
    sorted_blocks = (
        blocks.withColumn("lot", F.xxhash64("value"))
        .repartitionByRange("lot", "doc_id", "position")
        .sortWithinPartitions("lot", "value")
    )
    ranked = materializer(map_partitions(sorted_blocks, _rank_values, _RANKED_SCHEMA))
    canonical_rank = (
        F.min("name").over(Window.partitionBy("edge_value")).alias("agreed")
    )
    # Safe to broadcast: two ranks per partition, regardless of input size.
    boundary_ranks = F.broadcast(
        ranked.where(F.isnotnull("edge_value")).select("name", canonical_rank)
    )
    return ranked.join(boundary_ranks, "name", "left").select(
        *_BLOCK_COLUMNS, F.coalesce("agreed", "name").alias("name")
    )


def _rank_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Dense-rank a sorted partition, then emit its boundary values as extra rows with null block metadata."""
    last_rank = TaskContext.get().partitionId() << _RANK_BITS
    last_value = None
    first_hash, boundaries = None, []
    for batch in batches:
        values, hashes = batch["value"], batch["lot"].to_numpy()
        differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(values[0].as_py() != last_value, differs)
        ranks = last_rank + np.cumsum(is_new)
        yield {
            **{column: batch[column] for column in _BLOCK_COLUMNS},
            "name": ranks,
            "edge_value": pa.nulls(len(ranks)),
        }

        last_rank = ranks[-1]
        last_value = values[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_rows = np.flatnonzero(
            is_new & ((hashes == first_hash) | (hashes == hashes[-1]))
        )
        boundaries = [
            boundary
            for boundary in boundaries
            if boundary[0] in (first_hash, hashes[-1])
        ]
        boundaries += [
            (hashes[row], ranks[row], values[row].as_py()) for row in boundary_rows
        ]
    if boundaries:
        _, ranks, values = zip(*boundaries)
        yield {
            **dict.fromkeys(_BLOCK_COLUMNS, pa.nulls(len(boundaries))),
            "name": ranks,
            "edge_value": values,
        }
