"""Bulk-synchronous best-fit bin packing of token pieces into training sequences.

Pieces are placed from longest to shortest, one size class per superstep. Each superstep range-partitions and sorts
its pieces and the gaps (free space in open sequences) by size. Adjacent pieces would compete for the same gaps, so
both are distributed round-robin: the piece and the gap of rank ``r`` go to lane ``r mod num_lanes``. Every lane
thus gets an even sample of both, and no gap can be allocated twice. One task per lane assigns each piece, longest
first, to the smallest gap that fits it. The updated gaps carry over to the next superstep.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name
from cuadre.llm.batches import Columns, map_groups
from cuadre.llm.corpus import workspace
from cuadre.sources.scratch import materialize

# Each row is a placed piece or, if ``item`` is null, the gap in a sequence that is filled up to ``offset``.
_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    supersteps: int = 3,
    lane_rows: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Only ``length`` is read. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are
    overwritten. Each task holds about ``lane_rows`` rows regardless of the input. The result matches sequential
    best-fit decreasing to within about one sequence per lane.

    Every row is placed, including duplicates. Ties are broken by input order. Empty input returns an empty result.
    Raises ValueError if a length is null, below 1 or above ``capacity``; ``tokenize_documents`` never produces one.
    """
    with workspace(pieces.sparkSession) as materializer:
        row_struct = F.struct(
            *(pieces[name] for name in pieces.drop("sequence_id", "offset").columns)
        )
        size = F.col("length").cast("long")
        item_id = F.monotonically_increasing_id()
        items = materialize(project(pieces, item=item_id, size=size, piece=row_struct))
        valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
        size_counts = dict(items.groupBy(valid_size).count().collect())
        if None in size_counts:
            raise ValueError(
                f"{size_counts[None]} pieces have no length from 1 to {capacity}"
            )

        # No two pieces over half the capacity fit together, so each starts a sequence keyed by its item id.
        size_limits = [capacity >> step for step in range(1, supersteps + 1)] + [0]
        large_items = items.where(F.col("size") > size_limits[0])
        placement_dfs = [
            project(
                large_items,
                item="item",
                sequence_id="item",
                offset=F.lit(0).cast("long"),
            )
        ]
        gaps = project(
            large_items.where(F.col("size") < capacity),
            sequence_id="item",
            offset="size",
        )
        for upper, lower in zip(size_limits, size_limits[1:]):
            num_items = sum(
                count
                for length, count in size_counts.items()
                if lower < length <= upper
            )
            if num_items:
                step_items = items.where(F.col("size").between(lower + 1, upper))
                step_result = materializer(
                    _run_superstep(
                        step_items,
                        gaps,
                        capacity,
                        math.ceil((num_items + gaps.count()) / lane_rows),
                    )
                )
                placement_dfs.append(step_result.where(F.isnotnull("item")))
                gaps = step_result.where(F.isnull("item"))
        placements = materialize(union_by_name(placement_dfs))
    return items.join(placements, "item").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return project(
        sequences,
        sequence_id="sequence_id",
        ids=token_ids,
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def _run_superstep(
    items: DataFrame, gaps: DataFrame, capacity: int, num_lanes: int
) -> DataFrame:
    entries = project(items, is_gap=F.lit(False), size="size", number="item").union(
        project(
            gaps,
            is_gap=F.lit(True),
            size=capacity - F.col("offset"),
            number="sequence_id",
        )
    )
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    # Ranks are local to each range partition. Hashing the partition id varies the round-robin starting lane.
    rank = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    lane_entries = sorted_entries.withColumn("lane", F.pmod(rank, F.lit(num_lanes)))
    return map_groups(
        lane_entries,
        ["lane"],
        lambda lane: _pack_best_fit(lane, capacity),
        _PLACEMENT_SCHEMA,
    )


def _pack_best_fit(lane: pa.Table, capacity: int) -> Columns:
    """Place each piece, longest first, in the smallest gap that fits, or start a new sequence if none does."""
    gap_sizes = []
    sequences_by_gap = defaultdict(list)
    rows = []

    def add_gap(gap_size: int, sequence_id: int) -> None:
        if gap_size:
            if not sequences_by_gap[gap_size]:
                insort(gap_sizes, gap_size)
            sequences_by_gap[gap_size].append(sequence_id)

    lane = lane.sort_by(
        [("is_gap", "descending"), ("size", "descending"), ("number", "ascending")]
    )
    for is_gap, size, entry_id in zip(
        *(lane[name].to_pylist() for name in ("is_gap", "size", "number"))
    ):
        if is_gap:
            add_gap(size, entry_id)
            continue
        gap_size, sequence_id = capacity, entry_id
        if (best_fit_index := bisect_left(gap_sizes, size)) < len(gap_sizes):
            gap_size = gap_sizes[best_fit_index]
            sequence_id = sequences_by_gap[gap_size].pop()
            if not sequences_by_gap[gap_size]:
                del gap_sizes[best_fit_index]
        rows.append((entry_id, sequence_id, capacity - gap_size))
        add_gap(gap_size - size, sequence_id)

    rows += [
        (None, sequence_id, capacity - gap_size)
        for gap_size in gap_sizes
        for sequence_id in sequences_by_gap[gap_size]
    ]
    return dict(zip(("item", "sequence_id", "offset"), zip(*rows)))
