"""Cross-document exact substring deduplication using sharded suffix arrays.

A *window* is a byte string of the minimum match length. Its *anchor* (minimizer) is the smallest hash among its
substrings of about half that length. Equal windows have equal anchors regardless of position, so sharding by anchor
never misses a match. Adjacent windows usually share an anchor and are shuffled together as one *fragment*.

1. Shuffle only the anchors to find candidate fragments, whose anchor also occurs in another document.
2. Extract the candidates and shard them by anchor. Before sorting, split off windows known to be unique to one
   document and deduplicate fragments, so a passage with a million copies is not sorted a million times.
3. Build a suffix array per shard to group equal windows and find their first occurrences.
4. Remove the bytes covered by the remaining candidate windows from each document.
"""

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    sliding_uint64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from cuadre.llm.batches import (
    Columns,
    binary_column,
    list_column,
    flatten_lists,
    map_groups,
    map_partitions,
    map_texts,
    flatten_texts,
    slice_text_batches,
)
from cuadre.llm.corpus import prepare_texts, workspace
from cuadre.llm.induced_sort import sort_suffixes
from cuadre.llm.spill import SpillQueue, SpillStore, spill_store
from cuadre.operators.joins import skew_aware_join, get_shuffle_partitions
from cuadre.sources.scratch import Materializer, materialize, create_scratch_folder

# Approximate bytes of text per anchor bucket, and the number of slices whose anchors are shuffled together.
_BUCKET_TEXT_BYTES = 1 << 23
_SLICES_PER_BATCH = 64
# The bucket is derived from an anchor's upper 32 bits, so only the lower 32 bits are shuffled.
_SHUFFLE_COLUMN_TYPES = {
    "doc_ids": "long",
    "shared": "boolean",
    "starts": "int",
    "windows": "short",
    "anchors": "int",
}


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    memory_bytes: int = 1 << 24,
    hot_share: float = 0.5,
) -> DataFrame:
    """Remove byte spans that already occur in an earlier document.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the
    ``kept`` bytes.

    A byte is removed if it is part of a substring of length ``min_bytes`` (16 to 10,000) that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross document
    boundaries, so repeats within the first document containing them are kept. Spans are maximal runs of UTF-8
    bytes and may split a character, which is why ``kept`` is binary.

    Arrays and queue runs larger than ``memory_bytes`` spill to the shared scratch folder. To limit skew, if an
    anchor accounts for more than ``hot_share`` of an average shard, its fragments are split into single windows
    and distributed across all shards.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are ignored, and for
    duplicate ids the greatest text is used. Empty input produces empty output.
    """
    if not 16 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be from 16 to 10,000")
    with workspace(docs.sparkSession) as spool:
        texts = prepare_texts(docs).withColumn("text", F.col("text").cast("binary"))
        duplicate_docs, total_bytes = _find_duplicate_docs(texts, min_bytes, spool)
        candidates = spool(
            _find_candidate_fragments(
                texts.join(duplicate_docs, "doc_id", "left_anti"),
                min_bytes,
                total_bytes,
            )
        )
        schema = "anchor int, doc_id long, start int, windows int, text binary"
        fragments = map_texts(
            texts.join(candidates, "doc_id"),
            lambda batch: _extract_fragments(batch, min_bytes),
            schema,
        )
        first_windows = _find_first_windows(
            fragments, min_bytes, memory_bytes, hot_share, spool
        )
        first_windows = first_windows.groupBy("doc_id").agg(
            F.flatten(F.collect_list(F.array("start", "windows"))).alias("firsts")
        )
        removal_plan = materialize(
            candidates.join(first_windows, "doc_id", "left").unionByName(
                duplicate_docs, allowMissingColumns=True
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        texts.join(removal_plan, "doc_id", "left"),
        lambda batch: _remove_spans(batch, min_bytes),
        schema,
    )


class Fragments(NamedTuple):
    """Runs of ``windows`` consecutive windows sharing an ``anchor``, at byte offset ``start`` of the text in ``row``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_fragments(texts: pa.Array, min_bytes: int) -> Fragments:
    """Split the texts into ordered fragments that cover every window exactly once."""
    data, offsets = flatten_texts(texts)
    ngram_size = min_bytes // 16 * 8
    ngrams_per_window = min_bytes - ngram_size + 1
    chunk_hashes = mix64(sliding_uint64(np.append(data, np.zeros(min_bytes, np.uint8))))
    min_hashes = np.zeros(len(data) + ngrams_per_window - 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        min_hashes *= GOLDEN_GAMMA
        min_hashes += chunk_hashes[offset : offset + len(min_hashes)]
    covered = 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    # Only periodic text keeps an anchor for over ngrams_per_window windows. Split those runs to bound fragment size.
    extra_splits = (np.diff(boundaries) - 1) // ngrams_per_window
    is_boundary[
        np.repeat(boundaries[:-1], extra_splits)
        + ngrams_per_window * concat_ranges(1, extra_splits)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    row_idx = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
    in_bounds = boundaries[:-1] < window_ends[row_idx]
    row_idx = row_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    return Fragments(
        row_idx,
        starts - offsets[row_idx],
        np.diff(boundaries)[in_bounds],
        mix64(min_hashes[starts]).view(np.int64),
    )


def _find_duplicate_docs(
    texts: DataFrame, min_bytes: int, spool: Materializer
) -> tuple[DataFrame, int]:
    """Return exact duplicates of earlier documents, which add no new windows, and the corpus size in bytes.

    Documents shorter than ``min_bytes`` are excluded from both.
    """
    digests = texts.select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.length("text").alias("bytes")
    )
    digests = spool(digests.where(F.col("bytes") >= min_bytes))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    group_members = skew_aware_join(
        digests,
        spool(groups.where("copies > 1")),
        "digest",
        "inner",
        spread_by="doc_id",
    )
    duplicate_docs = group_members.where("doc_id > original").select(
        "doc_id", F.lit(True).alias("is_copy")
    )
    return spool(duplicate_docs), digests.agg(F.sum("bytes")).first()[0] or 0


def _find_candidate_fragments(
    texts: DataFrame, min_bytes: int, total_bytes: int
) -> DataFrame:
    """Return, per ``doc_id``, the (start, windows, anchor) of each fragment whose anchor occurs in another document."""
    num_buckets = max(
        4 * get_shuffle_partitions(texts), math.ceil(total_bytes / _BUCKET_TEXT_BYTES)
    )

    def find_doc_fragments(batch: pa.RecordBatch) -> Fragments:
        fragments = find_fragments(batch["text"], min_bytes)
        return fragments._replace(row=batch["doc_id"].to_numpy()[fragments.row])

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fragment_batches in batched(
            map(find_doc_fragments, slice_text_batches(batches)), _SLICES_PER_BATCH
        ):
            doc_ids, starts, windows, anchors = map(
                np.concatenate, zip(*fragment_batches)
            )
            # To avoid skew, send an anchor already known to be shared to its bucket once and salt the rest by doc_id.
            is_shared, is_representative = _find_cross_document_keys(anchors, doc_ids)
            bucket_ids = (
                (anchors >> 32) + doc_ids * (is_shared & ~is_representative)
            ) % num_buckets
            order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))).astype(
                np.int32
            )
            offsets = find_run_offsets(bucket_ids[order])
            columns = zip(
                _SHUFFLE_COLUMN_TYPES,
                (doc_ids, is_shared, starts, windows, anchors.astype(np.int32)),
            )
            yield {"bucket": bucket_ids[order[offsets[:-1]]]} | {
                name: list_column(values[order], offsets) for name, values in columns
            }

    def select_candidates(bucket: pa.Table) -> Columns:
        doc_ids, is_shared, *fields = (
            flatten_lists(bucket[name])[0] for name in _SHUFFLE_COLUMN_TYPES
        )
        indices = np.flatnonzero(
            is_shared | _find_cross_document_keys(fields[-1], doc_ids)[0]
        )
        indices = indices[np.argsort(doc_ids[indices])]
        offsets = find_run_offsets(doc_ids[indices])
        triples = np.column_stack([field[indices] for field in fields])
        return {
            "doc_id": doc_ids[indices[offsets[:-1]]],
            "suspects": list_column(triples.ravel(), 3 * offsets),
        }

    schema = ", ".join(
        [
            "bucket long",
            *(
                f"{name} array<{data_type}>"
                for name, data_type in _SHUFFLE_COLUMN_TYPES.items()
            ),
        ]
    )
    candidates = map_groups(
        map_partitions(texts, bucket_by_anchor, schema),
        ["bucket"],
        select_candidates,
        "doc_id long, suspects array<int>",
    )
    return candidates.groupBy("doc_id").agg(
        F.flatten(F.collect_list("suspects")).alias("suspects")
    )


def _find_cross_document_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key occurs in multiple documents, and one representative entry per key."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    ordered_ids = doc_ids[order]
    in_multiple_docs = np.minimum.reduceat(
        ordered_ids, offsets[:-1]
    ) < np.maximum.reduceat(ordered_ids, offsets[:-1])
    is_shared, is_representative = np.zeros((2, len(keys)), bool)
    is_shared[order], is_representative[order[offsets[:-1]]] = (
        np.repeat(in_multiple_docs, np.diff(offsets)),
        True,
    )
    return is_shared, is_representative


def _decode_candidate_fragments(batch: pa.RecordBatch) -> Fragments:
    triples, offsets = flatten_lists(batch["suspects"])
    return Fragments(offsets_to_row_indices(offsets // 3), *triples.reshape(-1, 3).T)


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return binary_column(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _extract_fragments(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    candidates, (data, offsets) = _decode_candidate_fragments(batch), flatten_texts(
        batch["text"]
    )
    content = _substrings(
        data,
        offsets[candidates.row] + candidates.start,
        candidates.windows + min_bytes - 1,
    )
    return candidates._asdict() | {
        "doc_id": batch["doc_id"].take(candidates.row),
        "text": content,
    }


def _find_first_windows(
    fragments: DataFrame,
    min_bytes: int,
    memory_bytes: int,
    hot_share: float,
    spool: Materializer,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``windows`` for runs of candidate windows not found in any earlier document."""
    fragments = spool(fragments)
    skew_threshold = hot_share * fragments.count() / get_shuffle_partitions(fragments)
    hot_anchors = spool(
        fragments.groupBy("anchor").count().where(F.col("count") > skew_threshold)
    )
    fragments = skew_aware_join(
        fragments,
        hot_anchors,
        "anchor",
        spread_by=["doc_id", "start"],
        counts=hot_anchors,
    )

    window_text = F.substring("text", F.col("skipped") + 1, min_bytes)
    exploded_windows = (
        _deduplicate_fragments(fragments.where(F.isnotnull("count")))
        .withColumn("skipped", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .withColumns(
            {
                "anchor": F.hash(window_text),
                "start": F.expr("start + skipped"),
                "windows": F.lit(1),
            }
        )
        .withColumn("text", window_text)
        .drop("skipped")
    )
    shards = fragments.where(F.isnull("count")).unionByName(
        _deduplicate_fragments(exploded_windows)
    )
    shards = shards.drop("count").repartition("anchor").sortWithinPartitions("anchor")
    folder_uri = create_scratch_folder(fragments.sparkSession).uri

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with spill_store(folder_uri, memory_bytes) as store:
            yield from _find_first_windows_in_shard(batches, min_bytes, store)

    return map_partitions(shards, process_shard, "doc_id long, start int, windows int")


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Among identical fragments, keep those with the lowest ``doc_id``. Spark also applies the limit pre-shuffle."""
    rank = F.rank().over(Window.partitionBy("anchor", "text").orderBy("doc_id"))
    return fragments.withColumn("rank", rank).where("rank = 1").drop("rank")


def _deduplicate_fragment_batch(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate fragments within one Arrow batch, as ``_deduplicate_fragments`` does for a DataFrame."""
    text_codes = fragments["text"].dictionary_encode().indices.to_numpy()
    doc_ids = fragments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(text_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return fragments.filter(doc_ids == min_doc_ids[text_codes])


def _split_unique_windows(
    fragments: pa.RecordBatch, min_bytes: int, boundary_anchors: np.ndarray
) -> tuple[pa.RecordBatch, ...]:
    """Split fragments into runs of windows unique to one document and runs that may be shared.

    Windows whose anchor is in ``boundary_anchors`` are always treated as possibly shared.
    """
    data, offsets = flatten_texts(fragments["text"])
    anchors, doc_ids, starts, counts = (
        fragments[name].to_numpy() for name in ("anchor", "doc_id", "start", "windows")
    )
    row_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    positions = concat_ranges(offsets[:-1], counts)
    chunks = sliding_uint64(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        hashes = mix64(hashes + chunks[positions + offset])
    maybe_shared = (
        _find_cross_document_keys(hashes, doc_ids[row_idx])[0]
        | np.isin(anchors, boundary_anchors)[row_idx]
    )

    run_offsets = find_run_offsets(row_idx, maybe_shared)
    row_idx = row_idx[run_offsets[:-1]]
    positions = positions[run_offsets[:-1]]
    maybe_shared = maybe_shared[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    columns = {
        "anchor": anchors[row_idx],
        "doc_id": doc_ids[row_idx],
        "start": starts[row_idx] + positions - offsets[row_idx],
    }
    runs = pa.record_batch(
        columns
        | {
            "windows": counts,
            "text": _substrings(data, positions, counts + min_bytes - 1),
        }
    )
    return runs.filter(~maybe_shared), runs.filter(maybe_shared)


def _find_first_windows_in_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int, store: SpillStore
) -> Iterator[Columns]:
    """Group equal windows using the shard's suffix array and yield those from each group's earliest document."""
    buffers = {
        name: store.tape() for name in ("text", "offset", "doc_id", "start", "windows")
    }
    rng = np.random.default_rng(0)
    for batch in batches:
        # The shard is sorted by anchor, so only a batch's first and last anchors can also appear in another batch.
        boundary_anchors = batch["anchor"].to_numpy()[[0, -1]]
        # Run twice: fragments may become identical once their unique ends are trimmed, and unique once deduplicated.
        for _ in range(2):
            unique_runs, batch = _split_unique_windows(
                _deduplicate_fragment_batch(batch), min_bytes, boundary_anchors
            )
            yield unique_runs
        batch = _deduplicate_fragment_batch(batch)
        data, batch_offsets = flatten_texts(batch["text"])
        # A random separator byte after each fragment keeps repeats short, limiting the suffix sort's recursion depth.
        buffers["offset"].append(
            buffers["text"].length
            + batch_offsets[:-1]
            + np.arange(len(batch_offsets) - 1)
        )
        buffers["text"].append(
            np.insert(
                data, batch_offsets[1:], rng.integers(256, size=len(batch_offsets) - 1)
            )
        )
        for name in ("doc_id", "start", "windows"):
            buffers[name].append(batch[name].to_numpy())
    text, offsets, doc_ids, starts, windows = (
        buffer.read() for buffer in buffers.values()
    )

    position_queue = SpillQueue(store)
    # Position and fragment index of the earliest windows in the previous block's last group, which may continue.
    carryover = np.empty((2, 0), np.int64)
    for positions, lcp in sort_suffixes(text, min_bytes, store):
        fragment_idx = offsets.searchsorted(positions, "right") - 1
        group_ids = np.cumsum(lcp < min_bytes)
        is_full_window = positions - offsets[fragment_idx] < windows[fragment_idx]
        last_group_id = group_ids[-1]
        occurrences = np.hstack(
            [carryover, [positions[is_full_window], fragment_idx[is_full_window]]]
        )
        group_ids = np.append(np.zeros_like(carryover[0]), group_ids[is_full_window])
        window_doc_ids = doc_ids[occurrences[1]]
        batch_offsets = find_run_offsets(group_ids)
        is_first = window_doc_ids == np.repeat(
            np.minimum.reduceat(window_doc_ids, batch_offsets[:-1]),
            np.diff(batch_offsets),
        )
        position_queue.push(*occurrences[:, is_first & (group_ids < last_group_id)])
        carryover = occurrences[:, is_first & (group_ids == last_group_id)]
    position_queue.push(*carryover)

    for entries in position_queue.drain():
        batch_offsets = find_run_offsets(entries[:, 0] - np.arange(len(entries)))
        positions, fragment_idx = entries[batch_offsets[:-1]].T
        start = starts[fragment_idx] + positions - offsets[fragment_idx]
        yield {
            "doc_id": doc_ids[fragment_idx],
            "start": start,
            "windows": np.diff(batch_offsets),
        }


def _remove_spans(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Remove candidate windows that are not first occurrences, and the entire text of duplicate documents."""
    (data, offsets), candidates = flatten_texts(
        batch["text"]
    ), _decode_candidate_fragments(batch)
    first_windows, first_offsets = flatten_lists(batch["firsts"])
    duplicate_rows = np.flatnonzero(batch["is_copy"].is_valid())
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        concat_ranges(
            offsets[duplicate_rows], np.diff(offsets)[duplicate_rows] - min_bytes + 1
        )
    ] = True
    is_repeated[
        concat_ranges(offsets[candidates.row] + candidates.start, candidates.windows)
    ] = True
    is_repeated[
        concat_ranges(
            offsets[offsets_to_row_indices(first_offsets // 2)] + first_windows[::2],
            first_windows[1::2],
        )
    ] = False

    window_starts = np.flatnonzero(is_repeated)
    row_idx = offsets_to_row_indices(np.searchsorted(window_starts, offsets))
    run_offsets = find_run_offsets(
        row_idx, np.cumsum(np.diff(window_starts, prepend=0) > min_bytes)
    )
    starts = window_starts[run_offsets[:-1]]
    ends = window_starts[run_offsets[1:] - 1] + min_bytes
    row_idx = row_idx[run_offsets[:-1]]
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    kept_offsets = offsets - lengths_to_offsets(row_sums(ends - starts, span_offsets))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": list_column(spans, span_offsets),
        "kept": binary_column(
            np.delete(data, concat_ranges(starts, ends - starts)), kept_offsets
        ),
    }
