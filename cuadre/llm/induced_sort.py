"""Per-shard suffix array construction by external induced sorting (based on Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix preceded by
an L-type suffix is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an ascending pass over a priority
queue sorts the L-type suffixes, inducing each from its right neighbour. A descending pass does the same for
the S-type suffixes. The LMS suffixes are sorted by recursing on a reduced text at most half as long.

Each queue entry stores a suffix and its longest common prefix (LCP) length with the previous entry. Entries are
dequeued in batches, as large as possible without any entry inducing a suffix that sorts within the same batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from cuadre.llm.spill import SpillQueue, SpillStore

_LCP_BITS = 16
# Sentinel for an entry whose predecessor is not yet known. Its LCP is computed when it is dequeued.
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
_INT64_MAX = np.iinfo(np.int64).max

# Blocks of (suffix positions, LCP of each suffix with its predecessor).
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    text: np.ndarray, max_lcp: int, store: SpillStore, alphabet_size: int = 256
) -> Suffixes:
    """Yield all suffixes of ``text`` in descending order, with LCP lengths capped at ``max_lcp``."""
    if (2 * alphabet_size).bit_length() + len(
        text
    ).bit_length() > 63 or max_lcp >= _UNKNOWN_LCP:
        raise ValueError("The shard or the cap is too large for 64-bit queue entries")
    if not len(text):
        return
    lms_positions = store.tape(_find_lms_positions(text, store.block_rows)).read()
    lms_suffixes = (
        _sort_lms_suffixes(text, lms_positions, max_lcp, store)
        if len(lms_positions) > 1
        else ()
    )
    for positions, lcp, _ in _induce(text, lms_suffixes, max_lcp, store):
        yield positions, lcp


def _find_lms_positions(text: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Yield LMS positions, where the symbol decreases and the next change is an increase, then the end of the text."""
    run_starts = np.empty(0, np.int64)
    is_decrease = np.empty(0, bool)
    for start in range(0, len(text), block_size):
        symbols = text[start : start + block_size + 1]
        changes = np.flatnonzero(symbols[1:] != symbols[:-1])
        run_starts = np.append(run_starts[-1:], start + 1 + changes)
        is_decrease = np.append(
            is_decrease[-1:], symbols[changes + 1] < symbols[changes]
        )
        yield run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]]
    yield np.array([len(text)])


def _sort_lms_suffixes(
    text: np.ndarray, lms_positions: np.ndarray, max_lcp: int, store: SpillStore
) -> Suffixes:
    """Sort the LMS suffixes using a reduced text with one symbol per LMS substring."""
    reduced_text, alphabet_size = _build_reduced_text(text, lms_positions, store)
    if alphabet_size < len(reduced_text):
        reduced_suffixes = sort_suffixes(
            reduced_text, max_lcp // 2, store, alphabet_size
        )
    else:
        reduced_suffixes = _sort_by_first_symbol(reduced_text, store)
    last_position = len(text)
    for lms_indices, reduced_lcp in reduced_suffixes:
        positions = lms_positions[lms_indices]
        known_lcp = lms_positions[lms_indices + reduced_lcp] - positions
        yield positions, _compute_lcp(
            text,
            np.append(last_position, positions[:-1]),
            positions,
            max_lcp,
            known_lcp,
        )
        last_position = positions[-1]


def _build_reduced_text(
    text: np.ndarray, lms_positions: np.ndarray, store: SpillStore
) -> tuple[np.ndarray, int]:
    """Return the ranks of the LMS substrings in text order and the number of distinct substrings."""
    unsorted_lms = (
        (block, np.zeros_like(block))
        for block in _iter_blocks(lms_positions[:-1], store)
    )
    rank_queue, num_distinct = SpillQueue(store), 0
    last_position, last_length = len(text), 0
    for positions, _, is_s_type in _induce(text, unsorted_lms, 0, store):
        positions = positions[
            is_s_type & (positions > 0) & (text[positions - 1] > text[positions])
        ]
        if not len(positions):
            continue
        lms_indices = lms_positions.searchsorted(positions)
        lengths = lms_positions[lms_indices + 1] - positions + 1
        compare_lengths = np.where(
            lengths == np.append(last_length, lengths[:-1]), lengths, 0
        )
        lcp = _compute_lcp(
            text, np.append(last_position, positions[:-1]), positions, compare_lengths
        )
        descending_ranks = num_distinct + np.cumsum(lcp < lengths)
        rank_queue.push(lms_indices, descending_ranks)
        num_distinct, last_position, last_length = (
            int(descending_ranks[-1]),
            positions[-1],
            lengths[-1],
        )
    return (
        store.tape(
            (num_distinct - entries[:, 1]).astype(np.uint32)
            for entries in rank_queue.drain()
        ).read(),
        num_distinct,
    )


def _sort_by_first_symbol(text: np.ndarray, store: SpillStore) -> Suffixes:
    """Sort the suffixes of a text whose symbols are all distinct."""
    queue, start = SpillQueue(store), 0
    for symbols in _iter_blocks(text, store):
        queue.push(-symbols.astype(np.int64), np.arange(start, start + len(symbols)))
        start += len(symbols)
    return (
        (entries[:, 1], np.zeros(len(entries), np.int64)) for entries in queue.drain()
    )


def _induce(
    text: np.ndarray, lms_suffixes: Suffixes, max_lcp: int, store: SpillStore
) -> Iterator[tuple[np.ndarray, ...]]:
    """Induce all suffixes from descending LMS suffixes. Return (position, LCP, S-type flag) blocks in that order."""
    l_pass = _InductionPass(text, max_lcp, store, ascending=True)
    s_pass = _InductionPass(text, max_lcp, store, ascending=False)
    l_pass.push_induced(np.array([len(text) - 1]), np.array([_UNKNOWN_LCP]))
    for positions, lcp in lms_suffixes:
        l_pass.push_reversed(positions, np.append(lcp[1:], _UNKNOWN_LCP))
    for positions, lcp, is_s_type in l_pass.blocks():
        s_pass.push_reversed(
            positions[~is_s_type], np.append(lcp[1:], _UNKNOWN_LCP)[~is_s_type]
        )
    return s_pass.blocks()


class _InductionPass:
    """A single pass over a priority queue ordered by bucket (first symbol and suffix type), then sequence number."""

    def __init__(
        self, text: np.ndarray, max_lcp: int, store: SpillStore, ascending: bool
    ):
        self.text = text
        self.cap = max_lcp
        self.queue = SpillQueue(store)
        self.block_rows = store.block_rows
        self.direction, self.induces_small = (1, 0) if ascending else (-1, 1)
        self.arrival_bits = len(text).bit_length()
        self.induced, self.unreversed = 0, len(text)
        self.last_position = len(text)
        self.last_bucket = _INT64_MAX

    def push_induced(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Enqueue suffixes of the type this pass induces, in FIFO order within each bucket."""
        self._push(
            positions, lcp, self.induces_small, self.induced + np.arange(len(positions))
        )
        self.induced += len(positions)

    def push_reversed(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Enqueue suffixes of the opposite type, in LIFO order within each bucket."""
        self._push(
            positions,
            lcp,
            1 - self.induces_small,
            self.unreversed - np.arange(len(positions)),
        )
        self.unreversed -= len(positions)

    def blocks(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Drain the queue and yield the dequeued batches, concatenated into blocks."""
        batches, row_count, batch_size = [], 0, 0
        while self.queue:
            batches.append(self._wave(min(batch_size + 64, self.block_rows // 2)))
            batch_size = len(batches[-1][0])
            row_count += batch_size
            if row_count >= self.block_rows or not self.queue:
                yield tuple(map(np.concatenate, zip(*batches)))
                batches, row_count = [], 0

    def _bucket(self, positions: np.ndarray, is_s_type: int) -> np.ndarray:
        return self.direction * (2 * self.text[positions].astype(np.int64) + is_s_type)

    def _push(
        self,
        positions: np.ndarray,
        lcp: np.ndarray,
        is_s_type: int,
        sequence_numbers: np.ndarray,
    ) -> None:
        priorities = (
            self._bucket(positions, is_s_type) << self.arrival_bits
        ) + sequence_numbers
        self.queue.push(priorities, positions << _LCP_BITS | lcp)

    def _wave(self, batch_size: int) -> tuple[np.ndarray, ...]:
        priorities, payloads = self.queue.peek(batch_size).T
        buckets = priorities >> self.arrival_bits
        positions = payloads >> _LCP_BITS
        # The left neighbour has the induced type if and only if the scan has not yet passed its bucket.
        target_buckets = self._bucket(positions - 1, self.induces_small)
        target_buckets[(target_buckets < buckets) | (positions == 0)] = _INT64_MAX
        count = 1 + np.count_nonzero(
            buckets[1:] <= np.minimum.accumulate(target_buckets)[:-1]
        )
        self.queue.remove_through(priorities[count - 1])

        buckets = buckets[:count]
        positions = positions[:count]
        lcp = payloads[:count] & _UNKNOWN_LCP
        source_indices = np.flatnonzero(target_buckets[:count] != _INT64_MAX)
        source_indices = (
            np.sort(target_buckets[source_indices] * count + source_indices) % count
        )
        induced_lcp = np.full(len(source_indices), _UNKNOWN_LCP)
        if self.cap:
            self._measure_seams(buckets, positions, lcp)
            # The LCP of two suffixes induced into the same bucket is 1 + the minimum LCP between their source entries.
            range_min = np.minimum.reduceat(
                np.append(lcp, 0).astype(np.uint16), source_indices + 1
            )[:-1]
            same_bucket = (
                target_buckets[source_indices[1:]]
                == target_buckets[source_indices[:-1]]
            )
            induced_lcp[1:][same_bucket] = np.minimum(
                range_min[same_bucket] + 1, self.cap
            )
        self.push_induced(positions[source_indices] - 1, induced_lcp)
        return positions, np.minimum(lcp, self.cap), (buckets & 1).astype(bool)

    def _measure_seams(
        self, buckets: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        boundaries = np.flatnonzero(
            (lcp == _UNKNOWN_LCP)
            | (buckets != np.append(self.last_bucket, buckets[:-1]))
        )
        predecessors = np.append(self.last_position, positions)[boundaries]
        lcp[boundaries] = _compute_lcp(
            self.text, predecessors, positions[boundaries], self.cap
        )
        self.last_position, self.last_bucket = positions[-1], buckets[-1]


def _compute_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_lcp: np.ndarray | int,
    known_lcp: np.ndarray | int = 0,
) -> np.ndarray:
    """Compute the LCP length of each suffix pair up to ``max_lcp``, skipping the first ``known_lcp`` symbols."""
    limits = np.minimum(max_lcp, len(text) - np.maximum(left, right))
    lengths, step = np.minimum(known_lcp, limits), 1
    active = np.flatnonzero(lengths < limits)
    while len(active):
        offsets = np.minimum(
            lengths[active] + np.arange(step)[:, None], limits[active] - 1
        )
        matches = text[left[active] + offsets] == text[right[active] + offsets]
        num_matched = np.logical_and.accumulate(matches).sum(axis=0)
        lengths[active] = new_lengths = np.minimum(
            lengths[active] + num_matched, limits[active]
        )
        active = active[(num_matched == step) & (new_lengths < limits[active])]
        step = min(3 * step, 32)
    return lengths


def _iter_blocks(values: np.ndarray, store: SpillStore) -> Iterator[np.ndarray]:
    return (
        values[start : start + store.block_rows]
        for start in range(0, len(values), store.block_rows)
    )
