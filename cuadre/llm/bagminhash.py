"""Vectorized word shingling and BagMinHash signatures (Ertl, 2018) for batches of texts.

An element of weight ``w`` covers levels 1 to ``w``. Each level has a rate-1 Poisson process that depends
only on the element, and each of its points is assigned to a random signature component. A component keeps
its earliest point, so the probability that two bags match on it is exactly their weighted Jaccard similarity.

The processes are never enumerated. Levels 1, 2, 3-4, 5-8, ... share one process per range, which is bisected
only if it has a point early enough to affect the signature. The cost per element is thus logarithmic in its weight.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cuadre.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from cuadre.llm.batches import flatten_texts
from cuadre.llm.words import split_words


@dataclass(frozen=True)
class Bags:
    """A batch of non-empty multisets, each with sorted, distinct 64-bit ``elements`` and integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return row_sums(self.weights, self.bounds)

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.elements[row_slice], self.weights[row_slice]


def build_shingle_bags(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Bags:
    """Hash and count each text's shingles of ``shingle_size`` words. Shorter or empty texts yield one shingle."""
    words = split_words(*flatten_texts(texts))
    word_counts = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[i : i + len(rolling_hashes)]

    bag_sizes = np.diff(padded_offsets) - shingle_size + 1
    shingles = rolling_hashes[concat_ranges(padded_offsets[:-1], bag_sizes)]
    offsets = lengths_to_offsets(bag_sizes)
    for row_shingles in np.split(shingles, offsets[1:-1]):
        row_shingles.sort()
    run_offsets = find_run_offsets(shingles, offsets_to_row_indices(offsets))
    return Bags(
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return the 64-bit ID of the earliest point for each bag and signature component.

    Points are sampled up to a time horizon that fills all components for about 95% of bags. Incomplete bags
    are retried with the horizon doubled, so the result does not depend on the horizon.
    """
    bag_indices = offsets_to_row_indices(bags.bounds)
    num_bags = len(bags.bounds) - 1
    horizons = num_components * (math.log(num_components) + 3) / bags.sizes
    min_times = np.full(num_bags * num_components, np.inf)
    signatures = np.zeros(num_bags * num_components, np.uint64)
    incomplete = np.ones(num_bags, bool)
    while incomplete.any():
        mask = incomplete[bag_indices]
        levels = _find_candidate_levels(
            bags.elements[mask], bags.weights[mask], bag_indices[mask], horizons
        )
        for bag, time, point_ids in _sample_points(*levels, horizons):
            slots = bag * num_components + (point_ids % np.uint64(num_components)).view(
                np.int64
            )
            np.minimum.at(min_times, slots, time)
            min_indices = np.flatnonzero(min_times[slots] == time)
            signatures[slots[min_indices]] = point_ids[min_indices]
        incomplete = np.isinf(min_times.reshape(num_bags, num_components)).any(axis=1)
        horizons = 2 * horizons
    return signatures.reshape(num_bags, num_components)


class _Processes(NamedTuple):
    """Poisson processes over the ``span`` levels above ``floor``, with the ``time`` of their first point."""

    bag: np.ndarray
    weight: np.ndarray
    floor: np.ndarray
    span: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        return _Processes(*(column[mask] for column in self))

    def halves(self) -> "_Processes":
        """Bisect each process. A random half inherits the point; the other samples its first point after that time."""
        span = self.span // 2
        owner_state = mix64(self.state + GOLDEN_GAMMA)
        other_state = mix64(~self.state)
        is_upper = (owner_state & np.uint64(1)).view(np.int64)
        owner = self._replace(
            floor=self.floor + is_upper * span, span=span, state=owner_state
        )
        other = owner._replace(
            floor=self.floor + (1 - is_upper) * span,
            time=self.time + _sample_exponential(other_state) / span,
            state=other_state,
        )
        return _Processes(*map(np.concatenate, zip(owner, other)))


def _find_candidate_levels(
    elements: np.ndarray, weights: np.ndarray, bags: np.ndarray, horizons: np.ndarray
):
    """Return bag, first arrival time and RNG state for each element's levels that may have a point by the horizon."""
    state = mix64(elements)
    candidates = [(bags, _sample_exponential(state), state)]

    indices = np.flatnonzero(weights > 1)
    range_counts = np.frexp(weights[indices] - 1)[1].astype(np.int64)
    indices = np.repeat(indices, range_counts)
    floor = 1 << concat_ranges(0, range_counts)
    state = mix64(mix64(~elements[indices]) + floor.view(np.uint64))
    processes = _Processes(
        bags[indices],
        weights[indices],
        floor,
        floor,
        _sample_exponential(state) / floor,
        state,
    )
    while len(processes.bag):
        is_relevant = (processes.floor < processes.weight) & (
            processes.time <= horizons[processes.bag]
        )
        leaves = processes.where(is_relevant & (processes.span == 1))
        candidates.append((leaves.bag, leaves.time, leaves.state))
        processes = processes.where(is_relevant & (processes.span > 1)).halves()
    return map(np.concatenate, zip(*candidates))


def _sample_points(
    bag: np.ndarray, time: np.ndarray, state: np.ndarray, horizons: np.ndarray
):
    """Yield bag, time and ID of all single-level process points up to the horizon, batching several per level."""
    while len(active := np.flatnonzero(time <= horizons[bag])):
        bag = bag[active]
        time = time[active]
        state = state[active]
        counts = (horizons[bag] - time).astype(np.int64) + 1
        offsets = lengths_to_offsets(counts)
        point_ids = mix64(
            np.repeat(state, counts)
            + concat_ranges(1, counts).view(np.uint64) * GOLDEN_GAMMA
        )
        elapsed = np.append(0, np.cumsum(_sample_exponential(point_ids)))
        time = time - elapsed[offsets[:-1]]
        bags = np.repeat(bag, counts)
        times = np.repeat(time, counts) + elapsed[:-1]
        within_horizon = np.flatnonzero(times <= horizons[bags])
        yield bags[within_horizon], times[within_horizon], point_ids[within_horizon]
        time = time + elapsed[offsets[1:]]
        state = state + counts.view(np.uint64) * GOLDEN_GAMMA


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample exponential waiting times with mean 1 from the upper 52 bits of each value."""
    return -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
