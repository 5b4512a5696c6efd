"""Vectorized word splitting and hashing. A word is a maximal run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np

from cuadre.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    sliding_uint64,
    concat_ranges,
)

# The mask at index n keeps the first n bytes of a little-endian uint64.
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The 64-bit hash and byte length of each word in a batch, in order, with the word offsets of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the five control characters from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Split the texts in ``data``, delimited by ``text_offsets``, into hashed words."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(
        _hash_words(sliding_uint64(data), starts, lengths),
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def _hash_words(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = (
        mix64(windows[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_word_idx] - 1) // 8
    offsets = 8 * concat_ranges(1, block_counts)
    word_idx = np.repeat(long_word_idx, block_counts)
    tail_blocks = (
        windows[starts[word_idx] + offsets]
        & _LEADING_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts)[:-1],
    )
    return mix64(hashes)
