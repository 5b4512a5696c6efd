"""Tests for nearest-neighbour search over quantised vector blocks."""

import math

import numpy as np
import pytest

from cuadre.llm.neighbours import Block, find_nearest_neighbours
from tests.compare import collect_rows
from tests.llm.corpora import documents

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity(left, right):
    return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))


def test_cosine_bounds_are_valid_and_tight():
    vectors = np.random.default_rng(0).standard_t(2, (300, 64))
    block = Block.quantise(np.arange(300), vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = block.cosine_bounds(block)
    assert block.codes.dtype == np.int8
    assert (
        (lower <= unit_vectors @ unit_vectors.T).all()
        and (unit_vectors @ unit_vectors.T <= upper).all()
        and (upper - lower).max() < 0.1
    )


def test_neighbours_match_brute_force(scattered, draw):
    hot_vector = [draw.gauss(0, 1) for _ in range(12)]
    valid_vectors = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(200)] + [
        hot_vector
    ] * 40
    valid_vectors += [
        [value + draw.gauss(0, 1e-4) for value in hot_vector] for _ in range(40)
    ] + [[1.0, 0.0], [-1.0, 0.5], [7.0]]
    vectors_by_id = dict(
        zip(draw.sample(range(-99, 999), len(valid_vectors)), valid_vectors)
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [None, *hot_vector[1:]],
        [math.nan, *hot_vector[1:]],
        [-math.inf, *hot_vector[1:]],
    ]
    rows = [
        *vectors_by_id.items(),
        *enumerate(invalid_vectors, 1000),
        (None, hot_vector),
        next(iter(vectors_by_id.items())),
    ]

    expected = []
    for query_id, query in sorted(vectors_by_id.items()):
        candidates = (
            (vec_id, vector)
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        top_k = sorted(
            (-cosine_similarity(query, vector), vec_id) for vec_id, vector in candidates
        )[:5]
        expected += [
            (query_id, rank, vec_id, pytest.approx(-neg_score, abs=1e-14))
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    vectors_df = documents(scattered, rows, SCHEMA)
    assert (
        sorted(
            collect_rows(find_nearest_neighbours(vectors_df, vectors_df, block_rows=70))
        )
        == expected
    )


def test_extreme_magnitudes_do_not_overflow(spark):
    queries_df = documents(spark, [(1, [3e300, 4e300])], SCHEMA)
    vectors_df = documents(spark, [(1, [1e-300, 0.0])], SCHEMA)
    assert collect_rows(
        find_nearest_neighbours(queries_df, vectors_df, skip_own_id=False)
    ) == [(1, 1, 1, pytest.approx(0.6))]
