"""Tests for BagMinHash signatures and near-duplicate clustering."""

import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm.arrays import lengths_to_offsets, mix64
from cuadre.llm.bagminhash import Bags, build_shingle_bags, compute_signatures
from cuadre.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.brute_force import cluster_near_duplicates, count_shingles
from tests.llm.corpora import (
    by_id,
    documents,
    replace_random_words,
    generate_text,
    add_edge_case_rows,
)


def make_weighted_bags(*weights):
    """Build one bag per weight list, giving element ``n`` the weight at index ``n``."""
    nonzero_indices = [np.flatnonzero(bag_weights) for bag_weights in weights]
    elements = mix64(np.concatenate(nonzero_indices).astype(np.uint64) + 1)
    return Bags(
        elements,
        np.concatenate(list(map(np.take, weights, nonzero_indices))),
        lengths_to_offsets(list(map(len, nonzero_indices))),
    )


@pytest.mark.parametrize(
    ("first", "second", "similarity"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1], 2 / 4),
        ([1], [3], 1 / 3),
        ([5, 1], [7, 2], 6 / 9),
        ([1_000_000, 3], [600_000, 0], 0.6),
        ([1] * 9000 + [0] * 1000, [2] * 10_000, 0.45),
        ([4, 0], [0, 4], 0),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second, similarity):
    first_signature, second_signature = compute_signatures(
        make_weighted_bags(first, second), 8192
    )
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch(draw):
    texts = [generate_text(draw, num_words) for num_words in (0, 3, 9, 400)] + [
        "ho " * 300
    ]
    batch_bags = build_shingle_bags(pa.array(texts), 5)
    for index, text in enumerate(texts):
        assert sorted(batch_bags[index][1]) == sorted(count_shingles(text).values())
        assert (
            compute_signatures(batch_bags, 128)[index]
            == compute_signatures(build_shingle_bags(pa.array([text]), 5), 128)
        ).all()


def test_clusters_match_brute_force(scattered, draw):
    texts = []
    hot_text = generate_text(draw, 150)
    shared_passage = generate_text(draw, 80)
    for _ in range(12):
        original = generate_text(draw, 120)
        texts += [
            original,
            *(
                replace_random_words(draw, original, num_replacements)
                for num_replacements in (1, 2, 3, 4)
            ),
        ]
    texts += [hot_text] * 20 + [
        replace_random_words(draw, hot_text, 1) for _ in range(30)
    ]
    texts += [f"{shared_passage} {generate_text(draw, 30)}" for _ in range(20)]
    # Identical shingle sets with different counts, and a pair exactly at the similarity threshold.
    texts += [
        "la " * 20,
        "la " * 22,
        "la " * 90,
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b",
        "a  b",
        "b a",
    ]
    rows = add_edge_case_rows(draw, texts)
    # Variants similar only to their original, which has a higher id than all of them and so is never a bucket pivot.
    base_text = generate_text(draw, 100)
    rows += [
        (9000 + index, replace_random_words(draw, base_text, 2)) for index in range(25)
    ] + [(9999, base_text)]
    clusters_df = find_near_duplicates(
        documents(scattered, rows), SimilarityConfig(tile_documents=8)
    )
    assert_same_rows(clusters_df, cluster_near_duplicates(by_id(rows)))
    assert clusters_df.where("class_id = 9000").count() == 26
