"""Tests for exact deduplication, which assigns ids to blocks of text."""

import pytest
from pyspark.sql import functions as F

from cuadre.llm.exact_duplicates import find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.brute_force import group_exact_duplicates
from tests.llm.corpora import by_id, documents, generate_text, add_edge_case_rows


def test_duplicate_groups_match_brute_force(scattered, draw):
    block_a = "a" * 64
    block_b = "b" * 64
    hot_text = generate_text(draw, 30)
    texts = (
        [generate_text(draw, draw.randint(1, 60)) for _ in range(30)]
        + [hot_text] * 90
        + [hot_text.replace(" ", " \n\t")]
    )
    # Texts that differ only in block count, block order or the last byte.
    texts += [
        block_a,
        block_a * 2,
        block_a * 3,
        block_a * 4,
        block_a + block_b,
        block_b + block_a,
        block_a + "a",
        block_a * 3,
    ]
    texts += [" x", "x", "x ", "\x0bx", "x\x1c", "x\x85", "X"]
    rows = add_edge_case_rows(draw, texts, long_words=140)
    assert_same_rows(
        find_exact_duplicates(documents(scattered, rows), block_bytes=64),
        group_exact_duplicates(by_id(rows)),
    )


def test_distinguishes_long_texts_by_last_character(spark):
    rows = [
        (1, "é" * 500_000 + "a"),
        (2, "é" * 500_000 + "b"),
        (3, "é" * 500_000 + "a"),
    ]
    groups_df = find_exact_duplicates(documents(spark, rows), block_bytes=300_001)
    assert_same_rows(groups_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_hash_collisions_do_not_merge_distinct_texts(scattered):
    rows = [(doc_id, "abc"[doc_id % 3]) for doc_id in range(60)]
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
        assert_same_rows(
            find_exact_duplicates(documents(scattered, rows)),
            group_exact_duplicates(by_id(rows)),
        )
