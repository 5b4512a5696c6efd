"""Tests for near-duplicate line removal using a set-similarity join."""

import re
from fractions import Fraction

import pytest

from cuadre.llm import similar_lines
from cuadre.llm.similar_lines import remove_similar_lines
from tests.compare import get_physical_plan, collect_rows
from tests.llm.brute_force import strip_similar_lines
from tests.llm.corpora import (
    by_id,
    documents,
    replace_random_words,
    generate_text,
    add_edge_case_rows,
)


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_line_removal_matches_brute_force(scattered, draw, threshold):
    lines = [
        "",
        " \r",
        "a b c d",
        "d\tc b a e",
        "a b c d e f g",
        "A B C D",
        "solo",
        "solo solo\r",
    ] * 2
    for size in (3, 5, 10, 20, 45, 90, 100, 101, 125, 300, 900):
        # Generate subsets and variants with similarity above, below and exactly at the threshold.
        unique_words, min_overlap = [f"w{size}.{i}" for i in range(size)], int(
            Fraction(threshold) * size
        )
        lines += [
            " ".join(draw.sample(unique_words, count))
            for count in (size, min_overlap, max(1, min_overlap - 1))
        ]
        base_line = generate_text(draw, size)
        lines += [
            replace_random_words(draw, base_line, size * edit_pct // 100)
            for edit_pct in (0, 5, 9, 11, 13, 25, 30)
        ]
    lines += [
        " ".join(draw.sample("abcdefghijkl", draw.randint(4, 9))) for _ in range(150)
    ]
    frequent_line = generate_text(draw, 40)
    lines += [frequent_line] * 60 + [
        replace_random_words(draw, frequent_line, 2) for _ in range(60)
    ]
    draw.shuffle(lines)
    rows = add_edge_case_rows(
        draw, ["\n".join(lines[start::60]) for start in range(60)]
    )

    cleaned_df = remove_similar_lines(
        documents(scattered, rows), float(threshold), counter_bits=8, passes=2
    )
    assert sorted(collect_rows(cleaned_df)) == list(
        strip_similar_lines(by_id(rows), Fraction(threshold))
    )


def test_near_duplicates_with_varying_edits_avoid_all_pairs_comparison(
    scattered, draw, monkeypatch
):
    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = similar_lines._verified
    monkeypatch.setattr(similar_lines, "_verified", verify_spy)
    # All synthetic near-duplicates match the original, but the more heavily edited ones do not match each other.
    original_line = " ".join(f"w{i}" for i in range(60))
    rows = list(
        enumerate(
            [original_line]
            + [
                replace_random_words(draw, original_line, draw.randint(1, 5))
                for _ in range(1500)
            ]
        )
    )

    cleaned_df = remove_similar_lines(documents(scattered, rows))
    assert sorted(collect_rows(cleaned_df)) == list(strip_similar_lines(by_id(rows)))
    assert sum(pair_counts) < 5 * len(rows)


def test_counts_and_sketches_reuse_tokenization_exchange(spark):
    sketches_df = similar_lines._build_sketches(
        documents(spark, [(1, "a b"), (2, "b c")]), 0.8, 4
    )
    assert len(sketches_df.collect()) == 2
    assert re.search(
        r"ReusedExchange.*\s+Output.*hashes", get_physical_plan(sketches_df)
    )


def test_sketch_plan_shares_counters_across_rows_without_python_udfs(spark):
    plan = get_physical_plan(
        similar_lines._build_sketches(documents(spark, [(1, "a b")]), 0.8, 4)
    )
    assert (
        "rarities" not in plan
        and "Python" not in plan
        and "row_number(), 1, Partial" in plan
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), 0)
