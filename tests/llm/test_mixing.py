"""Tests for source mixing: token targets, allocation across overlapping sources and seeded document sampling."""

from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from cuadre.llm.mixing import (
    compute_capped_targets,
    cyclic_weights,
    mix_sources,
    allocate_tokens,
    word_count,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, split, add_edge_case_rows

SCHEMA = "doc_id long, sources array<string>, size long"


def test_weights_cycle_in_code_point_order():
    assert cyclic_weights([None, "b", "é", "B", ""]) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_from_capped_targets():
    limits = {"a": 1000, "b": 40, "c": 6, "unweighted": 50}
    assert compute_capped_targets(Fraction(90), {"a": 1, "b": 2, "c": 3}, limits) == {
        "a": 44,
        "b": 40,
        "c": 6,
        "unweighted": 0,
    }


def test_token_allocation_is_min_cost_max_flow(draw):
    def score_flow(flow, sizes, quotas):
        tokens_by_pattern = Counter()
        tokens_by_source = Counter()
        for (pattern, source), tokens in flow.items():
            tokens_by_pattern[pattern] += tokens
            tokens_by_source[source] += tokens
        if any(tokens_by_pattern[key] > 2 * sizes[key] for key in sizes) or any(
            tokens_by_source[key] > quotas[key] for key in quotas
        ):
            return -1, 0
        return tokens_by_pattern.total(), -sum(
            max(0, tokens_by_pattern[key] - size) for key, size in sizes.items()
        )

    for _ in range(12):
        sizes = {
            pattern: draw.randint(0, 2)
            for pattern in draw.sample([("a", "b"), ("b", "c"), ("a",)], 3)
        }
        quotas = {source: draw.randint(0, 4) for source in "abc"}
        arcs = [(pattern, source) for pattern in sizes for source in pattern]
        best_score = max(
            score_flow(dict(zip(arcs, flow)), sizes, quotas)
            for flow in product(range(5), repeat=len(arcs))
        )
        assert (
            score_flow(allocate_tokens(sizes, quotas, 2), sizes, quotas) == best_score
        )


def test_allocates_shared_documents_to_minimise_repetition():
    flow = allocate_tokens(
        {("news", "web"): 10, ("news",): 10}, {"news": 10, "web": 10}, 3
    )
    assert flow == {(("news",), "news"): 10, (("news", "web"), "web"): 10}


def test_mix_samples_evenly_and_meets_targets_regardless_of_partitioning(
    spark, scattered, draw
):
    sources = ["hot"] * 600 + ["mid"] * 150 + ["rare"] * 5 + [None] * 300
    rows = [
        (doc_id, [source, source], draw.randint(1, 400))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (2000, ["hot"], 30_000),
        (2001, ["mid"], None),
        (2002, None, 0),
        (2003, [], 0),
    ]
    rows += [(None, ["mid"], 9), rows[0]]
    mix = mix_sources(documents(scattered, rows, SCHEMA), cyclic_weights)
    mixed_rows = mix.documents.collect()
    assert len(mixed_rows) == len(rows) - 2 and not any(
        row.copies for row in mixed_rows if not row.size
    )

    source_stats = mix.sources.collect()
    assert sum(source.target for source in source_stats) == pytest.approx(
        sum(row.size for row in mixed_rows)
    )
    for source in source_stats:
        source_rows = [
            row for row in mixed_rows if row.sources == [source.source] and row.size
        ]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source.target, abs=10
        )
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )

    rerun_df = mix_sources(
        documents(spark, rows[::-1], SCHEMA), cyclic_weights
    ).documents
    assert_same_rows(
        rerun_df.select("doc_id", "copies"),
        [(row.doc_id, row.copies) for row in mixed_rows],
    )


def test_word_count_splits_on_ascii_whitespace_only(spark, draw):
    rows = add_edge_case_rows(draw, ["a\x0bb\x0cc", " a\x1cb\x85c ", "a"])
    assert collect_rows(documents(spark, rows).select(word_count("text"))) == [
        (len(split(text)),) for _, text in rows
    ]


def test_raises_instead_of_collecting_too_many_patterns(spark):
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(
            documents(spark, [(n, [str(n)], 1) for n in range(3)], SCHEMA),
            {},
            max_patterns=2,
        )
