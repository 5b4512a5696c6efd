"""Tests for induced suffix sorting on disk-backed queues and the repeated-span removal built on it."""

import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cuadre.llm.induced_sort import sort_suffixes
from cuadre.llm.repeated_spans import remove_repeated_spans
from cuadre.llm.spill import SpillQueue, spill_store
from tests.compare import collect_rows
from tests.llm.brute_force import strip_repeated_spans
from tests.llm.corpora import (
    by_id,
    documents,
    replace_random_words,
    generate_text,
    add_edge_case_rows,
)


def assert_suffix_array_matches(text, max_lcp, store):
    blocks = sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, store)
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    adjacent_pairs = zip([len(text), *suffix_array], suffix_array)
    lcp_array = [
        len(os.path.commonprefix([text[left:][:max_lcp], text[right:][:max_lcp]]))
        for left, right in adjacent_pairs
    ]
    assert [pair for block in blocks for pair in zip(*block)] == list(
        zip(suffix_array, lcp_array)
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
    st.integers(1, 4),
    st.integers(0, 20),
)
@example(b"", 1, 5)
@example(b"abaababaabaab", 4, 20)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, pattern, repeats, max_lcp
):
    with spill_store(tmp_path_factory.getbasetemp().as_uri(), 1 << 20) as store:
        assert_suffix_array_matches(pattern * repeats, max_lcp, store)


def test_sort_spills_to_disk_when_text_exceeds_memory_budget(tmp_path, draw):
    text = (generate_text(draw, 200) * 2).encode()
    with spill_store(tmp_path.as_uri(), 1024) as store:
        assert len(text) > 2 * store.memory_bytes
        assert_suffix_array_matches(text, 50, store)
        assert store.files_made > 20
    assert not list(tmp_path.iterdir())


def test_spill_queue_bounds_memory_and_drains_in_priority_order(tmp_path):
    priorities = np.random.default_rng(0).permutation(100_000) - 500
    with spill_store(tmp_path.as_uri(), 1 << 16) as store:
        queue = SpillQueue(store)
        for batch in np.array_split(priorities, 77):
            queue.push(batch, 2 * batch)
        assert (
            sum(block.nbytes for run in queue.runs for block in run.tape.blocks)
            <= 2 * store.memory_bytes
        )
        assert np.concatenate(list(queue.drain())).tolist() == [
            [n, 2 * n] for n in range(-500, 99_500)
        ]


@pytest.mark.parametrize("min_bytes", [50, 16])
def test_removed_spans_match_brute_force(scattered, draw, min_bytes):
    shared_passage = generate_text(draw, 25, "es")
    original = generate_text(draw, 90, "ru")
    texts = [
        f"{generate_text(draw, 12)} {shared_passage} {generate_text(draw, 12)}"
        for _ in range(25)
    ]
    texts += [original] * 9 + [
        replace_random_words(draw, original, 4) for _ in range(3)
    ]
    # Shared substrings of exactly min_bytes and one byte shorter, repeats within a document, and periodic texts.
    digits = "".join(draw.choices("0123456789", k=120))
    texts += [
        f"<{digits}>",
        f"({digits[:min_bytes]})",
        f"[{digits[60 : 59 + min_bytes]}]",
        digits[5 : 5 + min_bytes],
    ]
    texts += [
        generate_text(draw, 30) * 3,
        "z" * 400,
        "z" * 300 + "!",
        "ab" * 90,
        "ba" * 70,
        "short",
        "short",
    ]
    rows = add_edge_case_rows(draw, texts)

    cleaned_df = remove_repeated_spans(
        documents(scattered, rows), min_bytes, memory_bytes=1 << 13, hot_share=0.02
    )
    assert sorted(collect_rows(cleaned_df)) == list(
        strip_repeated_spans(by_id(rows), min_bytes)
    )


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_spans(documents(spark, []), 8)
