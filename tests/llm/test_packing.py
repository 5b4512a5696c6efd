"""Tests for tokenization, chunking and best-fit sequence packing."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadre.llm.packing import assemble_sequences, pack_pieces
from cuadre.llm.tokens import (
    DEFAULT_TOKENIZER,
    TOKEN_DTYPE,
    WordEncoder,
    tokenize_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text, add_edge_case_rows

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000aZé9.'😀\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER)))


def collect_validated_sequences(packed_df, capacity):
    """Collect each sequence's rows in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    end_offsets = defaultdict(int)
    for row in sorted(packed_df.toArrow().to_pylist(), key=lambda row: row["offset"]):
        assert (
            row["offset"] == end_offsets[row["sequence_id"]] <= capacity - row["length"]
        )
        end_offsets[row["sequence_id"]] += row["length"]
        sequences[row["sequence_id"]].append(row)
    return sequences


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(["", "a\xa0 \nb", "a \u2003  b <|endoftext|> c"])
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunking_preserves_all_tokens_and_only_first_piece_is_partial(
    scattered, draw, name
):
    rows = add_edge_case_rows(
        draw,
        [generate_text(draw, 40), *(" a" * count for count in (62, 63, 64, 127, 128))],
        5000,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        offsets = [0, *reversed(range(len(ids), 0, -64))]
        expected += [
            (doc_id, index, start, end - start, ids[start:end].tobytes())
            for index, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
    assert_same_rows(
        tokenize_documents(
            documents(scattered, rows), get_tokenizer_path(name), max_tokens=64
        ),
        expected,
    )


def test_packing_efficiency_is_close_to_sequential_best_fit_decreasing(scattered, draw):
    lengths = (
        [min(200, int(draw.lognormvariate(3.7, 0.9)) + 1) for _ in range(2000)]
        + [31] * 1000
        + [1] * 50
    )
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=200,
        )
        if best_fit < 200:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)

    pieces_df = documents(
        scattered,
        [(length % 7 or None, length) for length in lengths],
        "doc_id long, length int",
    )
    packed_df = pack_pieces(pieces_df, 200, lane_rows=500)
    assert_same_rows(
        packed_df.select("doc_id", "length", "size"),
        pieces_df.select("doc_id", "length", "size"),
    )
    assert (
        len(collect_validated_sequences(packed_df, 200))
        <= len(remaining_capacities) + 5
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark, draw):
    docs_df = documents(spark, [(n, generate_text(draw, n)) for n in range(40)])
    packed_df = pack_pieces(tokenize_documents(docs_df, max_tokens=32), 32)
    expected = [
        (sequence_id, b"".join(row["ids"] for row in rows))
        for sequence_id, rows in collect_validated_sequences(packed_df, 32).items()
    ]
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(documents(spark, [(None,), (0,), (9,), (8,)], "length int"), 8)
