"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import os
from functools import lru_cache
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuadre.llm.arrays import lengths_to_offsets, concat_ranges
from cuadre.llm.batches import Columns, binary_column, map_texts, flatten_texts
from cuadre.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# Limits for each Python worker's token id cache: number of words and size of each word in bytes.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_BYTES = 16
_SLICE_BYTES = 1 << 21


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and ``eos_token_id`` is appended, so a null or empty text yields one token.
    Only documents longer than ``max_tokens`` are split, and only the first chunk may be shorter than that. ``ids``
    holds little-endian uint32 values. Duplicate rows and rows with a null id are kept, since a data mixture
    repeats documents intentionally. Empty input produces empty output.

    ``tokenizer_path`` points to a ``tokenizers`` library file, by default in the ``TOKENIZER_DIR`` directory.
    Its contents are serialized with the tasks, so executors do not need a local copy.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _build_encoder(definition).encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_tokens)
        chunk_idx = concat_ranges(0, chunk_counts)
        row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        ends = (
            doc_lengths[row_idx] - (chunk_counts[row_idx] - 1 - chunk_idx) * max_tokens
        )
        starts = np.maximum(ends - max_tokens, 0)
        chunks = binary_column(
            np.insert(ids, offsets[1:], eos_token_id),
            TOKEN_DTYPE.itemsize * lengths_to_offsets(ends - starts),
        )
        doc_ids = batch["doc_id"].take(row_idx)
        return {
            "doc_id": doc_ids,
            "piece": chunk_idx,
            "start": starts,
            "length": ends - starts,
            "ids": chunks,
        }

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


class TextEncoder:
    """Encodes each text individually. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.array(seq, TOKEN_DTYPE) for seq in ids]
        ), lengths_to_offsets([len(seq) for seq in ids])


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by encoding each distinct word once.

    A byte-level tokenizer never merges a word with trailing whitespace, so texts can safely be split there.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.remembered: dict[bytes, bytes] = {}
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer splits only on the byte-level regex and preserves every input byte."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        has_only_plain_tokens = all(
            token["content"].isascii()
            and len(token["content"].split()) == 1
            and token["content"][0] != " "
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        return (
            is_byte_level and has_only_plain_tokens and definition["normalizer"] is None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_texts(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = binary_column(data, word_offsets).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self.remembered.get, distinct), object, len(distinct))
        uncached = np.flatnonzero(np.equal(encoded, None))
        encoded[uncached] = self._encode_words(distinct[uncached])

        cacheable = (
            entry
            for entry in zip(distinct[uncached], encoded[uncached])
            if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
        )
        self.remembered.update(
            islice(cacheable, _MAX_CACHED_WORDS - len(self.remembered))
        )
        id_bytes, id_offsets = flatten_texts(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        ids = []
        for batch in batched(map(bytes.decode, words), 1024):
            ids += self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, TOKEN_DTYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            lengths_to_offsets(np.fromiter(map(len, words), np.int64)),
        )
        return binary_column(ids, TOKEN_DTYPE.itemsize * offsets).to_numpy(
            zero_copy_only=False
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus every offset where whitespace follows a known non-whitespace character."""
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> TextEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer)
        if WordEncoder.suits(json.loads(definition))
        else TextEncoder(tokenizer)
    )
