"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first four
return rows of ``docs`` and preserve all input columns, regardless of name. They drop rows with a null
``doc_id`` and deduplicate by ``doc_id``, keeping the greatest row. Null text is treated as empty, long texts
are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.corpus import deduplicate_by_id, read_table
from cuadre.llm.exact_duplicates import find_exact_duplicates
from cuadre.llm.language import train_language_model
from cuadre.llm.mixing import cyclic_weights, mix_sources, word_count
from cuadre.llm.near_duplicates import find_near_duplicates
from cuadre.llm.packing import pack_pieces
from cuadre.llm.tokens import tokenize_documents
from cuadre.sources.scratch import materialize, spooling

# Short texts often score about equally for two languages, so the threshold is low enough to keep them.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` under a model trained on the labelled ones.

    Texts with no letters are dropped. A null ``lang`` does not exclude a document, but if every ``lang`` is
    null, the model has no languages and all documents are dropped.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_dropped_docs(
        docs,
        train_language_model(docs)
        .predict(docs)
        .where(F.col("score") < MIN_LANGUAGE_SCORE),
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    docs = deduplicate_by_id(docs)
    return _exclude_dropped_docs(docs, find_exact_duplicates(docs).where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs)
    return _exclude_dropped_docs(docs, find_near_duplicates(docs).where("NOT kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match source weights 1, 2, 3, 1, ... (null counts as a source)."""
    docs = deduplicate_by_id(docs)
    doc_sizes = docs.select(
        "doc_id", F.array("source").alias("sources"), word_count("text").alias("size")
    )
    copy_counts = mix_sources(doc_sizes, cyclic_weights).documents.select(
        "doc_id", "copies"
    )
    docs_with_counts = docs.select("doc_id", F.struct("*").alias("document")).join(
        copy_counts, "doc_id"
    )
    return docs_with_counts.select(
        F.inline(F.array_repeat("document", F.col("copies")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the pieces into 2048-token sequences."""
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with spooling() as spool:
        for name, stage in STAGES:
            write = materialize if name == STAGES[-1][0] else spool
            docs = write(stage(spark, docs, sf_dir))
    return docs


def _exclude_dropped_docs(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Anti-join on the dropped ids, materialized first so a small set can be broadcast without shuffling the texts."""
    dropped_ids = materialize(dropped.select("doc_id"))
    return docs.join(dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "left_anti")
