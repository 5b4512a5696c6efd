"""Predefined queries that take ``(spark, data_dir)`` and run a corpus operator over a whole table."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.corpus import read_table
from cuadre.llm.exact_duplicates import find_exact_duplicates
from cuadre.llm.language import train_language_model
from cuadre.llm.mixing import cyclic_weights, mix_sources, word_count
from cuadre.llm.near_duplicates import find_near_duplicates
from cuadre.llm.neighbours import find_nearest_neighbours
from cuadre.llm.packing import pack_pieces
from cuadre.llm.quality import train_quality_model
from cuadre.llm.repeated_spans import remove_repeated_spans
from cuadre.llm.secrets import DETECTION_RULES, find_secrets
from cuadre.llm.similar_lines import remove_similar_lines
from cuadre.llm.tokens import tokenize_documents

QUALITY_THRESHOLD = 0.7


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are near duplicates of an earlier line in the corpus."""
    cleaned = remove_similar_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_removed", F.size("removed_lines"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = train_language_model(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` quarter."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = train_quality_model(docs, labels, metadata=["n_chars"]).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's pieces into 2048-token sequences, replacing their token ids with a checksum."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs.withColumns({"sources": F.array("source"), "size": word_count("text")}),
        cyclic_weights,
    )
    source_stats = F.broadcast(mix.sources.withColumn("sources", F.array("source")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.documents.join(source_stats, "sources").select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_span_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans of 50+ bytes repeated from an earlier one, and checksum the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a checksum of ``strong`` secret findings, plus all findings as a string.

    ``values_sha256`` is the same checksum with each assignment narrowed to its value, which is what gets masked.
    """
    docs = read_table(spark, data_dir, "documents")
    rule_order = F.array_position(
        F.lit([rule.name for rule in DETECTION_RULES]), F.col("kind")
    )

    def format_spans(start_col: str, condition: Column) -> Column:
        span = F.struct(
            start_col,
            rule_order,
            F.format_string("%s:%d:%d", "kind", start_col, "end").alias("label"),
        )
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["label"], ","
        )

    counts = {
        f"n_{rule.name}": F.count_if(F.col("kind") == rule.name)
        for rule in DETECTION_RULES
        if rule.strong
    }
    summaries = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            format_spans("start", F.col("strong")).alias("base"),
            format_spans("start", F.lit(True)).alias("spans"),
            format_spans("value_start", F.col("strong")).alias("values"),
        )
    )
    all_docs = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(summaries, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    base_sha256, values_sha256 = (
        F.sha2(name, 256).alias(f"{name}_sha256") for name in ("base", "values")
    )
    return all_docs.select("doc_id", *counts, base_sha256, "spans", values_sha256)


def equivalent_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the DuckDB SQL equivalent of ``exact_duplicate_groups`` or ``embedding_neighbours``."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{query.__name__}.sql")
        .read_text("utf-8")
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
