"""Shared utilities for corpus operators: input cleaning, scratch storage and training data sampling."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.joins import skew_aware_join
from cuadre.session import configure_session
from cuadre.sources.scratch import Materializer, materialize, spooled, spooling

# Oversample rare labels to roughly this many training rows each, if enough rows are available.
ROWS_PER_RARE_LABEL = 50

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ID and keep the greatest row for each ID, comparing column by column.

    The ID column is checked for duplicates first, which avoids shuffling full rows when the key is unique.
    """
    df = df.withColumn(key, F.col(key).cast("long")).where(F.isnotnull(key))
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    sortable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    max_row = F.max_by(
        "row", F.struct(*(F.col("row")[name] for name in sortable_columns))
    ).alias("row")
    return (
        df.select(F.struct("*").alias("row"))
        .groupBy(F.col("row")[key])
        .agg(max_row)
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings and apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Provide scratch storage for an operator's intermediate results and release it on exit.

    Once a step is materialized to shared storage, its shuffle files are no longer needed. They are deleted
    immediately, so peak disk usage is set by the largest step rather than the sum of all steps.
    """
    previous_setting = configure_session(spark).conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with spooling() as materializer:
            yield materializer
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a stratified sample of up to ``max_examples`` documents with their ``label``, selected by ID hash.

    ``labels`` must have ``doc_id`` and ``label``; rows where either is null are excluded. Label proportions are
    preserved, except that rare labels are oversampled. Sampling uses only IDs, so unselected texts are not shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    with spooled(labels.groupBy("label").count()) as counts:
        # Aim for one in every `stride` rows per label. Filter out rows far above the cutoff before sorting.
        stride = F.least(
            counts.agg(F.sum("count")).scalar() / max_examples,
            F.col("count") / ROWS_PER_RARE_LABEL,
        )
        sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * stride
        keyed = skew_aware_join(
            labels, counts, "label", spread_by="doc_id", counts=counts
        ).withColumn("lot", sample_key)
        candidates = (
            keyed.where("lot < 2")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"), F.min("lot").alias("lot"))
        )
        sampled = materialize(candidates.orderBy("lot", "doc_id").limit(max_examples))
    examples = docs.join(F.broadcast(sampled.select("doc_id", "label")), "doc_id")
    return (
        examples.groupBy("doc_id")
        .agg(F.max(F.struct(*examples.columns)).alias("row"))
        .select("row.*")
    )
