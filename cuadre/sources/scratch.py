"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes rows to scratch space and reads them back.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, get_scratch_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, avoids recomputing the plan when the result is reused, and lets Spark
    plan downstream joins using the result's actual size.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def spooled(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the scratch files on exit."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        folder.remove()


@contextmanager
def spooling() -> Iterator[Materializer]:
    """Yield a reusable materializer whose scratch files are all deleted when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(spooled(rows))


def _write_and_read(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = folder.child("rows")
    # Records are read back in full, so variant shredding would be wasted work.
    writer = rows.write.option("spark.sql.variant.inferShreddingSchema", "false")
    writer.partitionBy(list(partition_by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
