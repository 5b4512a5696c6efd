"""Utilities for applying vectorized Python functions to a DataFrame's Arrow batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cuadre
from cuadre.llm.arrays import lengths_to_offsets, find_run_offsets
from cuadre.sources.scratch import create_scratch_folder

# Process text in slices of roughly this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 16
# By default, Spark allows text batches of up to 64 MB, held in both the JVM and the Python worker.
_MAX_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` containing roughly ``slice_bytes`` of ``text``, or one long text."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each complete group. The caller must ensure that group sizes are bounded."""
    _prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their ``text`` column."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        # Add a fixed per-row overhead to limit the number of rows per slice when texts are very short.
        slice_offsets = find_run_offsets(
            (starts + 256 * np.arange(len(starts))) // slice_bytes
        )
        for start, end in zip(slice_offsets[:-1], slice_offsets[1:]):
            yield batch.slice(start, end - start)


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = _combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Null lists are treated as empty."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_texts``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package so that Python workers can import it without installing it."""
    spark.conf.set(*_MAX_BATCH_BYTES_CONF)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(cuadre.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = create_scratch_folder(SparkSession.active())
    folder.write_bytes("cuadre.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri}/cuadre.zip")


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(_combine_chunks(columns[field.name]), field.type)
            for field in schema
        ],
        schema,
    )


def _combine_chunks(column):
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
