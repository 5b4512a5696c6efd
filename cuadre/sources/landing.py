"""The landing zone: raw API responses as JSON Lines, partitioned by entity.

Bodies are stored as text, so error pages and truncated responses land like any other and are validated later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cuadre.session import configure_session

RESPONSE_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("kind", StringType()),
        StructField("start_offset", LongType()),
        StructField("run_mode", StringType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
        StructField("entity", StringType()),
    ]
)

_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# A corrupt landing file must fail the load; skipped lines would be mistaken for missing pages.
_READ_OPTIONS = {**_FORMAT_OPTIONS, "mode": "FAILFAST"}


def land_responses(responses: DataFrame, path: str) -> None:
    """Append responses to the landing zone."""
    writer = responses.select(*RESPONSE_SCHEMA.names).write.options(**_FORMAT_OPTIONS)
    writer.mode("append").partitionBy("entity").json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses in the landing zone. Filtering on ``entity`` enables partition pruning."""
    return (
        configure_session(spark)
        .read.schema(RESPONSE_SCHEMA)
        .options(**_READ_OPTIONS)
        .json(path)
    )


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landing zone as a stream, optionally limiting each micro-batch to ``files_per_batch`` files."""
    reader = (
        configure_session(spark)
        .readStream.schema(RESPONSE_SCHEMA)
        .options(**_READ_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(path)
