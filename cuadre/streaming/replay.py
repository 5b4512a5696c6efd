"""Replay stored responses through a streaming job, to backfill it or to test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cuadre.sources.landing import land_responses, stream_responses
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming import drain

StreamJob = Callable[[Warehouse, DataFrame], DataStreamWriter]


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    responses: DataFrame,
    landing_path: str,
    num_batches: int = 3,
) -> None:
    """Write ``responses`` to the landing zone in randomly split batches, running ``job`` after each one.

    The job stops after every batch and resumes from its checkpoint, as it does in scheduled runs.
    """
    for batch_df in responses.randomSplit([1.0] * num_batches, seed=0):
        land_responses(batch_df, landing_path)
        drain(job(warehouse, stream_responses(warehouse.spark, landing_path)))
