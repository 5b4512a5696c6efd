"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Applied to every session that the library uses to read data.
REQUIRED_SETTINGS = {
    # Without this, a duplicate JSON key makes the entire response fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark 4.1 can infer the wrong output partitioning for a union of shuffled inputs, such as a
    # patched table. The next shuffle join then fails on unequal partition counts.
    "spark.sql.unionOutputPartitioning": "false",
    # Reuse generated code; otherwise a check over 33 tables compiles the same scan 33 times.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Applied only when the library builds the session itself.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing Python call sites doubles the time it takes to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("cuadre").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently and return the results keyed by item.

    This lets jobs on small tables use the task slots that large ones leave idle. All actions run to
    completion before the first exception, in item order, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run distinct zero-argument actions with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
