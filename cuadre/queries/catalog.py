"""The ready-made queries by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cuadre.queries import (
    audits,
    flatten,
    ingestion,
    maintenance,
    predictions,
    reports,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingestion,
        silver,
        flatten,
        maintenance,
        audits,
        reports,
        predictions,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """A query as DuckDB SQL over views named like an export's files, if it has such a statement.

    It says in a few lines what the distributed version computes, and the tests hold the two together.
    """
    file = resources.files("cuadre.queries") / "sql" / f"{name}.sql"
    return file.read_text("utf-8") if file.is_file() else None
