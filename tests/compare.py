"""Helpers for comparing results as multisets of rows."""

import importlib
import importlib.util
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame

from cuadre.queries.catalog import QUERIES
from cuadre.session import map_concurrently


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _to_multiset(rows):
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows, such as {extra[:2]}\n{len(missing)} missing rows, such as {missing[:2]}"


def describe_schema(df):
    """Return a DataFrame's column names and types in the format used by ``SCHEMAS``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def get_query_reference_pairs():
    """Return ``(query, reference)`` by name for each built-in query with a brute-force reference implementation."""
    pairs = {}
    for name, query in QUERIES.items():
        module = query.__module__.replace("cuadre.queries", "tests.plain")
        if importlib.util.find_spec(module) and hasattr(
            importlib.import_module(module), name
        ):
            pairs[name] = query, getattr(importlib.import_module(module), name)
    return pairs


def collect_table_contents(layer, table_names=None):
    """Collect each table in a layer as a multiset of rows, for order-independent comparison."""
    return map_concurrently(
        layer.spark, lambda name: _to_multiset(layer[name]), table_names or list(layer)
    )


def get_physical_plan(df):
    """Return the physical plan as text, without truncating expressions."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
