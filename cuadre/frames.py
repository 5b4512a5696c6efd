"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# DataFrames keyed by table name: a warehouse layer, an export or a plain dict.
Tables = Mapping[str, DataFrame]


def project(df: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Select the given expressions in order, aliased to their keyword names."""
    return df.select(*columns.values()).toDF(*columns)


def passthrough_columns(*names: str) -> dict[str, str]:
    """Build keyword arguments for ``project`` that select columns unchanged."""
    return {name: name for name in names}


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark pushes a regular filter below the projection by inlining its expressions, which would reparse
    the same JSON for every column reference. A generator that emits zero or one rows is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Build a balanced union tree because Spark reanalyzes the whole plan at each union.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def union_with_label(tables: Tables, label_column: str = "tabla") -> DataFrame:
    """Apply ``union_by_name`` with a leading column that identifies each row's source table."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted on ``key_columns``.

    Pass ``replaced`` with the full set of keys to remove when it extends beyond the keys in ``updates_df``.
    """
    keys_to_remove = (updates_df if replaced is None else replaced).select(*key_columns)
    unchanged_df = target_df.join(keys_to_remove, list(key_columns), "left_anti")
    if unchanged_df.columns != target_df.columns:
        unchanged_df = unchanged_df.select(*target_df.columns)
    return unchanged_df.unionByName(updates_df)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input files, without scanning them."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of model metadata, embedded in the plan so reading it needs no Python worker."""
    if not rows:
        return empty_table(spark, schema)
    struct_type = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, struct_type.names), struct_type)


def fill_missing_groups(
    metrics_df: DataFrame, group_column: str, group_names: Iterable[str]
) -> DataFrame:
    """Return a row for every group, filling missing numbers with 0. Expects at most one input row per group."""
    expected_groups = literal_table(
        metrics_df.sparkSession,
        [(name,) for name in group_names],
        f"{group_column} string",
    )
    return expected_groups.join(metrics_df, group_column, "left").fillna(0)


def row_counts(tables: Tables, count_column: str = "row_count") -> DataFrame:
    """Return each table's name (``tabla``) and row count, using one aggregation that reads no data columns."""
    labeled_df = union_by_name(
        df.select(F.lit(name).alias("tabla")) for name, df in tables.items()
    )
    return fill_missing_groups(
        labeled_df.groupBy("tabla").agg(F.count("*").alias(count_column)),
        "tabla",
        tables,
    )
