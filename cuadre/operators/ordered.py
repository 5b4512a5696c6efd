"""Row numbers and running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero, add_amounts
from cuadre.operators.joins import skew_aware_join, materialize_for_join
from cuadre.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into ascending blocks of similar size, adding the block id as ``BLOCK_COLUMN``."""
    # Range bounds are sampled, so materialize the block ids before anything depends on them.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    row_number_column: str,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``row_number_column``, and a running sum per entry in ``totals``.

    ``totals`` maps output columns to the amount columns they sum. ``group_by`` must have no nulls and
    ``order_by`` no ties. A plain window would sort a whole group in one task. Instead, the rows are
    range-partitioned into blocks of similar size, each block is processed independently, and a group that spans
    several blocks is offset by the subtotals of its preceding blocks. At most one group per block needs an offset.
    """
    totals = totals or {}
    blocks_df = assign_range_blocks(df, *group_by, *order_by)
    block_key = [*group_by, BLOCK_COLUMN]

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals_df = blocks_df.groupBy(*block_key).agg(
        F.count("*").alias(row_number_column),
        *(F.sum(amount).alias(name) for name, amount in totals.items()),
    )
    offsets_df = subtotals_df.select(
        *block_key,
        *(
            F.sum(name).over(offset_window).alias(f"_before_{name}")
            for name in [row_number_column, *totals]
        ),
    ).where(F.isnotnull(f"_before_{row_number_column}"))

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return skew_aware_join(
        blocks_df, materialize_for_join(offsets_df), block_key, spread_by=df.columns
    ).select(
        *df.columns,
        (
            F.count("*").over(running_window)
            + coalesce_zero(f"_before_{row_number_column}")
        ).alias(row_number_column),
        *(
            add_amounts(
                coalesce_zero(F.sum(amount).over(running_window)),
                coalesce_zero(f"_before_{name}"),
            ).alias(name)
            for name, amount in totals.items()
        ),
    )
