"""Reconstruct the history overwritten by upserts as a Type 2 slowly changing dimension (SCD)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name, passthrough_columns
from cuadre.functions.money import coalesce_zero
from cuadre.model.entities import Entity
from cuadre.operators.bronze import read_field
from cuadre.operators.ordered import BLOCK_COLUMN, assign_range_blocks
from cuadre.operators.pages import ARRIVAL_ORDER


def build_version_history(
    stored: DataFrame, records: DataFrame, entity: Entity, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version of each record's ``tracked_cols``, with ``valid_from`` and ``valid_to``.

    Observations are the stored row followed by ``records`` in arrival order; a new version starts
    when the values differ from the previous observation. Observations per id are unbounded, so changes
    are detected within blocks first, and only per-block summaries are compared across blocks.
    """
    observations = union_by_name(
        [
            project(
                stored,
                source_id="id",
                state=F.struct(*tracked_cols),
                seen_at="sincronizado_en",
            ),
            project(
                records,
                source_id="id",
                state=F.struct(
                    *(read_field(entity.field(column)) for column in tracked_cols)
                ),
                seen_at="fetched_at",
                arrival=F.struct(*ARRIVAL_ORDER),
            ).distinct(),
        ]
    )
    # The stored row has a null arrival, so it sorts first.
    changes = _detect_changes_within_blocks(
        assign_range_blocks(observations, "source_id", "arrival")
    )
    return project(
        changes.join(
            _compute_block_context(changes), ["source_id", BLOCK_COLUMN]
        ).where("step > repeated_steps"),
        source_id="source_id",
        version_no=F.expr("CAST(versions_before + step - repeated_steps AS INT)"),
        **{column: f"state.{column}" for column in tracked_cols},
        valid_from="seen_at",
        valid_to=F.coalesce("next_step_at", "next_version_at"),
    )


def _detect_changes_within_blocks(observations: DataFrame) -> DataFrame:
    """Return each block's first observation and every subsequent change, numbered in ``step``."""
    block_window = Window.partitionBy("source_id", BLOCK_COLUMN).orderBy("arrival")
    return (
        observations.withColumn(
            "repeats", F.equal_null(F.lag("state").over(block_window), "state")
        )
        .where("NOT repeats")
        .withColumns(
            {
                "step": F.row_number().over(block_window),
                "next_step_at": F.lead("seen_at").over(block_window),
            }
        )
        .drop("repeats", "arrival")
    )


def _compute_block_context(changes: DataFrame) -> DataFrame:
    """Compute, per block, the number of preceding versions and the start time of the first version after it.

    ``repeated_steps`` is 1 if the block's first state equals the previous block's last state, otherwise 0.
    """
    blocks = changes.groupBy("source_id", BLOCK_COLUMN).agg(
        F.count("*").alias("steps"),
        F.min_by(F.struct("state", "seen_at", "next_step_at"), "step").alias("first"),
        F.max_by("state", "step").alias("last_state"),
    )
    asc_window = Window.partitionBy("source_id").orderBy(BLOCK_COLUMN)
    desc_window = Window.partitionBy("source_id").orderBy(F.desc(BLOCK_COLUMN))
    preceding_frame = (Window.unboundedPreceding, -1)

    is_continuation = F.equal_null(F.lag("last_state").over(asc_window), "first.state")
    first_version_at = F.expr(
        "IF(repeated_steps = 1, first.next_step_at, first.seen_at)"
    )
    return project(
        blocks.withColumn("repeated_steps", is_continuation.cast("int")),
        **passthrough_columns("source_id", BLOCK_COLUMN, "repeated_steps"),
        versions_before=coalesce_zero(
            F.sum(F.expr("steps - repeated_steps")).over(
                asc_window.rowsBetween(*preceding_frame)
            )
        ),
        next_version_at=F.last(first_version_at, ignorenulls=True).over(
            desc_window.rowsBetween(*preceding_frame)
        ),
    )
