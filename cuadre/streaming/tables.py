"""Streaming jobs that keep bronze and silver tables up to date.

Full records are too large for the state store. These jobs track only the arrival order of each record's last
applied version, in a narrow ledger table, and write each micro-batch as a patch of the newer rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cuadre.frames import empty_table, literal_table
from cuadre.model.children import INVOICE_LINES
from cuadre.model.entities import ENTITIES_BY_NAME, ENTITIES
from cuadre.operators.bronze import bronze_rows
from cuadre.operators.pages import (
    PAGE_KEY,
    RECORD_KEY,
    delivered_records,
    is_entity,
    get_latest_records,
    select_pages,
    unreadable_pages,
)
from cuadre.operators.unnest import unnest
from cuadre.plans.load import write_records
from cuadre.session import run_concurrently
from cuadre.sources.scratch import spooling
from cuadre.sources.warehouse import Layer, Warehouse

UNREADABLE_PAGES = "unreadable_pages"
LIVE_INVOICE_LINES = "facturas_venta_items_live"


def apply_newer_records(
    control: Layer,
    ledger: str,
    pages: DataFrame,
    apply_fn: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_fn`` with the records in ``pages`` that arrived after the version recorded in ``ledger``.

    The ledger is read at most once, and not at all in the common case where the batch's runs are newer than
    all previous runs. It is written last, so a partially failed batch is reapplied in full, and replaying a
    successful batch is a no-op.
    """
    with spooling() as materialize:
        updates = materialize(get_latest_records(delivered_records(pages)))
        overlapping_entities = _record_latest_runs(control, ledger, updates)
        if overlapping_entities and ledger in control:
            applied = (
                control[ledger]
                .where(is_entity(overlapping_entities))
                .join(updates, RECORD_KEY, "left_semi")
            )
            joined = updates.join(
                applied.withColumnRenamed("arrival", "applied"), RECORD_KEY, "left"
            )
            updates = materialize(
                joined.where("applied IS NULL OR arrival > applied").drop("applied")
            )
        if not updates.isEmpty():
            apply_fn(updates)
            control.merge(ledger, RECORD_KEY, updates.select(*RECORD_KEY, "arrival"))


def _record_latest_runs(control: Layer, ledger: str, records: DataFrame) -> list[str]:
    """Update each entity's run ID high-water mark; return the entities with records at or below the previous mark."""
    table = f"{ledger}_last_runs"
    if ledger in control and table not in control:
        control.replace(
            table,
            control[ledger]
            .groupBy("entity")
            .agg(F.max("arrival.run_id").alias("run_id")),
        )
    old_marks = dict(control[table].collect()) if table in control else {}
    run_ranges = (
        records.groupBy("entity")
        .agg(F.min("arrival.run_id"), F.max("arrival.run_id"))
        .collect()
    )
    new_marks = old_marks | {
        entity: max(max_run, old_marks.get(entity, max_run))
        for entity, _, max_run in run_ranges
    }
    if new_marks != old_marks:
        control.replace(
            table,
            literal_table(
                control.spark, list(new_marks.items()), "entity string, run_id bigint"
            ),
        )
    return [
        entity
        for entity, min_run, _ in run_ranges
        if entity in old_marks and min_run <= old_marks[entity]
    ]


def sync_bronze(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Upsert incoming records into all 27 bronze tables, and quarantine unreadable pages."""
    control = warehouse.control
    control.ensure(UNREADABLE_PAGES, empty_table(warehouse.spark, responses.schema))

    def upsert_records(records: DataFrame) -> None:
        write_records(warehouse.bronze, records, ENTITIES, rewrite=False)

    def quarantine_unreadable_pages(pages: DataFrame) -> None:
        with spooling() as materialize:
            control.patch(
                UNREADABLE_PAGES,
                PAGE_KEY,
                materialize(unreadable_pages(pages).distinct()),
            )

    def process_batch(pages: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            pages.sparkSession,
            lambda: quarantine_unreadable_pages(pages),
            lambda: apply_newer_records(
                control, "bronze_arrivals", pages, upsert_records
            ),
        )

    writer = select_pages(responses).writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.checkpoint("bronze"))


def sync_invoice_lines(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Keep a silver table of invoice lines up to date; a new version of an invoice replaces all its lines.

    The table is separate from the daily ``facturas_venta_items``, whose rows must match the daily headers.
    """
    entity = ENTITIES_BY_NAME["invoices"]

    def extract_lines(invoices: DataFrame) -> DataFrame:
        lines = unnest(invoices, INVOICE_LINES, carry=["sincronizado_en"])
        return lines.withColumnRenamed("sincronizado_en", "source_sync_at")

    def replace_lines(records: DataFrame) -> None:
        invoice_keys = records.select(F.col("id").alias(INVOICE_LINES.key))
        lines = extract_lines(bronze_rows(records, entity))
        warehouse.silver.patch(
            LIVE_INVOICE_LINES, [INVOICE_LINES.key], lines, removed=invoice_keys
        )

    def process_batch(pages: DataFrame, _batch_id: int) -> None:
        apply_newer_records(
            warehouse.control, "invoice_line_arrivals", pages, replace_lines
        )

    warehouse.silver.ensure(
        LIVE_INVOICE_LINES, extract_lines(warehouse.bronze[entity.table])
    )
    writer = select_pages(responses, [entity]).writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.checkpoint("invoice_lines"))
