"""Load landed pages into bronze.

Loads upsert by id and never delete: the latest record for an id replaces the entire row. A failed
listing loads nothing and does not block other entities. Loads are idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.errors import LoadFailedError
from cuadre.frames import literal_table, row_counts
from cuadre.model.entities import (
    ENTITIES_BY_NAME,
    ENTITIES,
    TRANSACTIONAL_ENTITIES,
    Entity,
    Field,
)
from cuadre.operators.bronze import bronze_rows, backfill_fields
from cuadre.operators.joins import anti_join_keys
from cuadre.operators.listings import (
    STATUS_OK,
    get_accepted_records,
    build_listing_report,
    get_rejections,
)
from cuadre.operators.pages import ARRIVAL_ORDER, get_latest_records, select_pages
from cuadre.operators.sync import (
    FULL,
    INCREMENTAL,
    advance_state,
    filter_by_watermark,
    plan_sync,
)
from cuadre.session import map_concurrently, run_concurrently
from cuadre.sources.export import SYNC_STATE
from cuadre.sources.scratch import materialize, spooled, spooling
from cuadre.sources.warehouse import Bronze, Warehouse

LOAD_REPORT = "load_report"
QUARANTINE = "quarantine"

_REPORT_SCHEMA = (
    "entity string, tabla string, sync_mode string, status string, "
    "received bigint, inserted bigint, updated bigint, row_count bigint"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Load result: a report with one row per entity, and whether the load failed overall."""

    report: DataFrame
    broken: tuple[str, ...]
    attempted: int

    @property
    def failed(self) -> bool:
        """Whether over half of the entities failed (an outage). A few failures are routine and recover next run."""
        return 2 * len(self.broken) > self.attempted

    @property
    def summary(self) -> str:
        outcome = "The load failed" if self.failed else "The load went through"
        return f"{outcome}; {len(self.broken)} of {self.attempted} entities broke: {', '.join(self.broken)}"

    def require_success(self) -> DataFrame:
        """Return the report, or raise ``LoadFailedError`` if the load failed."""
        if self.failed:
            raise LoadFailedError(self.summary)
        return self.report


def upsert_rows(bronze: Bronze, table: str, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df``, which must be unique by id, into a new version of a bronze table and return it."""
    with spooling() as spool:
        return bronze.rewrite(
            table,
            anti_join_keys(bronze[table], updates_df.select("id"), spool).unionByName(
                updates_df
            ),
        )


def add_fields(bronze: Bronze, table: str, fields: Sequence[Field]) -> DataFrame:
    """Add fields to a table's mapping and backfill them for existing rows from the raw records.

    The extended mapping is persisted in the warehouse, so later loads, merges and streams populate the new columns.
    Unparseable values in these columns become null and do not fail the listing. Re-adding the same fields is safe.
    """
    extended_entity = bronze.entity(table).with_fields(fields)
    return bronze.remap(
        extended_entity, backfill_fields(bronze[table], extended_entity, fields)
    )


def write_records(
    bronze: Bronze, latest_df: DataFrame, entities: Sequence[Entity], *, rewrite: bool
) -> dict[str, int]:
    """Upsert the output of ``get_latest_records`` into bronze and return the number of ids written per entity.

    Records are first spooled, partitioned by entity, so each table reads only its partition and pages are not
    reparsed per table. With ``rewrite``, tables that receive records are fully rewritten, which suits a full
    load; otherwise only the incoming rows are written. Tables with no records are skipped, except that missing
    tables are created and ``rewrite`` copies in any that the warehouse still reads from its export.
    """
    with spooled(latest_df.drop("arrival"), partition_by=["entity"]) as records_df:
        written_counts = _collect_by_entity(records_df.groupBy("entity").count())

        def write_entity(entity: Entity) -> None:
            table = entity.table
            needs_full_write = rewrite or table not in bronze
            if entity.name in written_counts:
                updates_df = bronze_rows(
                    records_df.where(F.col("entity") == entity.name),
                    bronze.entity(table),
                )
                if needs_full_write:
                    upsert_rows(bronze, table, updates_df)
                else:
                    bronze.patch(table, ["id"], updates_df)
            elif needs_full_write and not bronze.has_snapshot(table):
                bronze.replace(table, bronze[table])

        map_concurrently(bronze.spark, write_entity, entities)
    return written_counts


def load_entities(
    warehouse: Warehouse, responses_df: DataFrame, entities: Sequence[Entity]
) -> None:
    """Upsert accepted records for ``entities`` from full and incremental runs, without updating the sync state."""
    latest_df = get_latest_records(
        get_accepted_records(select_pages(responses_df, entities))
    )
    write_records(warehouse.bronze, latest_df, entities, rewrite=True)


def backfill(warehouse: Warehouse, responses_df: DataFrame) -> LoadResult:
    """Load the full runs of all 27 entities."""
    pages_df = select_pages(responses_df, run_mode=FULL)
    listings_df = materialize(build_listing_report(pages_df))
    received_counts_df = listings_df.groupBy("entity").agg(
        F.sum("accepted").alias("received")
    )
    return _load(
        warehouse,
        FULL,
        ENTITIES,
        listings_df,
        get_accepted_records(pages_df, listings_df),
        received_counts_df,
    )


def incremental_sync(warehouse: Warehouse, responses_df: DataFrame) -> LoadResult:
    """Load incremental runs for transactional entities with new records, starting from their watermarks.

    Falls back to ``backfill`` if the warehouse is empty. Silver is not modified.
    """
    plan = plan_sync(
        warehouse.bronze, warehouse.bronze[SYNC_STATE], responses_df
    ).collect()
    if plan[0].sync_mode == FULL:
        log.warning(
            "Bronze has no invoices; running a full load instead of an incremental one"
        )
        return backfill(warehouse, responses_df)

    watermarks = {
        ENTITIES_BY_NAME[row.entity]: row.watermark for row in plan if not row.skipped
    }
    pages_df = select_pages(responses_df, TRANSACTIONAL_ENTITIES, INCREMENTAL)
    listings_df = materialize(build_listing_report(pages_df))
    skipped_entities = [row.entity for row in plan if row.skipped]
    recent_df = filter_by_watermark(
        get_accepted_records(select_pages(pages_df, watermarks), listings_df),
        watermarks,
    )
    with spooled(recent_df) as records_df:
        received_counts_df = records_df.groupBy("entity").agg(
            F.count_distinct(*ARRIVAL_ORDER).alias("received")
        )
        return _load(
            warehouse,
            INCREMENTAL,
            TRANSACTIONAL_ENTITIES,
            listings_df,
            records_df,
            received_counts_df,
            skipped_entities,
        )


def _load(
    warehouse: Warehouse,
    mode: str,
    entities: Sequence[Entity],
    listings_df: DataFrame,
    records_df: DataFrame,
    received_counts_df: DataFrame,
    skipped_entities: Sequence[str] = (),
) -> LoadResult:
    spark, bronze = warehouse.spark, warehouse.bronze
    tables_before = {entity.name: bronze[entity.table] for entity in entities}
    written_counts, counts_before, received_counts, listing_statuses = run_concurrently(
        spark,
        lambda: write_records(
            bronze, get_latest_records(records_df), entities, rewrite=mode == FULL
        ),
        lambda: _collect_by_entity(row_counts(tables_before)),
        lambda: _collect_by_entity(received_counts_df),
        lambda: _collect_by_entity(
            listings_df.groupBy("entity").agg(F.max_by("status", "run_id"))
        ),
    )
    # Advance the sync state only after the write, so data from a load that fails earlier is requested again.
    _, counts_after = run_concurrently(
        spark,
        lambda: bronze.replace(
            SYNC_STATE, advance_state(bronze[SYNC_STATE], {mode: listings_df})
        ),
        lambda: _collect_by_entity(
            row_counts({entity.name: bronze[entity.table] for entity in entities})
        ),
    )

    statuses = dict.fromkeys(tables_before, "NO_DATA")
    statuses |= {
        name: "OK" if listing_status == STATUS_OK else "ERROR"
        for name, listing_status in listing_statuses.items()
    }
    statuses |= dict.fromkeys(skipped_entities, "SKIPPED")
    report_rows = []
    for name, status in statuses.items():
        inserted_count = counts_after[name] - counts_before[name]
        metrics = (
            received_counts.get(name, 0),
            inserted_count,
            written_counts.get(name, 0) - inserted_count,
            counts_after[name],
        )
        report_rows.append((name, ENTITIES_BY_NAME[name].table, mode, status, *metrics))

    failed_entities = tuple(
        name for name, status in statuses.items() if status == "ERROR"
    )
    report_df = warehouse.control.replace(
        LOAD_REPORT, literal_table(spark, report_rows, _REPORT_SCHEMA)
    )
    result = LoadResult(report_df, failed_entities, len(entities))
    if failed_entities:
        log.log(
            logging.ERROR if result.failed else logging.WARNING, "%s", result.summary
        )
    return result


def _collect_by_entity(df: DataFrame) -> dict:
    """Collect a two-column DataFrame with one row per entity into a dict keyed by entity."""
    return dict(df.collect())


def advance_sync_state(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Update the sync state from full and incremental runs whose pages were loaded separately."""
    listings_by_mode = map_concurrently(
        warehouse.spark,
        lambda mode: build_listing_report(select_pages(responses_df, run_mode=mode)),
        (FULL, INCREMENTAL),
    )
    return warehouse.bronze.replace(
        SYNC_STATE, advance_state(warehouse.bronze[SYNC_STATE], listings_by_mode)
    )


def quarantine(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Write every page and record that a batch load rejects to the quarantine table, with its reason and raw text."""
    return warehouse.control.replace(
        QUARANTINE, get_rejections(select_pages(responses_df))
    )
