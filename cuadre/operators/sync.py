"""Plan incremental syncs and update the sync state after each load.

The watermark is the date of an entity's last successful load. It filters records by creation date and
is unrelated to event-time watermarks in Structured Streaming.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import (
    Tables,
    literal_table,
    project,
    row_counts,
    union_by_name,
    passthrough_columns,
)
from cuadre.functions.coerce import to_utc_date
from cuadre.functions.variant import document_value, parse_document
from cuadre.model.entities import (
    ENTITIES_BY_NAME,
    TRANSACTIONAL_ENTITIES,
    Entity,
    FieldType,
)
from cuadre.operators.bronze import extract_field
from cuadre.operators.listings import STATUS_OK
from cuadre.operators.pages import HTTP_OK

FULL, INCREMENTAL = "full", "incremental"
SYNC_TIMESTAMP_COLUMNS = {FULL: "last_full", INCREMENTAL: "last_incr"}

# Lookback window for entities that have never been loaded.
DEFAULT_LOOKBACK = "INTERVAL 8 HOURS"


def resolve_sync_mode(bronze: Tables) -> str:
    """Return ``FULL`` if bronze has no invoices, which means it was never loaded, and ``INCREMENTAL`` otherwise."""
    return FULL if bronze["facturas_venta"].isEmpty() else INCREMENTAL


def get_latest_fetch_time(responses: DataFrame) -> Column:
    """Return the latest response timestamp, used instead of the current time so reruns plan the same sync."""
    micros = responses.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def get_source_totals(responses: DataFrame) -> DataFrame:
    """Return each entity's ``source_total`` from its latest count response, or null if that response has none."""
    readable_body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    latest_df = (
        responses.where(F.col("kind") == "count")
        .groupBy("entity")
        .agg(F.max_by(readable_body, F.struct("run_id", "start_offset")).alias("body"))
        .withColumn("document", parse_document("body"))
    )
    raw_total = F.when(
        document_value("document", path="metadata").isNotNull(),
        document_value("document", path="metadata.total"),
    ).otherwise(document_value("document", path="total"))
    total = F.when(
        F.schema_of_variant(raw_total) == "BIGINT", raw_total.try_cast("bigint")
    )
    return latest_df.select("entity", total.alias("source_total"))


def plan_sync(bronze: Tables, state: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the sync mode, ``watermark`` date and ``skipped`` flag for each transactional entity.

    An incremental sync skips an entity when the source reports no more records than bronze holds. This misses
    updates to existing records, which the next full sync picks up.
    """
    mode = resolve_sync_mode(bronze)
    counts_df = row_counts(
        {entity.name: bronze[entity.table] for entity in TRANSACTIONAL_ENTITIES}
    )
    entity_state_df = (
        counts_df.toDF("entity", "local_count")
        .join(state.withColumnRenamed("id", "entity"), "entity", "left")
        .join(get_source_totals(responses), "entity", "left")
    )
    last_loaded_at = F.coalesce(
        "last_incr",
        "last_full",
        get_latest_fetch_time(responses) - F.expr(DEFAULT_LOOKBACK),
    )
    has_no_new_records = F.coalesce(
        F.col("source_total") <= F.col("local_count"), F.lit(False)
    )
    return project(
        entity_state_df,
        entity="entity",
        sync_mode=F.lit(mode),
        watermark=to_utc_date(last_loaded_at),
        **passthrough_columns("source_total", "local_count"),
        skipped=has_no_new_records & F.lit(mode == INCREMENTAL),
    )


def filter_by_watermark(
    records_df: DataFrame, watermarks: Mapping[Entity, date | None]
) -> DataFrame:
    """Drop records created before their entity's watermark. Records without a creation date are kept."""
    is_before_watermark = F.lit(False)
    for entity, watermark in watermarks.items():
        if entity.created and watermark:
            created_at = extract_field(
                entity.created.kind, "record", entity.created.path
            )
            created_date = (
                to_utc_date(created_at)
                if entity.created.kind is FieldType.INSTANT
                else created_at
            )
            is_before_watermark |= (F.col("entity") == entity.name) & (
                created_date < F.lit(watermark.isoformat()).cast("date")
            )
    return records_df.where(~is_before_watermark.eqNullSafe(True))


def advance_state(state: DataFrame, listings_by_mode: Tables) -> DataFrame:
    """Return the updated sync state after a load, with one row per entity.

    For each mode, an entity's timestamp is set to the fetch time of its latest valid listing. An entity whose
    listings all failed keeps its previous timestamps, so the next sync retries the same period.
    """
    timestamp_dfs = [
        listings.where(F.col("status") == STATUS_OK)
        .groupBy(F.col("entity").alias("id"))
        .agg(F.lit(mode).alias("mode"), F.max_by("fetched_at", "run_id").alias("stamp"))
        for mode, listings in listings_by_mode.items()
    ]
    entities_df = literal_table(
        state.sparkSession, [(name,) for name in ENTITIES_BY_NAME], "id string"
    )
    sync_timestamps = [
        F.coalesce(
            F.max(F.when(F.col("mode") == mode, F.col("stamp"))), F.max(column)
        ).alias(column)
        for mode, column in SYNC_TIMESTAMP_COLUMNS.items()
    ]
    updated_at = F.coalesce(F.max("stamp"), F.max("updated_at")).alias("updated_at")
    return (
        union_by_name([state, entities_df, *timestamp_dfs])
        .groupBy("id")
        .agg(*sync_timestamps, updated_at)
    )
