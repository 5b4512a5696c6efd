"""Streaming jobs that publish live reports.

State is limited to a few values per record or page, held in Spark's state store or in a narrow table.
Every micro-batch overwrites rows by key, so replaying one is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cuadre.analytics.summaries import totals_by
from cuadre.frames import empty_table, project, union_by_name, upsert
from cuadre.functions.money import total
from cuadre.functions.variant import json_text
from cuadre.model.entities import ENTITIES_BY_NAME, ENTITIES_BY_TABLE
from cuadre.model.relations import BRONZE_LOOKUP_RELATIONS
from cuadre.operators.bronze import read_field
from cuadre.operators.joins import skew_aware_join, materialize_for_join
from cuadre.operators.listings import listing_progress
from cuadre.operators.pages import (
    ARRIVAL_ORDER,
    LISTING_KEY,
    PAGE_KEY,
    RECORD_KEY,
    delivered_records,
    get_latest_records,
    page_sizes,
    select_pages,
)
from cuadre.sources.scratch import spooling
from cuadre.sources.warehouse import Warehouse

LIVE_QUOTES_BY_STATUS = "live_quotes_by_status"
LISTING_PROGRESS = "listing_progress"
ORPHAN_WATCH = "orphan_watch"

_CURRENT_QUOTES = "current_quotes"
_LANDED_PAGES = "landed_pages"
_LANDED_CONTACTS = "landed_contacts"

_PROGRESS_SCHEMA = (
    "run_id bigint, entity string, end_offset bigint, kept_pages bigint, records bigint, "
    "missing_pages bigint, state string"
)
_WATCH_SCHEMA = "entity string, id string, contact_id string, document_at timestamp, contact_at timestamp, state string"
_WATCH_COLUMNS = ["entity", "id", "contact_id", "document_at"]


def track_quote_status(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Publish quote counts and totals per status after each batch, using the latest version of each quote.

    Each batch adds its quotes to the previous report and retracts their earlier versions. The batch ID is
    stored with the report, so a replayed batch is not applied twice.
    """
    entity = ENTITIES_BY_NAME["estimates"]
    control = warehouse.control
    reports = warehouse.reports
    tracked_columns = ["estado", "total"]

    def aggregate_by_status(quotes: DataFrame) -> DataFrame:
        return totals_by(quotes, "estado", "total")

    def compute_updated_totals(quotes: DataFrame) -> DataFrame:
        previous_totals = aggregate_by_status(
            control[_CURRENT_QUOTES].join(quotes, "id", "left_semi")
        )
        retractions = previous_totals.withColumns(
            {"documents": -F.col("documents"), "amount": -F.col("amount")}
        )
        return (
            union_by_name(
                [
                    reports[LIVE_QUOTES_BY_STATUS],
                    retractions,
                    aggregate_by_status(quotes),
                ]
            )
            .groupBy("estado")
            .agg(F.sum("documents").alias("documents"), total("amount").alias("amount"))
            .where("documents > 0")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooling() as materialize:
            quotes = materialize(batch_df.select("id", *tracked_columns))
            if reports.note(LIVE_QUOTES_BY_STATUS) != str(batch_id):
                reports.replace(
                    LIVE_QUOTES_BY_STATUS,
                    compute_updated_totals(quotes),
                    note=str(batch_id),
                )
            control.patch(_CURRENT_QUOTES, ["id"], quotes)

    control.ensure(
        _CURRENT_QUOTES, warehouse.bronze[entity.table].select("id", *tracked_columns)
    )
    reports.ensure(LIVE_QUOTES_BY_STATUS, aggregate_by_status(control[_CURRENT_QUOTES]))
    versions = delivered_records(select_pages(responses, [entity])).select(
        *RECORD_KEY,
        *ARRIVAL_ORDER,
        *(read_field(entity.field(column)) for column in tracked_columns)
    )
    writer = (
        get_latest_records(versions, tracked_columns)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", warehouse.checkpoint("quote_status"))


def track_listings(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Update the progress of each listing as its pages arrive, in any order."""
    control = warehouse.control

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with spooling() as materialize:
            batch_pages = materialize(batch_df.distinct())
            control.merge(_LANDED_PAGES, PAGE_KEY, batch_pages)
            # The range predicate is pushed down to the Parquet scan, which skips the files of all other runs.
            run_pages = control[_LANDED_PAGES].where(
                F.col("run_id").between(
                    *batch_pages.agg(F.min("run_id"), F.max("run_id")).first()
                )
            )
            keys = batch_pages.select(*LISTING_KEY).distinct()
            pages = skew_aware_join(
                run_pages, keys, LISTING_KEY, "left_semi", spread_by="start_offset"
            )
            warehouse.reports.patch(
                LISTING_PROGRESS,
                LISTING_KEY,
                listing_progress(pages, materialize),
                removed=keys,
            )

    warehouse.reports.ensure(
        LISTING_PROGRESS, empty_table(warehouse.spark, _PROGRESS_SCHEMA)
    )
    writer = page_sizes(select_pages(responses)).writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.checkpoint("listings"))


def watch_orphans(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Report incoming documents whose contact is missing from bronze, and mark them resolved once it arrives."""
    control = warehouse.control
    reports = warehouse.reports

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with spooling() as materialize:
            arrivals = materialize(batch_df)
            is_contact = F.col("entity") == "contacts"
            contacts = project(
                arrivals.where(is_contact), contact_id="id", contact_at="first_seen"
            )
            documents = arrivals.where(~is_contact).select(*_WATCH_COLUMNS)
            control.merge(_LANDED_CONTACTS, ["contact_id"], contacts)

            # Filter each large table to the batch's contacts first to avoid shuffling it.
            bronze_contacts = _filter_referenced_contacts(
                warehouse.bronze["contactos"].select(F.col("id").alias("contact_id")),
                documents,
            )
            unmatched_documents = _join_contacts(
                documents.where("contact_id IS NOT NULL"),
                materialize_for_join(bronze_contacts, materialize),
                "left_anti",
            )
            tracked_documents = _join_contacts(
                reports[ORPHAN_WATCH], contacts, "left_semi"
            ).select(*_WATCH_COLUMNS)
            affected_documents = materialize(
                upsert(
                    tracked_documents,
                    unmatched_documents,
                    RECORD_KEY,
                    replaced=documents,
                )
            )
            landed_contacts = materialize_for_join(
                _filter_referenced_contacts(
                    control[_LANDED_CONTACTS], affected_documents
                ),
                materialize,
            )
            state = F.when(F.isnull("contact_at"), "orphan").otherwise("resolved")
            updates = _join_contacts(
                affected_documents, landed_contacts, "left"
            ).withColumn("state", state)
            reports.patch(ORPHAN_WATCH, RECORD_KEY, updates, removed=documents)

    reports.ensure(ORPHAN_WATCH, empty_table(warehouse.spark, _WATCH_SCHEMA))
    writer = (
        _summarize_arrivals(responses)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", warehouse.checkpoint("orphans"))


def _join_contacts(documents: DataFrame, contacts: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(documents, contacts, "contact_id", how, spread_by=RECORD_KEY)


def _filter_referenced_contacts(contacts: DataFrame, documents: DataFrame) -> DataFrame:
    return contacts.join(
        documents.select("contact_id").distinct(), "contact_id", "left_semi"
    )


def _summarize_arrivals(responses: DataFrame) -> DataFrame:
    """Return each document's latest contact ID and fetch time, and each contact's ``first_seen`` time."""
    contact_paths = {
        ENTITIES_BY_TABLE[relation.child]: ENTITIES_BY_TABLE[relation.child]
        .field(relation.column)
        .path
        for relation in BRONZE_LOOKUP_RELATIONS
        if relation.parent == "contactos"
    }
    contact_id = F.coalesce(
        *(
            F.when(F.col("entity") == entity.name, json_text("record", path))
            for entity, path in contact_paths.items()
        )
    )
    version = F.struct(
        contact_id.alias("contact_id"), F.col("fetched_at").alias("document_at")
    )
    return (
        delivered_records(
            select_pages(responses, [*contact_paths, ENTITIES_BY_NAME["contacts"]])
        )
        .select(
            *RECORD_KEY,
            "fetched_at",
            version.alias("version"),
            F.struct(*ARRIVAL_ORDER).alias("arrival")
        )
        .groupBy(*RECORD_KEY)
        .agg(
            F.max_by("version", "arrival").alias("newest"),
            F.min("fetched_at").alias("first_seen"),
        )
        .select(*RECORD_KEY, "newest.*", "first_seen")
    )
