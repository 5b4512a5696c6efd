"""End-to-end pipeline runs and maintenance operations on an existing silver layer."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.errors import LoadFailedError
from cuadre.frames import empty_table, project, union_with_label
from cuadre.functions.money import total
from cuadre.model.children import (
    INVOICE_LINES,
    INVOICE_TAXES,
    QUOTE_LINES,
    QUOTE_TAXES,
    ChildTable,
    TaxTable,
    get_descendant_tables,
)
from cuadre.model.entities import DOCUMENT_TABLES
from cuadre.model.relations import LOOKUP_RELATIONS, PRIMARY_KEYS
from cuadre.operators.integrity import get_relation_tables
from cuadre.operators.sync import FULL
from cuadre.plans import build, changes, gate
from cuadre.plans.refresh import REPORT_SCHEMA, refresh, run_stages
from cuadre.queries import create_temp_warehouse
from cuadre.session import map_concurrently
from cuadre.sources.export import Export
from cuadre.sources.warehouse import Layer, Warehouse

_INVOICE_DIGEST_SCHEMA = (
    "source_id string, cliente_source_id string, vendedor_source_id string, estado string, "
    "total decimal(28,8), line_count bigint, tax_count bigint, tax_amount decimal(38,8)"
)

log = logging.getLogger(__name__)


def full_refresh(spark: SparkSession, data_dir: str, mode: str = FULL) -> DataFrame:
    """Run the daily pipeline from landed pages to 33 validated silver tables.

    Returns row and nulled-key counts per table. If the bronze load fails, no silver table is built and
    the result is empty. In ``incremental`` mode, only bronze is synced and the load report is returned.
    """
    export, warehouse = create_temp_warehouse(spark, data_dir)
    try:
        return refresh(warehouse, export.responses, mode)
    except LoadFailedError as exc:
        log.error("The refresh stopped before silver: %s", exc)
        return empty_table(spark, REPORT_SCHEMA)


def full_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full refresh after the child tables stage, resume it and return a summary of each silver invoice."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    run_key = "rehearsal"
    try:
        run_stages(warehouse, export.responses, run_key, until="child_tables")
    except LoadFailedError as exc:
        log.error("The refresh stopped before silver: %s", exc)
        return empty_table(spark, _INVOICE_DIGEST_SCHEMA)

    # Reopen the export and warehouse so the resumed run relies only on persisted state.
    export = Export(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse.path, export)
    refresh(warehouse, export.responses, run_key=run_key)

    silver = warehouse.silver
    headers = silver["facturas_venta"].select(
        "source_id", "cliente_source_id", "vendedor_source_id", "estado", "total"
    )
    with_line_counts = _add_child_aggregates(
        headers, silver, INVOICE_LINES, line_count=F.count("*")
    )
    return _add_child_aggregates(
        with_line_counts,
        silver,
        INVOICE_TAXES,
        tax_count=F.count("*"),
        tax_amount=total("monto"),
    )


def silver_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver from bronze, republish from the latest full listings and return each table's outcome.

    If a listing has duplicate keys, its table family is rejected and keeps the first published version.
    The rejection is logged.
    """
    export, warehouse = create_temp_warehouse(spark, data_dir)
    gate.publish_families(warehouse)
    return gate.publish_listings(warehouse, export.responses).report


def repair_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine tables that have lookups, nulling orphan foreign keys, and return a report per lookup."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    unrepaired_tables = map_concurrently(
        spark,
        lambda name: build.build_silver_table(export, name),
        get_relation_tables(LOOKUP_RELATIONS),
    )
    return build.repair_relations(unrepaired_tables, warehouse.silver).drop(
        "skipped_because"
    )


def delete_contacts_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive contacts from silver and return them with the documents whose contact key was set to null."""
    _, warehouse = create_temp_warehouse(spark, data_dir)
    contacts = build.write_silver(warehouse, ["contactos", *DOCUMENT_TABLES])[
        "contactos"
    ]
    inactive_ids = contacts.where("estado = 'inactive'").select("source_id")
    return changes.delete_rows(
        warehouse.silver, "contactos", inactive_ids
    ).withColumnRenamed("deleted_id", "contact_id")


def delete_invoices_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete void invoices from silver and return the primary keys of the remaining rows."""
    _, warehouse = create_temp_warehouse(spark, data_dir)
    table_names = [
        "facturas_venta",
        *(descendant.name for descendant in get_descendant_tables("facturas_venta")),
    ]
    invoices = build.write_silver(warehouse, table_names)["facturas_venta"]
    changes.delete_rows(
        warehouse.silver,
        "facturas_venta",
        invoices.where("estado = 'void'").select("source_id"),
    )
    key_columns = ("factura_source_id", "linea", "impuesto_linea")
    keys_by_table = {
        name: project(
            warehouse.silver[name], **dict(zip(key_columns, PRIMARY_KEYS[name]))
        )
        for name in table_names
    }
    return union_with_label(keys_by_table).fillna(0)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed quotes and contacts into existing silver tables and return a summary of each quote."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    client_relations = [
        relation
        for relation in LOOKUP_RELATIONS
        if (relation.child, relation.parent) == ("cotizaciones", "contactos")
    ]
    build.write_silver(
        warehouse,
        ["cotizaciones", QUOTE_LINES.name, QUOTE_TAXES.name],
        client_relations,
    )
    affected_rows = changes.merge_landed(
        warehouse, export.responses, ["cotizaciones", "contactos"], client_relations
    ).drop("tabla")

    silver = warehouse.silver
    headers = silver["cotizaciones"].select(
        "source_id", "cliente_source_id", "estado", "total"
    )
    summary = _add_child_aggregates(
        headers, silver, QUOTE_LINES, line_count=F.count("*"), line_total=total("total")
    )
    summary = _add_child_aggregates(
        summary, silver, QUOTE_TAXES, tax_count=F.count("*")
    )
    return (
        summary.join(affected_rows, "source_id", "left")
        .select(*headers.columns, "line_count", "tax_count", "line_total", "change")
        .fillna({"change": "untouched"})
    )


def _add_child_aggregates(
    headers: DataFrame,
    silver: Layer,
    child: ChildTable | TaxTable,
    **aggregations: Column
) -> DataFrame:
    """Join per-document aggregates of a stored child table to the headers, using 0 where there are no child rows."""
    aggregated = (
        silver[child.name]
        .groupBy(F.col(child.key).alias("source_id"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return headers.join(aggregated, "source_id", "left").fillna(0, list(aggregations))
