"""Queries that replay the export's responses through streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.frames import union_with_label
from cuadre.model.entities import ENTITIES_BY_TABLE, DOCUMENT_TABLES
from cuadre.operators.pages import select_pages
from cuadre.queries import create_temp_warehouse
from cuadre.session import map_concurrently
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming import monitors, tables
from cuadre.streaming.replay import StreamJob, replay


def _replay_into_warehouse(
    spark: SparkSession, data_dir: str, job: StreamJob, *only: str
) -> Warehouse:
    """Replay pages through ``job`` for the bronze tables in ``only`` (default: all) and return the warehouse."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    pages = select_pages(
        export.responses,
        [ENTITIES_BY_TABLE[table] for table in only or ENTITIES_BY_TABLE],
    )
    replay(job, warehouse, pages, f"{warehouse.path}/landing")
    return warehouse


def stream_bronze_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into all 27 bronze tables and return each row's status, date, total and load time."""
    bronze = _replay_into_warehouse(spark, data_dir, tables.sync_bronze).bronze
    output_columns = ["id", "estado", "fecha", "total", "sincronizado_en"]

    def select_output_columns(table: str) -> DataFrame:
        df = bronze[table]
        return df.select(*(column for column in output_columns if column in df.columns))

    return union_with_label(
        map_concurrently(spark, select_output_columns, ENTITIES_BY_TABLE)
    ).select("tabla", *output_columns)


def stream_silver_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices into the live invoice lines table and return each current line's product and amounts."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, tables.sync_invoice_lines, "facturas_venta"
    )
    return warehouse.silver[tables.LIVE_INVOICE_LINES].select(
        "factura_source_id",
        "linea",
        "item_id",
        "cantidad",
        "precio_unitario",
        "total",
        "source_sync_at",
    )


def stream_quotes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into a live report by status and return the latest published version."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, monitors.track_quote_status, "cotizaciones"
    )
    return warehouse.reports[monitors.LIVE_QUOTES_BY_STATUS]


def stream_listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track pages as they land and report whether each listing is complete, failed or waiting."""
    return _replay_into_warehouse(spark, data_dir, monitors.track_listings).reports[
        monitors.LISTING_PROGRESS
    ]


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track documents whose contact is not stored and report whether that contact has since landed."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, monitors.watch_orphans, "contactos", *DOCUMENT_TABLES
    )
    return warehouse.reports[monitors.ORPHAN_WATCH]
