"""Queries that flatten JSON arrays into silver child tables."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.analytics.summaries import summarize_child_tables
from cuadre.frames import Tables, union_with_label
from cuadre.model import children
from cuadre.model.children import ChildTable
from cuadre.operators.unnest import find_malformed_lines, unnest
from cuadre.plans import build
from cuadre.queries import read_bronze_tables, create_temp_warehouse


def _unnest_child_table(
    spark: SparkSession, data_dir: str, child: ChildTable
) -> DataFrame:
    return unnest(read_bronze_tables(spark, data_dir)[child.parent], child)


def _union_with_common_key(tables: Tables) -> DataFrame:
    """Union the tables after renaming the first column of each, the document id, to a common name."""
    return union_with_label(
        {
            name: df.withColumnRenamed(df.columns[0], "documento_source_id")
            for name, df in tables.items()
        }
    )


def flatten_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per invoice line, with its discount as a percentage and as an amount."""
    return _unnest_child_table(spark, data_dir, children.INVOICE_LINES)


def flatten_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per quote line."""
    return _unnest_child_table(spark, data_dir, children.QUOTE_LINES)


def flatten_credit_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per credit note line."""
    return _unnest_child_table(spark, data_dir, children.CREDIT_NOTE_LINES)


def flatten_credit_note_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that each credit note is applied to."""
    return _unnest_child_table(spark, data_dir, children.CREDIT_NOTE_INVOICES)


def flatten_payment_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier bills that each payment settles."""
    return _unnest_child_table(spark, data_dir, children.PAYMENT_BILLS)


def flatten_product_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxes assigned to each product."""
    return _unnest_child_table(spark, data_dir, children.PRODUCT_TAXES)


def flatten_kit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct components of each kit, including their nested inventory fields."""
    return _unnest_child_table(spark, data_dir, children.KIT_COMPONENTS)


def flatten_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of supplier bill lines and purchase order lines."""
    tables = (children.BILL_LINES, children.ORDER_LINES)
    return _union_with_common_key(
        {child.name: _unnest_child_table(spark, data_dir, child) for child in tables}
    )


def flatten_applied_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of payments applied to sales invoices and to supplier bills."""
    tables = (children.INVOICE_PAYMENTS, children.BILL_PAYMENTS)
    return _union_with_common_key(
        {child.name: _unnest_child_table(spark, data_dir, child) for child in tables}
    )


def flatten_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the 11 child tables and return the size of each."""
    _, warehouse = create_temp_warehouse(spark, data_dir)
    return summarize_child_tables(build.rebuild_child_tables(warehouse))


def flatten_line_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the five line-tax tables and return their union."""
    _, warehouse = create_temp_warehouse(spark, data_dir)
    return _union_with_common_key(build.rebuild_line_taxes(warehouse)).select(
        *(
            "tabla",
            "documento_source_id",
            "item_linea",
            "impuesto_linea",
            "impuesto_id",
            "nombre",
            "tipo",
        ),
        *("monto", "porcentaje", "estado", "deducible", "descripcion"),
    )


def strict_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed line arrays and amounts that fail a strict build and are discarded by a lenient one."""
    return find_malformed_lines(read_bronze_tables(spark, data_dir))
