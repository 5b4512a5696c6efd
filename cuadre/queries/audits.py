"""Read-only audits of referential integrity, data quality and freshness."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.analytics import audits, contacts, reconciliation, summaries, tax
from cuadre.model.entities import ENTITIES_BY_TABLE
from cuadre.model.relations import PRIMARY_KEYS
from cuadre.operators.bronze import build_bronze_rows
from cuadre.plans.build import build_silver_table
from cuadre.queries import read_bronze_tables
from cuadre.session import map_concurrently
from cuadre.sources.export import Export


def _build_silver_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    bronze = read_bronze_tables(spark, data_dir)
    return map_concurrently(
        spark, lambda name: build_silver_table(bronze, name), PRIMARY_KEYS
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference a missing parent in each of the 25 lookup relations."""
    return audits.orphan_audit(read_bronze_tables(spark, data_dir))


def nullify_payment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each payment's foreign keys after repair, with the number of keys set to null."""
    repaired = audits.preview_repair(read_bronze_tables(spark, data_dir), "pagos")
    foreign_keys = ["contacto_source_id", "cuenta_bancaria_id", "centro_costo_id"]
    return repaired.select(
        "source_id", *foreign_keys, "plantilla_numeracion_id", "monto", "nulled_keys"
    )


def check_ownership_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed invoice lines and line taxes that have no parent row in the stored invoices."""
    export = Export(spark, data_dir)
    table = "facturas_venta"
    return audits.find_orphan_invoice_rows(
        export[table], build_bronze_rows(export.responses, ENTITIES_BY_TABLE[table])
    )


def soft_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and dangling values in id columns that look like foreign keys but are never repaired."""
    return audits.soft_reference_audit(read_bronze_tables(spark, data_dir))


def recover_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build placeholder rows for deleted contacts and bank accounts from the names on their documents."""
    return audits.missing_parents(read_bronze_tables(spark, data_dir))


def source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products that the source no longer lists and report whether invoices reference them."""
    export = Export(spark, data_dir)
    return audits.find_unlisted_products(export, export.responses)


def silver_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far a silver layer built from the stored tables lags behind the landed records."""
    export = Export(spark, data_dir)
    return audits.measure_staleness(export, export.responses)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, key violations and remaining JSON columns in each of the 33 silver tables and in total."""
    return summaries.table_audit(_build_silver_layer(spark, data_dir))


def relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, null and orphan rows for all 41 silver relations before repair."""
    return audits.relation_audit(_build_silver_layer(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contact metrics, dropped phone numbers and orphans per lookup as counts and percentages."""
    return summaries.quality_summary(read_bronze_tables(spark, data_dir))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose header does not reconcile with their lines, payments or balance."""
    return reconciliation.find_unreconciled_invoices(
        read_bronze_tables(spark, data_dir)["facturas_venta"]
    )


def bill_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payments recorded on supplier bills with the payments table."""
    bronze = read_bronze_tables(spark, data_dir)
    return reconciliation.reconcile_bill_payments(
        bronze["facturas_compra"], bronze["pagos"]
    )


def credit_note_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each credited invoice exists, belongs to the same client and covers the credited amount."""
    bronze = read_bronze_tables(spark, data_dir)
    return reconciliation.reconcile_credit_notes(
        bronze["notas_credito"], bronze["facturas_venta"]
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments."""
    return reconciliation.duplicate_payments(
        read_bronze_tables(spark, data_dir)["pagos"]
    )


def fiscal_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, duplicates and malformed values in the fiscal numbers of sales invoices."""
    return tax.audit_fiscal_numbers(
        read_bronze_tables(spark, data_dir)["facturas_venta"]
    )


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that are transitively linked by shared tax ids, phone numbers or emails."""
    return contacts.contact_clusters(read_bronze_tables(spark, data_dir)["contactos"])


def contact_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of contacts whose names have an edit distance of at most one."""
    return contacts.find_name_matches(read_bronze_tables(spark, data_dir)["contactos"])
