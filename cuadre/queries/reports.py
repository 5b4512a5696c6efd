"""Business reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadre.analytics import balances, baskets, kits, sales, sketches, summaries, tax
from cuadre.operators.silver import clean_contacts
from cuadre.plans import build
from cuadre.queries import (
    read_bronze_only_table,
    read_bronze_tables,
    create_temp_warehouse,
)

# Default as-of date for balance aging.
CLOSING_DATE = date(2025, 6, 30)


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients, suppliers, and contacts without a tax id, with a municipality and with credit."""
    return summaries.contact_profile(
        clean_contacts(read_bronze_tables(spark, data_dir)["contactos"])
    )


def quotes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of quotes per status, with a grand total."""
    return summaries.quotes_by_status(
        read_bronze_tables(spark, data_dir)["cotizaciones"]
    )


def invoices_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of sales invoices per status, with a grand total."""
    return summaries.invoices_by_status(
        read_bronze_tables(spark, data_dir)["facturas_venta"]
    )


def payments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of incoming and outgoing payments, with the total cash flow."""
    return summaries.payments_by_type(read_bronze_tables(spark, data_dir)["pagos"])


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten business KPIs."""
    return summaries.business_kpis(read_bronze_tables(spark, data_dir))


def invoice_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table partitioned by month and return its rows."""
    _, warehouse = create_temp_warehouse(spark, data_dir)
    return build.publish_sales_facts(warehouse).drop("month")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products of each month."""
    return sales.top_products(read_bronze_tables(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, seller and warehouse, with subtotals and exact client counts."""
    return sales.sales_rollup(read_bronze_tables(spark, data_dir))


def quote_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote-to-sale conversion per seller and month."""
    return sales.quote_conversion(read_bronze_tables(spark, data_dir))


def quote_invoice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each billed quote to its most likely invoice."""
    bronze = read_bronze_tables(spark, data_dir)
    return sales.match_quotes_to_invoices(
        bronze["cotizaciones"], bronze["facturas_venta"]
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur on at least three invoices, with support and lift."""
    return baskets.find_frequent_pairs(
        read_bronze_tables(spark, data_dir)["facturas_venta"]
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net stock movement per product and warehouse from sales, returns and adjustments."""
    bronze = read_bronze_tables(spark, data_dir)
    adjustments = read_bronze_only_table(spark, data_dir, "ajustes_inventario")
    return sales.stock_movements(
        bronze["facturas_venta"], bronze["notas_credito"], adjustments
    )


def kit_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each kit into its leaf components and quantities, flagging kits that contain a cycle."""
    return kits.explode_kits(read_bronze_tables(spark, data_dir)["productos"])


def open_balance_aging(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Bucket each contact's receivables and payables by days overdue."""
    return balances.open_balance_aging(read_bronze_tables(spark, data_dir), as_of)


def client_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's statement of account with a running balance."""
    return balances.client_statement(read_bronze_tables(spark, data_dir))


def supplier_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's statement of account with a running balance."""
    return balances.supplier_statement(read_bronze_tables(spark, data_dir))


def bank_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cash flow and running balance of each bank account."""
    bronze = read_bronze_tables(spark, data_dir)
    return balances.bank_daily_balance(bronze["pagos"], bronze["cuentas_bancarias"])


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journal debits and credits per ledger account and month."""
    journals = read_bronze_only_table(spark, data_dir, "comprobantes_contables")
    accounts = read_bronze_only_table(spark, data_dir, "cuentas_contables")
    return balances.trial_balance(journals, accounts)


def monthly_vat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VAT charged, credited, deductible and due per month."""
    return tax.monthly_vat(read_bronze_tables(spark, data_dir))


def bill_withholdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withholdings on supplier bills joined to their catalog entries."""
    bronze = read_bronze_tables(spark, data_dir)
    return tax.bill_withholdings(bronze["facturas_compra"], bronze["retenciones"])


def supplier_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, VAT and withholdings per month and supplier, with the supplier's tax id."""
    bronze = read_bronze_tables(spark, data_dir)
    return tax.supplier_tax_summary(bronze["facturas_compra"], bronze["contactos"])


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients quoted or invoiced per month and over the trailing twelve months."""
    bronze = read_bronze_tables(spark, data_dir)
    return sketches.estimate_active_clients(
        bronze["cotizaciones"], bronze["facturas_venta"]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per document type and year."""
    return sketches.estimate_amount_quantiles(read_bronze_tables(spark, data_dir))
