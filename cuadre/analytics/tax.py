"""Tax reporting: VAT, withholdings and fiscal number sequence audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import (
    Tables,
    filter_without_pushdown,
    project,
    union_by_name,
    passthrough_columns,
)
from cuadre.functions.coerce import sum_field
from cuadre.functions.money import total
from cuadre.functions.rules import VAT_TYPE, month_start, is_not_void
from cuadre.functions.text import empty_to_null
from cuadre.functions.variant import read_elements, read_json, text_struct
from cuadre.model.children import (
    BILL_TAXES,
    BILL_WITHHOLDINGS,
    CREDIT_NOTE_TAXES,
    INVOICE_TAXES,
)
from cuadre.operators.joins import skew_aware_join
from cuadre.operators.silver import clean_contacts
from cuadre.operators.unnest import unnest

# A fiscal number is a series prefix (one letter and two digits) followed by a sequence number.
FISCAL_NUMBER_PATTERN = r"\A *([A-Z]\d\d)(\d{8,10}) *\z"
# Number of consecutive sequence values per window partition during gap detection.
SEQUENCE_SPAN = 100_000


def monthly_vat(bronze: Tables) -> DataFrame:
    """Compute monthly VAT totals and the amount due after deductions from line taxes on non-void documents."""
    bill_vat_category = F.when(F.col("deducible"), "deductible").otherwise(
        "not_deductible"
    )
    sources = (
        (INVOICE_TAXES.only("tipo", "monto"), F.lit("charged")),
        (CREDIT_NOTE_TAXES.only("tipo", "monto"), F.lit("credited")),
        (BILL_TAXES.only("tipo", "monto", "deducible"), bill_vat_category),
    )
    taxes = union_by_name(
        project(
            unnest(bronze[table.parent].where(is_not_void()), table, ["fecha"]).where(
                F.col("tipo") == VAT_TYPE
            ),
            month_start=month_start(),
            position=vat_category,
            monto="monto",
        )
        for table, vat_category in sources
    )
    vat_category = F.col("position")
    amount = F.col("monto")
    amount_due = F.when(vat_category == "charged", amount).when(
        vat_category.isin("credited", "deductible"), -amount
    )
    return taxes.groupBy("month_start").agg(
        *(
            total(amount, where=vat_category == name).alias(name)
            for name in ("charged", "credited", "deductible", "not_deductible")
        ),
        total(amount_due).alias("vat_due"),
    )


def bill_withholdings(bills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unnest bill withholdings, which have no silver table, and enrich them with catalog attributes."""
    catalog_columns = ["tipo", "tipo_retencion_606", "porcentaje"]
    withholdings = unnest(bills, BILL_WITHHOLDINGS, carry=["proveedor_id", "fecha"])
    withholding_types = project(
        catalog,
        retencion_id="id",
        nombre=F.trim("nombre"),
        **passthrough_columns(*catalog_columns),
    )
    return (
        skew_aware_join(
            withholdings,
            withholding_types,
            "retencion_id",
            spread_by=BILL_WITHHOLDINGS.key,
        )
        .select(*withholdings.columns, "nombre", *catalog_columns)
        .withColumnRenamed("proveedor_id", "proveedor_source_id")
    )


def supplier_tax_summary(bills: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each supplier's tax ID, billed amount, VAT and withholdings for the monthly purchase declaration."""
    lines = read_json(
        "compras",
        f"array<struct<tax:array<{text_struct('type', 'amount')}>>>",
        "categories",
    )
    vat_entries = F.filter(
        F.flatten(F.array_compact(lines["tax"])), lambda tax: tax["type"] == VAT_TYPE
    )
    monthly_totals = (
        bills.where(is_not_void())
        .groupBy(
            month_start().alias("month_start"),
            F.col("proveedor_id").alias("proveedor_source_id"),
        )
        .agg(
            F.count("*").alias("bills"),
            total("total").alias("billed"),
            total(sum_field(vat_entries, "amount")).alias("vat"),
            total(sum_field(read_elements("retenciones", "amount"), "amount")).alias(
                "withheld"
            ),
        )
    )
    suppliers = project(
        clean_contacts(contacts),
        proveedor_source_id="source_id",
        **passthrough_columns("nombre", "rnc"),
    )
    return monthly_totals.join(suppliers, "proveedor_source_id", "left").select(
        "month_start", *suppliers.columns, "bills", "billed", "vat", "withheld"
    )


def audit_fiscal_numbers(invoices: DataFrame, span: int = SEQUENCE_SPAN) -> DataFrame:
    """Report gaps and duplicates in each fiscal number series, plus one row counting malformed numbers.

    A single series can contain every invoice, so sequence numbers are split into buckets of size ``span``
    to avoid sorting it in one partition. Gaps are detected within each bucket, then between buckets.
    """
    number_counts = invoices.groupBy(
        empty_to_null(F.regexp_extract("numero", FISCAL_NUMBER_PATTERN, 1)).alias(
            "series"
        ),
        F.regexp_extract("numero", FISCAL_NUMBER_PATTERN, 2)
        .try_cast("bigint")
        .alias("first_no"),
    ).agg(F.count("*").alias("invoices"))
    number_counts = number_counts.withColumn("last_no", F.col("first_no"))

    valid_numbers = filter_without_pushdown(
        number_counts, F.isnotnull("series")
    ).withColumn("span", F.floor(F.col("first_no") / span))
    bucket_bounds = valid_numbers.groupBy("series", "span").agg(
        F.min("first_no").alias("first_no"), F.max("last_no").alias("last_no")
    )
    violations = number_counts.where("series IS NULL OR invoices > 1").withColumn(
        "issue", F.when(F.isnull("series"), "malformed").otherwise("duplicate")
    )
    return union_by_name(
        [
            _find_range_gaps(valid_numbers, "series", "span"),
            _find_range_gaps(bucket_bounds, "series"),
            violations,
        ]
    )


def _find_range_gaps(ranges: DataFrame, *partition_columns: str) -> DataFrame:
    next_start = F.lead("first_no").over(
        Window.partitionBy(*partition_columns).orderBy("first_no")
    )
    return project(
        ranges.withColumn("following", next_start).where("following > last_no + 1"),
        issue=F.lit("gap"),
        series="series",
        first_no=F.col("last_no") + 1,
        last_no=F.col("following") - 1,
        invoices=F.lit(0).cast("bigint"),
    )
