"""Summary metrics and table statistics for a built warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import (
    Tables,
    fill_missing_groups,
    literal_table,
    project,
    row_counts,
    union_by_name,
    union_with_label,
    passthrough_columns,
)
from cuadre.functions.money import TOTAL, coalesce_zero, total
from cuadre.functions.rules import (
    NO_TAX_ID,
    has_role,
    normalize_phone,
    normalize_tax_id,
)
from cuadre.functions.variant import read_json
from cuadre.model.relations import BRONZE_LOOKUP_RELATIONS, PRIMARY_KEYS
from cuadre.operators.bronze import get_nested_columns
from cuadre.operators.integrity import (
    build_primary_key_report,
    build_foreign_key_report,
)


def totals_by(documents: DataFrame, group_column: str, amount_column: str) -> DataFrame:
    """Count ``documents`` and sum ``amount_column`` by ``group_column``, including the null group."""
    return documents.groupBy(group_column).agg(
        F.count("*").alias("documents"), total(amount_column).alias("amount")
    )


def with_grand_total(group_totals: DataFrame) -> DataFrame:
    """Append an ``is_total`` row to a ``totals_by`` result. Unlike a rollup, this adds it for empty input too."""
    grand_total = group_totals.agg(
        coalesce_zero(F.sum("documents")).alias("documents"),
        total("amount").alias("amount"),
    )
    report = union_by_name(
        [
            group_totals.withColumn("is_total", F.lit(False)),
            grand_total.withColumn("is_total", F.lit(True)),
        ]
    )
    return report.select("is_total", *group_totals.columns)


def sort_report(report: DataFrame, *sort_columns: Column) -> DataFrame:
    """Number and sort the rows of an aggregated report, with the total last."""
    row_number = F.row_number().over(Window.orderBy("is_total", *sort_columns))
    return report.withColumn("report_order", row_number).orderBy("report_order")


def quotes_by_status(quotes: DataFrame) -> DataFrame:
    """Summarize quotes by status, most frequent first. Amounts are summed without currency conversion."""
    report = with_grand_total(totals_by(quotes, "estado", "total"))
    return sort_report(report, F.desc("documents"), F.asc_nulls_last("estado"))


def invoices_by_status(invoices: DataFrame) -> DataFrame:
    """Summarize invoices by status. The grand total includes void invoices."""
    return with_grand_total(totals_by(invoices, "estado", "total"))


def payments_by_type(payments: DataFrame) -> DataFrame:
    """Summarize payments by direction. The grand total is gross (inflows plus outflows), not net."""
    return sort_report(
        with_grand_total(totals_by(payments, "tipo", "monto")), F.asc_nulls_last("tipo")
    )


def contact_profile(contacts: DataFrame) -> DataFrame:
    """Compute role and completeness counts for the silver contacts in a single pass."""
    return contacts.agg(
        F.count_if("es_cliente").alias("clientes"),
        F.count_if("es_proveedor").alias("proveedores"),
        F.count_if(F.col("rnc") == NO_TAX_ID).alias("sin_rnc"),
        F.count("dir_municipio").alias("con_municipio"),
        F.count("limite_credito").alias("con_credito"),
    )


def business_kpis(bronze: Tables) -> DataFrame:
    """Return ten KPIs as ``kpi`` and ``kpi_value``, scanning each table once and including all statuses."""
    row_count = F.count("*")
    kpis_by_table = {
        "contactos": {
            "contacts": row_count,
            "clients": F.count_if(has_role("tipo", "client")),
            "suppliers": F.count_if(has_role("tipo", "provider")),
        },
        "productos": {"products": row_count},
        "facturas_venta": {"invoices": row_count, "amount_invoiced": total("total")},
        "cotizaciones": {"amount_quoted": total("total")},
        "pagos": {"payment_flow": total("monto")},
        "facturas_compra": {"bills": row_count},
        "ordenes_compra": {"purchase_orders": row_count},
    }
    return union_by_name(
        bronze[table]
        .agg(*(expr.cast(TOTAL).alias(kpi) for kpi, expr in kpis.items()))
        .unpivot([], list(kpis), "kpi", "kpi_value")
        for table, kpis in kpis_by_table.items()
    )


def quality_summary(bronze: Tables) -> DataFrame:
    """Return counts and percentages of contact roles, missing tax IDs, invalid phones and orphaned lookup keys."""
    has_digit = F.concat_ws("", "telefono_principal", "celular").rlike(r"\d")
    contact_checks = {
        "clientes": has_role("tipo", "client"),
        "proveedores": has_role("tipo", "provider"),
        "sin_rnc": normalize_tax_id(read_json("identificacion", "string", "number"))
        == NO_TAX_ID,
        "telefono_invalido": has_digit
        & normalize_phone("telefono_principal", "celular").isNull(),
    }
    contact_counts = (
        bronze["contactos"]
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in contact_checks.items()
            )
        )
        .unpivot("total_rows", list(contact_checks), "issue", "affected")
        .withColumn("tabla", F.lit("contactos"))
    )
    orphan_counts = project(
        build_foreign_key_report(bronze, BRONZE_LOOKUP_RELATIONS),
        tabla="child",
        issue=F.concat(F.lit("orphan_"), "fk_column"),
        affected="orphans",
        total_rows="row_count",
    )
    percentage = F.try_divide(
        (F.col("affected") * 100).cast("decimal(20,0)"), "total_rows"
    )
    return union_by_name([orphan_counts, contact_counts]).withColumn(
        "pct", F.round(percentage, 1).cast("decimal(4,1)")
    )


def reconcile_counts(bronze: Tables, silver: Tables) -> DataFrame:
    """Compare row counts between silver tables and their bronze sources, flagging mismatches as REVISAR."""
    bronze_counts = row_counts({name: bronze[name] for name in silver}, "bronze_rows")
    status = F.when(F.col("bronze_rows") == F.col("silver_rows"), "OK").otherwise(
        "REVISAR"
    )
    return bronze_counts.join(row_counts(silver, "silver_rows"), "tabla").withColumn(
        "estado", status
    )


def summarize_child_tables(child_tables: Tables) -> DataFrame:
    """Return the row count, distinct parent count and maximum line number for each child table."""
    lines = union_with_label(
        {
            name: df.select(*PRIMARY_KEYS[name]).toDF("owner", "linea")
            for name, df in child_tables.items()
        }
    )
    metrics_df = lines.groupBy("tabla").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("owner").alias("parents"),
        F.max("linea").alias("max_linea"),
    )
    return fill_missing_groups(metrics_df, "tabla", child_tables)


def table_audit(silver: Tables) -> DataFrame:
    """Count rows, key columns, key violations and remaining JSON columns per silver table, with a TOTAL row."""
    key_report = build_primary_key_report(silver)
    column_counts = literal_table(
        key_report.sparkSession,
        [
            (name, len(PRIMARY_KEYS[name]), len(get_nested_columns(df)))
            for name, df in silver.items()
        ],
        "tabla string, key_columns int, json_columns int",
    )
    metrics_df = (
        key_report.join(column_counts, "tabla")
        .rollup("tabla")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.when(F.grouping("tabla") == 0, F.max("key_columns")).alias("key_columns"),
            F.sum("key_violations").alias("key_violations"),
            F.sum("json_columns").cast("int").alias("json_columns"),
        )
    )
    return project(
        metrics_df,
        tabla=F.coalesce("tabla", F.lit("TOTAL")),
        **passthrough_columns(*metrics_df.columns[1:])
    )
