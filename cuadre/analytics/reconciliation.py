"""Reconciliation checks for mismatched amounts and duplicate payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import (
    filter_without_pushdown,
    project,
    union_by_name,
    passthrough_columns,
)
from cuadre.functions.coerce import sum_field
from cuadre.functions.money import (
    CENT,
    amounts_match,
    subtract_amounts,
    coalesce_zero,
    total,
)
from cuadre.functions.rules import is_not_void
from cuadre.functions.variant import read_elements
from cuadre.model.children import BILL_PAYMENTS, CREDIT_NOTE_INVOICES, PAYMENT_BILLS
from cuadre.operators.joins import skew_aware_join
from cuadre.operators.unnest import unnest


def find_unreconciled_invoices(invoices: DataFrame) -> DataFrame:
    """Return non-void invoices whose header totals do not match their lines, payments or balance."""
    payments = F.filter(
        read_elements("pagos_aplicados", "status", "amount"),
        lambda payment: is_not_void(payment["status"]),
    )
    invoice_totals = project(
        invoices.where(is_not_void()),
        source_id="id",
        **passthrough_columns("total", "total_pagado", "saldo"),
        line_total=sum_field(read_elements("items", "total"), "total"),
        applied_total=sum_field(payments, "amount"),
    )
    billed_amount = F.col("total")
    paid_amount = F.col("total_pagado")
    checked_df = invoice_totals.withColumns(
        {
            "lines_ok": amounts_match(billed_amount, F.col("line_total")),
            "payments_ok": amounts_match(paid_amount, F.col("applied_total")),
            "balance_ok": amounts_match(F.col("saldo"), billed_amount - paid_amount),
        }
    )
    return filter_without_pushdown(
        checked_df, F.expr("NOT (lines_ok AND payments_ok AND balance_ok)")
    )


def reconcile_bill_payments(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amount recorded on the bill with the amount on the payment for each bill-payment pair."""
    bill_amounts = project(
        unnest(bills, BILL_PAYMENTS.only("pago_id", "monto")),
        bill_id=BILL_PAYMENTS.key,
        payment_id=F.col("pago_id").cast("string"),
        bill_amount=coalesce_zero("monto"),
    )
    payment_amounts = project(
        unnest(payments, PAYMENT_BILLS.only("factura_id", "monto_aplicado")),
        bill_id=F.col("factura_id").cast("string"),
        payment_id=PAYMENT_BILLS.key,
        payment_amount=coalesce_zero("monto_aplicado"),
    )
    status = (
        F.when(F.isnull("payment_amount"), "only_bill")
        .when(F.isnull("bill_amount"), "only_payment")
        .when(amounts_match(F.col("bill_amount"), F.col("payment_amount")), "matched")
        .otherwise("differs")
    )
    # Aggregating the union needs one shuffle, whereas a full outer join would need two.
    return (
        union_by_name([bill_amounts, payment_amounts])
        .dropna(subset=["bill_id", "payment_id"])
        .groupBy("bill_id", "payment_id")
        .agg(
            F.sum("bill_amount").alias("bill_amount"),
            F.sum("payment_amount").alias("payment_amount"),
        )
        .withColumn("status", status)
    )


def reconcile_credit_notes(credit_notes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the credited amount and first failed check for each invoice with non-void credit notes applied."""
    applications = unnest(
        credit_notes.where(is_not_void()),
        CREDIT_NOTE_INVOICES.only("factura_id", "monto_aplicado"),
        ["cliente_id"],
    )
    credits_by_invoice = (
        applications.where("factura_id IS NOT NULL")
        .groupBy(F.col("factura_id").cast("string").alias("factura_source_id"))
        .agg(
            F.count("*").alias("applications"),
            total("monto_aplicado").alias("credited"),
            # The min and max client IDs are enough to detect any client that differs from the invoice's.
            F.min("cliente_id").alias("least_client"),
            F.max("cliente_id").alias("greatest_client"),
            F.bool_or(F.isnull("cliente_id")).alias("lacks_client"),
            F.bool_or(F.isnull("monto_aplicado")).alias("lacks_amount"),
        )
    )
    status = (
        F.when(F.isnull("id"), "missing_invoice")
        .when(~is_not_void(), "void_invoice")
        .when(
            F.expr("cliente_id <> least_client OR cliente_id <> greatest_client"),
            "other_client",
        )
        .when(
            subtract_amounts(F.col("credited"), F.col("total")) > CENT, "over_credited"
        )
        # Null values cannot be validated, so report them as unknown rather than ok.
        .when(F.isnull("total"), "unknown_total")
        .when(F.isnull("cliente_id") | F.col("lacks_client"), "unknown_client")
        .when(F.col("lacks_amount"), "unknown_credit")
        .otherwise("ok")
    )
    return project(
        credits_by_invoice.join(
            invoices, F.col("factura_source_id") == F.col("id"), "left"
        ),
        **passthrough_columns("factura_source_id", "applications", "credited", "total"),
        status=status,
    )


def duplicate_payments(payments: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return payments that follow one with the same contact, direction and amount within ``max_gap_days``.

    Matching payments are sessionized into chains, and all but the first of each chain are reported.
    Payments are pre-aggregated by day, so each window partition holds at most one row per date.
    """
    match_keys = ["cliente_id", "tipo", "monto"]
    candidates = (
        payments.where(is_not_void() & (F.col("monto") > 0))
        .select("id", "fecha", *match_keys)
        .dropna()
    )
    daily_df = candidates.groupBy(*match_keys, "fecha").agg(
        F.count("*").alias("payments"), F.min("id").alias("first_id")
    )

    date_window = Window.partitionBy(*match_keys).orderBy("fecha")
    exceeds_max_gap = (
        F.datediff("fecha", F.lag("fecha").over(date_window)) > max_gap_days
    )
    sessionized_df = daily_df.withColumn("after_a_gap", exceeds_max_gap).withColumn(
        "chain", F.count_if("after_a_gap").over(date_window)
    )
    chain_window = Window.partitionBy(*match_keys, "chain")
    duplicate_chains = sessionized_df.select(
        *match_keys,
        "fecha",
        F.min(F.struct("fecha", "first_id")).over(chain_window).alias("first"),
        F.sum("payments").over(chain_window).alias("chain_size"),
    ).where("chain_size > 1")
    return project(
        skew_aware_join(
            candidates,
            duplicate_chains,
            [*match_keys, "fecha"],
            "inner",
            spread_by="id",
        ).where("id <> first.first_id"),
        source_id="id",
        contacto_source_id="cliente_id",
        **passthrough_columns("fecha", "monto"),
        first_source_id="first.first_id",
        days_after=F.datediff("fecha", "first.fecha"),
        chain_size="chain_size",
    )
