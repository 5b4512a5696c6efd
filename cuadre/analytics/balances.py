"""Balance reports: aging, account statements, bank balances and the trial balance."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import Tables, project, union_with_label, passthrough_columns
from cuadre.functions.coerce import to_number
from cuadre.functions.money import (
    amounts_match,
    array_sum,
    subtract_amounts,
    coalesce_zero,
    add_amounts,
    total,
)
from cuadre.functions.rules import month_start, is_not_void
from cuadre.functions.variant import read_elements
from cuadre.operators.ordered import add_running_totals

# Maximum days overdue (inclusive) for each aging bucket; older balances go to OLDEST_BUCKET.
AGING_BUCKETS = {"not_due": 0, "days_1_30": 30, "days_31_60": 60, "days_61_90": 90}
OLDEST_BUCKET = "days_over_90"


def open_balance_aging(bronze: Tables, as_of: date) -> DataFrame:
    """Bucket each contact's receivables and payables by days overdue, and flag clients over their credit limit."""

    def get_open_items(table: str, contact_col: str) -> DataFrame:
        days_overdue = F.datediff(
            F.lit(as_of.isoformat()).cast("date"),
            F.coalesce("fecha_vencimiento", "fecha"),
        )
        unpaid = bronze[table].where(is_not_void() & (F.col("saldo") > 0))
        return project(
            unpaid,
            contact_id=contact_col,
            saldo="saldo",
            overdue=coalesce_zero(days_overdue),
        )

    open_items_by_side = {
        "receivable": get_open_items("facturas_venta", "cliente_id"),
        "payable": get_open_items("facturas_compra", "proveedor_id"),
    }
    bucket = F.coalesce(
        *(
            F.when(F.col("overdue") <= max_days, name)
            for name, max_days in AGING_BUCKETS.items()
        ),
        F.lit(OLDEST_BUCKET),
    )
    aged_balances = (
        union_with_label(open_items_by_side, "side")
        .withColumn("bucket", bucket)
        .groupBy("side", "contact_id")
        .agg(
            F.count("*").alias("documents"),
            *(
                total("saldo", where=F.col("bucket") == name).alias(name)
                for name in [*AGING_BUCKETS, OLDEST_BUCKET]
            ),
            total("saldo").alias("balance"),
        )
    )
    credit_limits = project(
        bronze["contactos"].where("limite_credito IS NOT NULL"),
        side=F.lit("receivable"),
        contact_id="id",
        limite_credito="limite_credito",
    )
    over_limit = F.coalesce(F.col("balance") > F.col("limite_credito"), F.lit(False))
    return aged_balances.join(credit_limits, ["side", "contact_id"], "left").withColumn(
        "over_limit", over_limit
    )


def client_statement(bronze: Tables) -> DataFrame:
    """Return each client's invoices, credit notes and receipts, with the running receivable balance in date order."""
    entries = {
        "facturas_venta": _build_ledger_entries(
            bronze["facturas_venta"], "cliente_id", F.col("total")
        ),
        "notas_credito": _build_ledger_entries(
            bronze["notas_credito"], "cliente_id", -F.col("total")
        ),
        "pagos": _build_ledger_entries(
            bronze["pagos"].where("tipo = 'in'"), "cliente_id", -F.col("monto")
        ),
    }
    return _build_statement(entries).withColumnRenamed("contact", "cliente_source_id")


def supplier_statement(bronze: Tables) -> DataFrame:
    """Return each supplier's bills, debit notes and payments, with the running payable balance in date order.

    Draft debit notes are excluded because they have not been issued and do not affect the balance.
    """
    debit_notes = bronze["notas_debito"].where(
        "estado_emision IS DISTINCT FROM 'draft'"
    )
    entries = {
        "facturas_compra": _build_ledger_entries(
            bronze["facturas_compra"], "proveedor_id", F.col("total")
        ),
        "notas_debito": _build_ledger_entries(
            debit_notes, "cliente_id", -F.col("total"), "estado_emision"
        ),
        "pagos": _build_ledger_entries(
            bronze["pagos"].where("tipo = 'out'"), "cliente_id", -F.col("monto")
        ),
    }
    return _build_statement(entries).withColumnRenamed("contact", "proveedor_source_id")


def _build_ledger_entries(
    documents: DataFrame, contact_col: str, amount: Column, status_col: str = "estado"
) -> DataFrame:
    posted = documents.where(is_not_void(status_col)).dropna(
        subset=[contact_col, "fecha"]
    )
    return project(
        posted,
        source_id="id",
        contact=contact_col,
        fecha="fecha",
        amount=coalesce_zero(amount),
    )


def _build_statement(entries: Tables) -> DataFrame:
    order_cols = ["fecha", "tabla", "source_id"]
    return add_running_totals(
        union_with_label(entries),
        ["contact"],
        order_cols,
        "entry_no",
        {"balance": "amount"},
    )


def bank_daily_balance(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and closing balance per bank account. Deleted accounts open at a balance of 0."""
    account_col = "cuenta_bancaria_id"
    direction = F.col("tipo")
    daily_totals = (
        payments.where(is_not_void() & direction.isin("in", "out"))
        .dropna(subset=[account_col, "fecha"])
        .groupBy(account_col, "fecha")
        .agg(
            total("monto", where=direction == "in").alias("inflow"),
            total("monto", where=direction == "out").alias("outflow"),
        )
    )
    opening_balances = project(
        accounts, **{account_col: "id"}, opening=coalesce_zero("saldo_inicial")
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of payment volume.
    running_window = (
        Window.partitionBy(account_col)
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_net = F.sum(subtract_amounts(F.col("inflow"), F.col("outflow"))).over(
        running_window
    )
    return project(
        daily_totals.join(opening_balances, account_col, "left"),
        **passthrough_columns(account_col, "fecha"),
        known_account=F.isnotnull("opening"),
        **passthrough_columns("inflow", "outflow"),
        balance=add_amounts(coalesce_zero("opening"), running_net),
    )


def trial_balance(journals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum debits and credits of non-void journals per ledger account and month, and count unbalanced journals."""
    postings = F.transform(
        read_elements("asientos", "id", "debit", "credit"),
        lambda posting: F.struct(
            posting["id"].alias("account_id"),
            to_number(posting["debit"]).alias("debit"),
            to_number(posting["credit"]).alias("credit"),
        ),
    )
    is_balanced = amounts_match(
        array_sum(F.col("postings.debit")), array_sum(F.col("postings.credit"))
    )
    per_journal = (
        project(
            journals.where(is_not_void()),
            id="id",
            month_start=month_start(),
            postings=postings,
        )
        .withColumn("balanced", is_balanced)
        .select(
            "id",
            "month_start",
            "balanced",
            F.posexplode_outer("postings").alias("position", "posting"),
        )
        .where("position IS NOT NULL")
        .groupBy("posting.account_id", "month_start", "id", "balanced")
        .agg(
            F.sum("posting.debit").alias("debit"),
            F.sum("posting.credit").alias("credit"),
        )
    )
    monthly_totals = per_journal.groupBy("account_id", "month_start").agg(
        total("debit").alias("debit"),
        total("credit").alias("credit"),
        F.count("*").alias("journals"),
        F.count_if(~F.col("balanced")).alias("unbalanced_journals"),
    )
    account_names = project(accounts, account_id="id", nombre=F.trim("nombre"))
    return project(
        monthly_totals.join(account_names, "account_id", "left"),
        **passthrough_columns("account_id", "month_start", "nombre", "debit", "credit"),
        net=subtract_amounts(F.col("debit"), F.col("credit")),
        **passthrough_columns("journals", "unbalanced_journals"),
    )
