"""Sales and stock reports over the bronze tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import (
    Tables,
    project,
    union_by_name,
    union_with_label,
    passthrough_columns,
)
from cuadre.functions.coerce import integer_id, to_number
from cuadre.functions.money import (
    array_sum,
    subtract_amounts,
    coalesce_zero,
    multiply_to_cents,
    total,
)
from cuadre.functions.rules import month_start, is_not_void, normalize_product_name
from cuadre.functions.variant import read_json
from cuadre.model.children import ADJUSTMENT_LINES, CREDIT_NOTE_LINES, INVOICE_LINES
from cuadre.model.relations import LOOKUP_RELATIONS
from cuadre.operators.integrity import nullify_orphans
from cuadre.operators.joins import join_dimensions, fits_broadcast, skew_aware_join
from cuadre.operators.silver import (
    clean_quotes,
    select_silver_keyed_tables,
    with_silver_keys,
)
from cuadre.operators.unnest import elements, unnest
from cuadre.sources.scratch import materialize

BILLED = "billed"


def _nullify_orphan_keys(
    df: DataFrame, bronze: Tables, table: str, key_columns: list[str]
) -> DataFrame:
    """Set orphaned foreign keys in ``key_columns`` to null in an aggregate of silver ``table``."""
    relations = [
        rel
        for rel in LOOKUP_RELATIONS
        if rel.child == table and rel.column in key_columns
    ]
    return nullify_orphans(
        df,
        relations,
        select_silver_keyed_tables(bronze, (rel.parent for rel in relations)),
        key_columns,
    )


def invoice_line_facts(bronze: Tables) -> DataFrame:
    """Return non-void invoice lines enriched with client, seller, product, category, tax, cost and margin."""
    header_columns = ["fecha", "cliente_id", "vendedor_id"]
    line_schema = "struct<id:string,quantity:string,total:string,tax:array<struct<amount:string>>>"
    lines = project(
        elements(
            bronze["facturas_venta"].where(is_not_void()),
            INVOICE_LINES,
            line_schema,
            header_columns,
        ),
        factura_source_id="id",
        **passthrough_columns("linea", *header_columns),
        producto_id=integer_id("element.id").cast("string"),
        cantidad=to_number("element.quantity"),
        total=to_number("element.total"),
        impuesto=array_sum(F.transform("element.tax.amount", to_number)),
    )
    trimmed_name = F.trim("nombre")
    products = project(
        bronze["productos"].withColumn(
            "unit_cost", read_json("inventario", "string", "unitCost")
        ),
        producto_id="id",
        producto=trimmed_name,
        categoria_id="categoria_id",
        unit_cost=to_number("unit_cost"),
    )
    dimensions = [
        project(bronze["contactos"], cliente_id="id", cliente=trimmed_name),
        project(bronze["usuarios"], vendedor_id="id", vendedor=trimmed_name),
        products,
        project(
            bronze["categorias_productos"], categoria_id="id", categoria=trimmed_name
        ),
    ]
    if not all(map(fits_broadcast, dimensions)):
        # Salting needs an extra pass to count join keys, so materialize to avoid reparsing the invoices.
        lines = materialize(lines)
    return (
        join_dimensions(lines, dimensions, spread_by=["factura_source_id", "linea"])
        .withColumn("costo", multiply_to_cents(F.col("cantidad"), F.col("unit_cost")))
        .withColumn(
            "margen",
            subtract_amounts(F.col("total"), F.col("impuesto"), F.col("costo")),
        )
        .select(
            *(
                "factura_source_id",
                "linea",
                "fecha",
                "cliente",
                "vendedor",
                "producto",
                "categoria",
            ),
            *("cantidad", "total", "impuesto", "costo", "margen"),
        )
    )


def top_products(bronze: Tables, per_month: int = 10) -> DataFrame:
    """Return the top products for each month, ranked by revenue net of credit notes."""
    signed_line_dfs = []
    for child, sign in ((INVOICE_LINES, F.positive), (CREDIT_NOTE_LINES, F.negative)):
        documents = bronze[child.parent].where(is_not_void() & F.isnotnull("fecha"))
        lines = unnest(
            documents, child.only("item_id", "cantidad", "total"), carry=["fecha"]
        )
        signed_line_dfs.append(
            project(
                lines.where("item_id IS NOT NULL"),
                month_start=month_start(),
                item_id="item_id",
                revenue=sign("total"),
                quantity=sign("cantidad"),
            )
        )
    # Spark applies the rank filter within each task before the shuffle, avoiding a full sort of each month.
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("revenue"), "item_id")
    )
    ranked_products = (
        union_by_name(signed_line_dfs)
        .groupBy("month_start", "item_id")
        .agg(total("revenue").alias("revenue"), total("quantity").alias("quantity"))
        .withColumn("product_rank", rank)
        .where(F.col("product_rank") <= per_month)
    )
    product_names = project(
        bronze["productos"], id="id", nombre=normalize_product_name("nombre")
    )
    return ranked_products.join(
        product_names, F.col("item_id").cast("string") == F.col("id"), "left"
    ).select("month_start", "product_rank", "item_id", "nombre", "revenue", "quantity")


def sales_rollup(bronze: Tables) -> DataFrame:
    """Roll up non-void sales by month, seller and warehouse. ``depth`` is the number of grouped columns."""
    table = "facturas_venta"
    client_key = "cliente_source_id"
    rollup_keys = ["month_start", "vendedor_source_id", "bodega_id"]
    # Pre-aggregate by rollup keys and client to reduce the input to the lookups and the rollup.
    client_totals = (
        with_silver_keys(bronze[table], table)
        .where(is_not_void())
        .withColumn("month_start", month_start())
        .groupBy(*rollup_keys, client_key)
        .agg(
            F.count("*").alias("invoices"),
            F.sum("total").alias("total"),
            F.sum("saldo").alias("saldo"),
        )
    )
    return (
        _nullify_orphan_keys(client_totals, bronze, table, [*rollup_keys, client_key])
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("invoices").alias("invoices"),
            F.count_distinct(client_key).alias("clients"),
            total("total").alias("amount"),
            total("saldo").alias("balance"),
        )
        .select("depth", *rollup_keys, "invoices", "clients", "amount", "balance")
    )


def quote_conversion(bronze: Tables) -> DataFrame:
    """Compute quote conversion metrics by month and seller, with values in home currency."""
    group_keys = ["month_start", "vendedor_source_id"]
    is_billed = F.col("estado") == BILLED
    aggregations = {
        "quotes": F.count("*"),
        "billed": F.count_if(is_billed),
        "quoted_value": total("home_value"),
        "billed_value": total("home_value", where=is_billed),
    }
    quote_totals = (
        clean_quotes(bronze["cotizaciones"])
        .withColumn("month_start", month_start())
        .withColumn(
            "home_value", multiply_to_cents(F.col("total"), F.col("tasa_cambio"))
        )
        .groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return (
        _nullify_orphan_keys(quote_totals, bronze, "cotizaciones", group_keys)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn("win_rate", F.col("billed") / F.col("quotes"))
    )


def match_quotes_to_invoices(
    quotes: DataFrame, invoices: DataFrame, max_days: int = 60
) -> DataFrame:
    """Match each billed quote to the first non-void invoice with the same client and total within ``max_days``.

    Joining on client and total would cause a many-to-many fan-out for high-volume clients.
    Instead, both sides are aggregated by day and matched with a forward-looking range window.
    """
    match_keys = {
        "cliente_id": "cliente_id",
        "total": "total",
        "day": F.unix_date("fecha"),
    }
    billed_quotes = project(
        quotes.where(F.col("estado") == BILLED), cotizacion_source_id="id", **match_keys
    )
    daily_df = (
        union_by_name(
            [
                project(invoices.where(is_not_void()), invoice="id", **match_keys),
                billed_quotes,
            ]
        )
        .dropna(subset=list(match_keys))
        .groupBy(*match_keys)
        .agg(
            F.count("invoice").alias("invoices"),
            F.min("invoice").alias("invoice"),
            F.count("cotizacion_source_id").alias("quotes"),
        )
    )
    lookahead_window = (
        Window.partitionBy("cliente_id", "total")
        .orderBy("day")
        .rangeBetween(0, max_days)
    )
    matches = daily_df.select(
        *match_keys,
        "quotes",
        F.sum("invoices").over(lookahead_window).alias("candidates"),
        F.min(F.when(F.isnotnull("invoice"), F.struct("day", "invoice")))
        .over(lookahead_window)
        .alias("earliest"),
    ).where("quotes > 0 AND candidates > 0")
    return project(
        skew_aware_join(
            billed_quotes, matches, list(match_keys), spread_by="cotizacion_source_id"
        ),
        cotizacion_source_id="cotizacion_source_id",
        factura_source_id="earliest.invoice",
        days_to_invoice=F.col("earliest.day") - F.col("day"),
        candidates=coalesce_zero("candidates"),
    )


def stock_movements(
    invoices: DataFrame, credit_notes: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return quantities sold, returned and adjusted, and the net stock change, by product and warehouse."""
    header_columns = ["bodega_id"]
    line_columns = ("item_id", "cantidad")
    adjustment_lines = unnest(adjustments, ADJUSTMENT_LINES, header_columns).where(
        F.col("tipo").isin("in", "out")
    )
    sales_and_returns = {
        "sold": unnest(
            invoices.where(is_not_void()),
            INVOICE_LINES.only(*line_columns),
            header_columns,
        ),
        "returned": unnest(
            credit_notes.where(is_not_void()),
            CREDIT_NOTE_LINES.only(*line_columns),
            header_columns,
        ),
    }
    movements = union_by_name(
        [
            union_with_label(sales_and_returns, "movement"),
            adjustment_lines.withColumn(
                "movement", F.concat(F.lit("adjusted_"), "tipo")
            ),
        ]
    )
    movement = F.col("movement")
    quantity = F.col("cantidad")
    signed_quantity = F.when(
        movement.isin("returned", "adjusted_in"), quantity
    ).otherwise(-quantity)
    return (
        movements.where("item_id IS NOT NULL")
        .groupBy("item_id", "bodega_id")
        .agg(
            *(
                total(quantity, where=movement == movement_type).alias(movement_type)
                for movement_type in ("sold", "returned", "adjusted_in", "adjusted_out")
            ),
            total(signed_quantity).alias("net_change"),
        )
    )
