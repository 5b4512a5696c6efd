"""Plain-Python reference implementations of the business reports."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

from tests.plain.flatten import get_child_rows
from tests.plain.maintenance import make_foreign_key_resolver
from tests.plain.silver import get_exchange_rate, has_role, rnc
from tests.plain.values import (
    add,
    round_to_cents,
    close,
    elements,
    group_by,
    integer_id,
    exclude_voided,
    month,
    named_id,
    number,
    parse_json,
    get_column_values,
    text,
    trim,
)


def _parse_line_items(document):
    return elements(parse_json(document["items"]))


def _sum_by_key(entries, columns):
    """Group (key, column, amount) entries by key and yield each key with its per-column totals."""
    for key, rows in group_by(entries, lambda entry: entry[0]).items():
        yield key, [
            add(amount for _, name, amount in rows if name == column)
            for column in columns
        ]


def contact_profile(data):
    predicates = (
        lambda row: has_role(row, "client"),
        lambda row: has_role(row, "provider"),
        lambda row: rnc(row) == "0000000",
        lambda row: trim(text(parse_json(row["direccion"]), "municipality")),
        lambda row: row["limite_credito"] is not None,
    )
    return [
        tuple(
            sum(bool(predicate(row)) for row in data["contactos"])
            for predicate in predicates
        )
    ]


def _rank_groups(rows, group_col, amount_col, sort_key):
    groups = group_by(rows, lambda row: row[group_col]).items()
    summaries = sorted(
        (
            (False, key, len(group), add(row[amount_col] for row in group))
            for key, group in groups
        ),
        key=sort_key,
    )
    summaries.append((True, None, len(rows), add(row[amount_col] for row in rows)))
    return [(*summary, position) for position, summary in enumerate(summaries, 1)]


def quotes_by_status(data):
    return _rank_groups(
        data["cotizaciones"],
        "estado",
        "total",
        lambda row: (-row[2], row[1] is None, row[1]),
    )


def invoices_by_status(data):
    return [
        row[:-1] for row in _rank_groups(data["facturas_venta"], "estado", "total", str)
    ]


def payments_by_type(data):
    return _rank_groups(
        data["pagos"], "tipo", "monto", lambda row: (row[1] is None, row[1])
    )


def business_kpis(data):
    client_count, supplier_count, *_ = contact_profile(data)[0]
    return {
        "contacts": len(data["contactos"]),
        "clients": client_count,
        "suppliers": supplier_count,
        "products": len(data["productos"]),
        "invoices": len(data["facturas_venta"]),
        "bills": len(data["facturas_compra"]),
        "purchase_orders": len(data["ordenes_compra"]),
        "amount_invoiced": add(row["total"] for row in data["facturas_venta"]),
        "amount_quoted": add(row["total"] for row in data["cotizaciones"]),
        "payment_flow": add(row["monto"] for row in data["pagos"]),
    }.items()


def invoice_line_facts(data):
    contacts = data.by_id("contactos")
    users = data.by_id("usuarios")
    products = data.by_id("productos")
    categories = data.by_id("categorias_productos")
    for row in exclude_voided(data["facturas_venta"]):
        for position, line in enumerate(_parse_line_items(row), 1):
            product = products.get(named_id(line), {})
            client_and_seller = contacts.get(row["cliente_id"], {}), users.get(
                row["vendedor_id"], {}
            )
            category = categories.get(product.get("categoria_id"), {})
            names = [
                trim(dimension.get("nombre"))
                for dimension in (*client_and_seller, product, category)
            ]
            quantity = number(line, "quantity")
            total = number(line, "total")
            tax_amount = add(number(tax, "amount") for tax in elements(line, "tax"))
            unit_cost = number(parse_json(product.get("inventario")), "unitCost")
            cost = (
                None
                if None in (quantity, unit_cost)
                else round_to_cents(quantity * unit_cost)
            )
            margin = None if None in (total, cost) else total - tax_amount - cost
            yield row["id"], position, row[
                "fecha"
            ], *names, quantity, total, tax_amount, cost, margin


def top_products(data):
    product_names = {
        row["id"]: row["nombre"] and trim(row["nombre"])[:80]
        for row in data["productos"]
    }
    entries = [
        (
            (month(row["fecha"]), integer_id(line)),
            metric,
            sign * (number(line, metric) or 0),
        )
        for table, sign in (("facturas_venta", 1), ("notas_credito", -1))
        for row in exclude_voided(data[table])
        for line in _parse_line_items(row)
        for metric in ("total", "quantity")
    ]
    net_sales = [
        (*key, *metrics)
        for key, metrics in _sum_by_key(entries, ("total", "quantity"))
        if None not in key
    ]
    for month_start, rows in group_by(net_sales, lambda row: row[0]).items():
        for rank, (_, item_id, *metrics) in enumerate(
            sorted(rows, key=lambda row: (-row[2], row[1]))[:10], 1
        ):
            yield month_start, rank, item_id, product_names.get(str(item_id)), *metrics


def sales_rollup(data):
    resolve_client, resolve_seller, resolve_warehouse = (
        make_foreign_key_resolver(data[table])
        for table in ("contactos", "usuarios", "bodegas")
    )
    entries = [
        (
            (
                depth,
                *(
                    month(row["fecha"]),
                    resolve_seller(row["vendedor_id"]),
                    resolve_warehouse(row["bodega_id"]),
                )[:depth],
            ),
            row,
        )
        for row in exclude_voided(data["facturas_venta"])
        for depth in range(4)
    ]
    for key, group in group_by(entries, lambda entry: entry[0]).items():
        client_ids = {resolve_client(row["cliente_id"]) for _, row in group} - {None}
        amounts = (
            add(row[column] for _, row in group) for column in ("total", "saldo")
        )
        yield *key, *[None] * (4 - len(key)), len(group), len(client_ids), *amounts


def quote_conversion(data):
    resolve_seller = make_foreign_key_resolver(data["usuarios"])
    groups = group_by(
        data["cotizaciones"],
        lambda row: (month(row["fecha"]), resolve_seller(row["vendedor_id"])),
    )
    for key, rows in groups.items():
        billed = [row for row in rows if row["estado"] == "billed"]
        amounts = (
            add(
                round_to_cents((row["total"] or 0) * get_exchange_rate(row))
                for row in quotes
            )
            for quotes in (rows, billed)
        )
        yield *key, len(rows), len(billed), *amounts, len(billed) / len(rows)


def quote_invoice_match(data):
    dated_invoices = [
        row for row in exclude_voided(data["facturas_venta"]) if row["fecha"]
    ]
    invoices_by_key = group_by(
        dated_invoices, lambda row: get_column_values(row, "cliente_id total")
    )
    for quote in data["cotizaciones"]:
        if quote["estado"] == "billed":
            matches = (
                []
                if None in get_column_values(quote, "cliente_id total fecha")
                else invoices_by_key[get_column_values(quote, "cliente_id total")]
            )
            invoice_lags = [
                ((row["fecha"] - quote["fecha"]).days, row["id"]) for row in matches
            ]
            candidates = [lag for lag in invoice_lags if 0 <= lag[0] <= 60]
            days_to_invoice, invoice_id = min(candidates, default=(None, None))
            yield quote["id"], invoice_id, days_to_invoice, len(candidates)


def products_bought_together(data, min_pair_count=3):
    baskets = [
        set(map(integer_id, _parse_line_items(row))) - {None}
        for row in exclude_voided(data["facturas_venta"])
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_count = sum(map(bool, baskets))
    for (a, b), pair_count in Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    ).items():
        if pair_count >= min_pair_count:
            yield a, b, pair_count, item_counts[a], item_counts[
                b
            ], pair_count * basket_count / (item_counts[a] * item_counts[b])


def stock_movements(data):
    sources = {
        "sold": exclude_voided(data["facturas_venta"]),
        "returned": exclude_voided(data["notas_credito"]),
        "in": data.landed("ajustes_inventario").values(),
        "out": data.landed("ajustes_inventario").values(),
    }
    entries = [
        ((integer_id(line), row["bodega_id"]), movement_type, number(line, "quantity"))
        for movement_type, rows in sources.items()
        for row in rows
        for line in _parse_line_items(row)
        if integer_id(line) is not None
        and movement_type in ("sold", "returned", text(line, "type"))
    ]
    for key, (sold, returned, adjusted_in, adjusted_out) in _sum_by_key(
        entries, sources
    ):
        yield *key, sold, returned, adjusted_in, adjusted_out, returned + adjusted_in - sold - adjusted_out


def kit_explosion(data):
    component_rows = get_child_rows(data, "productos_subitems")
    edges = [
        (kit, text(component, "item.id"), number(component, "quantity"))
        for kit, _, component in component_rows
    ]
    edges_by_kit = dict(
        group_by((edge for edge in edges if edge[1] is not None), lambda edge: edge[0])
    )
    exploded = {}
    dependencies = {
        kit: {edge[1] for edge in edges_by_kit[kit]} & edges_by_kit.keys()
        for kit in edges_by_kit
    }
    while ready_kits := [
        kit
        for kit in edges_by_kit
        if kit not in exploded and dependencies[kit] <= exploded.keys()
    ]:
        for kit in ready_kits:
            exploded[kit] = {}
            for _, component_id, multiplier in edges_by_kit[kit]:
                for leaf, (quantity, depth) in exploded.get(
                    component_id, {component_id: (1, 0)}
                ).items():
                    total_quantity, max_depth = exploded[kit].get(leaf, (0, 0))
                    exploded[kit][leaf] = total_quantity + quantity * (
                        1 if multiplier is None else multiplier
                    ), max(max_depth, depth + 1)
    yield from (
        (kit, None, None, None, True) for kit in edges_by_kit.keys() - exploded.keys()
    )
    for kit, leaves in exploded.items():
        yield from (
            (kit, leaf, float(quantity), depth, False)
            for leaf, (quantity, depth) in leaves.items()
        )


def open_balance_aging(data):
    def get_aging_bucket(row):
        days_overdue = (
            date(2025, 6, 30) - (row["fecha_vencimiento"] or row["fecha"] or date.max)
        ).days
        return sum(days_overdue > threshold for threshold in (0, 30, 60, 90))

    credit_limits = {
        ("receivable", row["id"]): row["limite_credito"] for row in data["contactos"]
    }
    sides = ("receivable", "facturas_venta", "cliente_id"), (
        "payable",
        "facturas_compra",
        "proveedor_id",
    )
    entries = [
        ((side, row[contact_col]), get_aging_bucket(row), row["saldo"])
        for side, table, contact_col in sides
        for row in exclude_voided(data[table])
        if (row["saldo"] or 0) > 0
    ]
    document_counts = Counter(entry[0] for entry in entries)
    for key, bucket_totals in _sum_by_key(entries, range(5)):
        limit = credit_limits.get(key)
        yield *key, document_counts[key], *bucket_totals, sum(
            bucket_totals
        ), limit, limit is not None and sum(bucket_totals) > limit


def _build_account_statement(data, invoice_table, note_table, payment_direction):
    entries = [
        (
            row.get("proveedor_id", row.get("cliente_id")),
            row["fecha"],
            table,
            row["id"],
            sign * (row[amount_col] or 0),
        )
        for table, amount_col, sign in (
            (invoice_table, "total", 1),
            (note_table, "total", -1),
            ("pagos", "monto", -1),
        )
        for row in data[table]
        if "void" not in get_column_values(row, "estado estado_emision")
        and (table != "pagos" or row["tipo"] == payment_direction)
        if row.get("estado_emision") != "draft"
    ]
    for rows in group_by(
        (entry for entry in entries if None not in entry), lambda entry: entry[0]
    ).values():
        balance = Decimal(0)
        for position, (contact_id, entry_date, table, source_id, amount) in enumerate(
            sorted(rows), 1
        ):
            balance += amount
            yield table, source_id, contact_id, entry_date, amount, position, balance


def client_statement(data):
    return _build_account_statement(data, "facturas_venta", "notas_credito", "in")


def supplier_statement(data):
    return _build_account_statement(data, "facturas_compra", "notas_debito", "out")


def supplier_tax_summary(data):
    suppliers = {
        row["id"]: (trim(row["nombre"]), rnc(row)) for row in data["contactos"]
    }
    groups = group_by(
        exclude_voided(data["facturas_compra"]),
        lambda row: (month(row["fecha"]), row["proveedor_id"]),
    )
    for key, bills in groups.items():
        lines = [
            line
            for bill in bills
            for line in elements(parse_json(bill["compras"]), "categories")
        ]
        vat_entries = [
            tax
            for line in lines
            for tax in elements(line, "tax")
            if text(tax, "type") == "ITBIS"
        ]
        withholdings = [
            entry
            for bill in bills
            for entry in elements(parse_json(bill["retenciones"]))
        ]
        amounts = (
            add(number(entry, "amount") for entry in entries)
            for entries in (vat_entries, withholdings)
        )
        yield *key, *suppliers.get(key[1], (None, None)), len(bills), add(
            bill["total"] for bill in bills
        ), *amounts


def bank_daily_balance(data):
    accounts = data.by_id("cuentas_bancarias")
    balances = Counter(
        {account_id: row["saldo_inicial"] or 0 for account_id, row in accounts.items()}
    )
    entries = [
        (get_column_values(row, "cuenta_bancaria_id fecha"), row["tipo"], row["monto"])
        for row in exclude_voided(data["pagos"])
    ]
    valid_entries = [
        entry for entry in entries if None not in entry[0] and entry[1] in ("in", "out")
    ]
    for (account_id, payment_date), (inflow, outflow) in sorted(
        _sum_by_key(valid_entries, ("in", "out"))
    ):
        balances[account_id] += inflow - outflow
        yield account_id, payment_date, account_id in accounts, inflow, outflow, balances[
            account_id
        ]


def trial_balance(data):
    account_names = {
        key: trim(row["nombre"])
        for key, row in data.landed("cuentas_contables").items()
    }
    postings, unbalanced_ids = [], set()
    for row in exclude_voided(data.landed("comprobantes_contables").values()):
        entries = elements(parse_json(row["asientos"]))
        postings += [
            (text(entry, "id"), month(row["fecha"]), row["id"], entry)
            for entry in entries
        ]
        if not close(
            *(
                add(number(entry, side) for entry in entries)
                for side in ("debit", "credit")
            )
        ):
            unbalanced_ids.add(row["id"])
    for key, rows in group_by(postings, lambda posting: posting[:2]).items():
        debit, credit = (
            add(number(row[3], side) for row in rows) for side in ("debit", "credit")
        )
        journal_ids = {row[2] for row in rows}
        yield *key, account_names.get(key[0]), debit, credit, debit - credit, len(
            journal_ids
        ), len(journal_ids & unbalanced_ids)


def monthly_vat(data):
    entries = []
    for table in ("facturas_venta", "notas_credito", "facturas_compra"):
        for row in exclude_voided(data[table]):
            lines = (
                _parse_line_items(row)
                if "items" in row
                else elements(parse_json(row["compras"]), "categories")
            )
            for tax in (
                tax
                for line in lines
                for tax in elements(line, "tax")
                if text(tax, "type") == "ITBIS"
            ):
                is_deductible = (
                    table == "facturas_compra" and text(tax, "deductible") == "true"
                )
                entries.append(
                    (
                        month(row["fecha"]),
                        "deductible" if is_deductible else table,
                        number(tax, "amount"),
                    )
                )
    for month_start, totals in _sum_by_key(
        entries, ("facturas_venta", "notas_credito", "deductible", "facturas_compra")
    ):
        yield month_start, *totals, totals[0] - totals[1] - totals[2]


def bill_withholdings(data):
    withholding_types = data.by_id("retenciones")
    for row in data["facturas_compra"]:
        for position, withholding in enumerate(
            elements(parse_json(row["retenciones"])), 1
        ):
            withholding_type = withholding_types.get(text(withholding, "id"), {})
            type_fields = trim(withholding_type.get("nombre")), *get_column_values(
                withholding_type, "tipo tipo_retencion_606 porcentaje"
            )
            bill_fields = (
                row["id"],
                position,
                *get_column_values(row, "proveedor_id fecha"),
            )
            yield *bill_fields, text(withholding, "id"), number(
                withholding, "amount"
            ), *type_fields
