"""Reference implementations of the referential integrity, data quality and duplicate audits."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, pairwise
from os.path import commonprefix

from cuadre.model.entities import DOCUMENT_TABLES, MASTER_TABLES
from tests.plain.flatten import ARRAY_SOURCES, get_child_rows, get_tax_rows
from tests.plain.maintenance import (
    FOREIGN_KEYS,
    make_foreign_key_resolver,
    orphans,
    repair_foreign_keys,
    get_silver_column_name,
    get_table_sizes,
)
from tests.plain.silver import has_role, phone, rnc
from tests.plain.values import (
    add,
    close,
    elements,
    group_by,
    exclude_voided,
    named_id,
    number,
    parse_json,
    get_column_values,
    text,
    trim,
)

PARENT_KEY_PREFIXES = {
    "facturas_venta": "factura",
    "cotizaciones": "cotizacion",
    "notas_credito": "nota_credito",
    "facturas_compra": "factura_compra",
    "ordenes_compra": "orden_compra",
    "pagos": "pago",
    "productos": "producto",
}
SOFT_REFERENCES = {
    "facturas_venta_items": ("productos", named_id),
    "cotizaciones_items": ("productos", named_id),
    "notas_credito_items": ("productos", named_id),
    "productos_subitems": ("productos", lambda component: text(component, "item.id")),
    "facturas_venta_pagos_aplicados": ("pagos", named_id),
    "facturas_compra_pagos_aplicados": ("pagos", named_id),
    "notas_credito_facturas_relacionadas": ("facturas_venta", named_id),
    "pagos_facturas_aplicadas": ("facturas_compra", named_id),
    "productos_impuestos": ("impuestos", lambda tax: text(tax, "id")),
}


def orphan_audit(data):
    for child, column, parent in FOREIGN_KEYS:
        orphan_count = len(orphans(data, child, column, parent))
        action = (
            f"ORPHANS={orphan_count} -> set NULL" if orphan_count else "OK-direct FK"
        )
        yield child, get_silver_column_name(child, column), parent, orphan_count, action


def nullify_payment_orphans(data):
    resolvers = [
        make_foreign_key_resolver(data[parent])
        for parent in ("contactos", "cuentas_bancarias", "centros_costo")
    ]
    for row in data["pagos"]:
        original_keys = get_column_values(
            row, "cliente_id cuenta_bancaria_id centro_costo_id"
        )
        resolved_keys = [resolve(key) for resolve, key in zip(resolvers, original_keys)]
        yield row["id"], *resolved_keys, *get_column_values(
            row, "plantilla_numeracion_id monto"
        ), resolved_keys.count(None) - original_keys.count(None)


def check_ownership_links(data):
    line_table = "facturas_venta_items"
    landed_tables = {"facturas_venta": data.landed("facturas_venta").values()}
    invoices = data.by_id("facturas_venta")
    existing_line_keys = {row[:2] for row in get_child_rows(data, line_table)}
    yield from (
        (line_table, *row[:2], 0)
        for row in get_child_rows(landed_tables, line_table)
        if row[0] not in invoices
    )
    yield from (
        (f"{line_table}_impuestos", *row[:3])
        for row in get_tax_rows(landed_tables, line_table)
        if row[:2] not in existing_line_keys
    )


def soft_reference_audit(data):
    for child, (parent, extract_key) in SOFT_REFERENCES.items():
        keys, valid_keys = [
            extract_key(element) for *_, element in get_child_rows(data, child)
        ], {None, *data.by_id(parent)}
        orphan_keys = [key for key in keys if key not in valid_keys]
        yield child, parent, len(keys), keys.count(None), len(orphan_keys), len(
            set(orphan_keys)
        )


def recover_missing_parents(data):
    source_fields = {
        "cliente_id": "client",
        "proveedor_id": "provider",
        "cuenta_bancaria_id": "bankAccount",
    }
    orphan_refs = [
        (
            parent,
            row[column],
            row["fecha"],
            trim(
                text(
                    parse_json(row["datos_originales"]), f"{source_fields[column]}.name"
                )
            ),
        )
        for child, column, parent in FOREIGN_KEYS
        if column in source_fields
        for row in orphans(data, child, column, parent)
    ]
    for key, rows in group_by(orphan_refs, lambda ref: ref[:2]).items():
        dates = [ref_date for *_, ref_date, _ in rows if ref_date]
        name_candidates = sorted(
            (-(ref_date or date.min).toordinal(), name)
            for *_, ref_date, name in rows
            if name
        )
        name_summary = name_candidates[0][1] if name_candidates else None, len(
            {name for _, name in name_candidates}
        )
        yield *key, len(rows), min(dates, default=None), max(
            dates, default=None
        ), *name_summary


def source_deletions(data):
    source_ids = {record.id for record in data.accepted("productos", "full")}
    line_counts = Counter(
        named_id(line) for *_, line in get_child_rows(data, "facturas_venta_items")
    )
    for row in data["productos"]:
        if source_ids and row["id"] not in source_ids:
            yield *get_column_values(
                row, "id nombre estado sincronizado_en"
            ), line_counts[row["id"]]


def silver_staleness(data):
    for table in MASTER_TABLES + DOCUMENT_TABLES:
        existing, landed, status_columns = (
            data.by_id(table),
            data.landed(table),
            "estado estado_emision",
        )
        stale_ids = existing.keys() & landed.keys()
        status_changes = sum(
            get_column_values(existing[key], status_columns)
            != get_column_values(landed[key], status_columns)
            for key in stale_ids
        )
        last_synced_at = max(
            (row["sincronizado_en"] for row in data[table]), default=None
        )
        last_fetched_at = max(
            (record.page.fetched_at for record in data.accepted(table)), default=None
        )
        yield table, len(existing), len(landed) - len(stale_ids), len(
            stale_ids
        ), status_changes, last_synced_at, last_fetched_at


def table_audit(data):
    rows = [(*size, 0, 0) for size in get_table_sizes(data)]
    return [*rows, ("TOTAL", sum(row[1] for row in rows), None, 0, 0)]


def relation_audit(data):
    for (
        child,
        column,
        parent,
        constraint_name,
        orphan_count,
        matched_count,
        null_count,
    ) in repair_foreign_keys(data):
        yield constraint_name, child, column, parent, "source_id", "string", "set null", matched_count, null_count, orphan_count
    for child, row_count, key_width in get_table_sizes(data):
        if key_width > 1:
            array_table = child if key_width == 2 else child.removesuffix("_impuestos")
            key_column = (
                f"{PARENT_KEY_PREFIXES[ARRAY_SOURCES[array_table][0]]}_source_id"
            )
            root_table = ARRAY_SOURCES[array_table][0]
            foreign_key = key_column, root_table, "source_id", "string"
            if key_width == 3:
                foreign_key = (
                    f"{key_column}, item_linea",
                    array_table,
                    f"{key_column}, linea",
                    "string, bigint",
                )
            yield f"fk_{child}_{foreign_key[0].replace(', ', '_')}", child, *foreign_key, "cascade", row_count, 0, 0


def credit_note_reconciliation(data):
    notes = exclude_voided(data["notas_credito"])
    allocations = [
        (note, allocation)
        for note in notes
        for allocation in elements(parse_json(note["facturas_relacionadas"]))
    ]
    invoices = data.by_id("facturas_venta")
    for invoice_id, applied_credits in group_by(
        allocations, lambda pair: named_id(pair[1])
    ).items():
        status, client_id, total = get_column_values(
            invoices.get(invoice_id, {}), "estado cliente_id total"
        )
        credited_amount = add(
            number(allocation, "amount") for _, allocation in applied_credits
        )
        issues = {
            "missing_invoice": invoice_id not in invoices,
            "void_invoice": status == "void",
            "other_client": client_id is not None
            and {note["cliente_id"] for note, _ in applied_credits} - {client_id, None},
            "over_credited": total is not None
            and credited_amount > total
            and not close(credited_amount, total),
            "unknown_total": total is None,
            "unknown_client": None
            in {client_id, *(note["cliente_id"] for note, _ in applied_credits)},
            "unknown_credit": None
            in {number(allocation, "amount") for _, allocation in applied_credits},
        }
        if invoice_id is not None:
            yield invoice_id, len(applied_credits), credited_amount, total, next(
                filter(issues.get, issues), "ok"
            )


def quality_summary(data):
    contacts = data["contactos"]
    contacts_with_phone = [
        row
        for row in contacts
        if re.search("[0-9]", f"{row['telefono_principal']} {row['celular']}")
    ]
    counts = {
        ("contactos", "clientes"): sum(
            bool(has_role(row, "client")) for row in contacts
        ),
        ("contactos", "proveedores"): sum(
            bool(has_role(row, "provider")) for row in contacts
        ),
        ("contactos", "sin_rnc"): sum(rnc(row) == "0000000" for row in contacts),
        ("contactos", "telefono_invalido"): sum(
            phone(row) is None for row in contacts_with_phone
        ),
        **{
            (foreign_key[0], f"orphan_{foreign_key[1]}"): len(
                orphans(data, *foreign_key)
            )
            for foreign_key in FOREIGN_KEYS
        },
    }
    for (table, issue), affected_count in counts.items():
        row_count = len(data[table])
        affected_pct = (
            (Decimal(100 * affected_count) / row_count).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            if row_count
            else None
        )
        yield table, issue, affected_count, row_count, affected_pct


def invoice_reconciliation(data):
    for row in exclude_voided(data["facturas_venta"]):
        total, paid, balance = get_column_values(row, "total total_pagado saldo")
        lines_total = add(
            number(line, "total") for line in elements(parse_json(row["items"]))
        )
        payments = [
            payment
            for payment in elements(parse_json(row["pagos_aplicados"]))
            if text(payment, "status") != "void"
        ]
        payments_total = add(number(payment, "amount") for payment in payments)
        checks = (
            close(total, lines_total),
            close(paid, payments_total),
            None not in (total, paid) and close(balance, total - paid),
        )
        if not all(checks):
            yield row["id"], total, paid, balance, lines_total, payments_total, *checks


def bill_payment_reconciliation(data):
    bill_allocations = group_by(
        get_child_rows(data, "facturas_compra_pagos_aplicados"),
        lambda row: (row[0], named_id(row[2])),
    )
    payment_allocations = group_by(
        get_child_rows(data, "pagos_facturas_aplicadas"),
        lambda row: (named_id(row[2]), row[0]),
    )
    for join_key in {*bill_allocations, *payment_allocations}:
        bill_amount, payment_amount = (
            (
                add(number(row[2], "amount") for row in allocations[join_key])
                if join_key in allocations
                else None
            )
            for allocations in (bill_allocations, payment_allocations)
        )
        statuses = {
            "only_bill": payment_amount is None,
            "only_payment": bill_amount is None,
            "matched": close(bill_amount, payment_amount),
        }
        if None not in join_key:
            yield *join_key, bill_amount, payment_amount, next(
                filter(statuses.get, statuses), "differs"
            )


def duplicate_payments(data):
    candidates = [
        row
        for row in exclude_voided(data["pagos"])
        if None not in get_column_values(row, "cliente_id tipo fecha monto")
    ]
    candidates = [row for row in candidates if row["monto"] > 0]
    for rows in group_by(
        candidates, lambda row: get_column_values(row, "cliente_id tipo monto")
    ).values():
        clusters = []
        for row in sorted(rows, key=lambda row: get_column_values(row, "fecha id")):
            if not clusters or (row["fecha"] - clusters[-1][-1]["fecha"]).days > 3:
                clusters.append([])
            clusters[-1].append(row)
        for original, *duplicates in clusters:
            for row in duplicates:
                days_after = (row["fecha"] - original["fecha"]).days
                yield *get_column_values(row, "id cliente_id fecha monto"), original[
                    "id"
                ], days_after, len(duplicates) + 1


def fiscal_number_audit(data):
    fiscal_numbers = [trim(row["numero"]) or "" for row in data["facturas_venta"]]
    counts = Counter(
        (value[:3], int(value[3:]))
        for value in fiscal_numbers
        if re.fullmatch("[A-Z][0-9]{10,12}", value)
    )
    if counts.total() < len(fiscal_numbers):
        yield "malformed", None, None, None, len(fiscal_numbers) - counts.total()
    yield from (
        ("duplicate", series, value, value, count)
        for (series, value), count in counts.items()
        if count > 1
    )
    for (series, low), (next_series, high) in pairwise(sorted(counts)):
        if series == next_series and high > low + 1:
            yield "gap", series, low + 1, high - 1, 0


def contact_clusters(data):
    def normalize_email(row):
        return (
            trim(row["correo"]).encode().lower()
            if "@" in (row["correo"] or "")
            else None
        )

    clusters = {row["id"]: {row["id"]} for row in data["contactos"]}
    for get_match_key in (rnc, phone, normalize_email):
        for match_key, rows in group_by(data["contactos"], get_match_key).items():
            if match_key not in (None, "0000000") and len(rows) <= 10:
                merged_cluster = set().union(*(clusters[row["id"]] for row in rows))
                clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [
        (contact_id, min(members), len(members))
        for contact_id, members in clusters.items()
    ]


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def contact_name_matches(data):
    names = {
        row["id"]: trim(re.sub("[ \t\n\xa0]+", " ", (row["nombre"] or "").lower()))
        for row in data["contactos"]
    }
    candidates = sorted(
        (contact_id, name) for contact_id, name in names.items() if 8 <= len(name) <= 80
    )
    for (left_id, left_name), (right_id, right_name) in combinations(candidates, 2):
        if left_name == right_name or (
            abs(len(left_name) - len(right_name)) <= 1
            and is_one_edit_apart(left_name, right_name)
        ):
            yield left_id, right_id, int(left_name != right_name)
