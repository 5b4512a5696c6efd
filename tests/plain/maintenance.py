"""Reference implementations of full refreshes, foreign key repairs, merges and deletes."""

from collections import Counter

from cuadre.model.entities import ENTITIES_BY_TABLE, CLEANED_TABLES
from tests.plain.flatten import ARRAY_SOURCES, LINE_TABLES, get_child_rows, get_tax_rows
from tests.plain.ingestion import bronze_backfill
from tests.plain.values import add, elements, number, parse_json, get_column_values

_SOLD = "facturas_venta cotizaciones"
_BOUGHT = "facturas_compra ordenes_compra"
_NOTES = "notas_credito notas_debito"
FOREIGN_KEYS = [
    (child, column, parent)
    for parent, column, children in [
        ("contactos", "cliente_id", f"{_SOLD} {_NOTES} pagos"),
        ("contactos", "proveedor_id", _BOUGHT),
        ("usuarios", "vendedor_id", f"{_SOLD} contactos"),
        ("terminos_pago", "termino_pago_id", "facturas_venta contactos"),
        ("bodegas", "bodega_id", f"{_SOLD} {_BOUGHT} {_NOTES}"),
        ("centros_costo", "centro_costo_id", f"{_SOLD} {_BOUGHT} pagos"),
        ("cuentas_bancarias", "cuenta_bancaria_id", "pagos"),
        ("categorias_productos", "categoria_id", "productos"),
    ]
    for child in children.split()
]


def get_silver_column_name(child, column):
    column_mapping = {
        "cliente_id": "contacto_source_id" if child == "pagos" else "cliente_source_id",
        "proveedor_id": "proveedor_source_id",
        "vendedor_id": "vendedor_id" if child == "contactos" else "vendedor_source_id",
    }
    return column_mapping.get(column, column)


def orphans(tables, child, column, parent):
    valid_keys = {None, *(row["id"] for row in tables[parent])}
    return [row for row in tables[child] if row[column] not in valid_keys]


def make_foreign_key_resolver(parent_rows):
    """Return a function that maps a foreign key to itself if it is an ID in ``parent_rows``, otherwise to None."""
    return {row["id"]: row["id"] for row in parent_rows}.get


def get_table_sizes(tables):
    """Yield (table name, row count, number of key columns) for each of the 33 silver tables."""
    yield from ((table, len(tables[table]), 1) for table in CLEANED_TABLES)
    yield from (
        (table, len(list(get_child_rows(tables, table))), 2) for table in ARRAY_SOURCES
    )
    yield from (
        (f"{table}_impuestos", len(list(get_tax_rows(tables, table))), 3)
        for table in LINE_TABLES
    )


def _build_full_load_tables(data):
    if sum(row[2] == "ERROR" for row in bronze_backfill(data)) > 13:
        return None
    return {
        table: data.merged(table, data.accepted(table, "full"))
        for table in CLEANED_TABLES
    }


def _extract_lines_and_taxes(document):
    lines = elements(parse_json(document["items"]))
    return lines, [tax for line in lines for tax in elements(line, "tax")]


def full_refresh(data):
    if bronze := _build_full_load_tables(data):
        for table, row_count, _ in get_table_sizes(bronze):
            yield table, row_count, sum(
                len(orphans(bronze, *foreign_key))
                for foreign_key in FOREIGN_KEYS
                if foreign_key[0] == table
            )


def full_refresh_resume(data):
    if bronze := _build_full_load_tables(data):
        resolve_client = make_foreign_key_resolver(bronze["contactos"])
        resolve_seller = make_foreign_key_resolver(bronze["usuarios"])
        for row in bronze["facturas_venta"]:
            lines, taxes = _extract_lines_and_taxes(row)
            keys = (
                row["id"],
                resolve_client(row["cliente_id"]),
                resolve_seller(row["vendedor_id"]),
            )
            yield *keys, *get_column_values(row, "estado total"), len(lines), len(
                taxes
            ), add(number(tax, "amount") for tax in taxes)


def silver_publish_gate(data):
    initial_row_counts = {
        table: row_count for table, row_count, _ in get_table_sizes(data)
    }
    for parent in CLEANED_TABLES:
        listings = [
            listing
            for listing in data.listings("full")
            if listing.entity == ENTITIES_BY_TABLE[parent].name
        ]
        records = (
            max(listings, key=lambda listing: listing.run_id).accepted
            if listings
            else []
        )
        incoming_ids = {record.id for record in records}
        tables = {
            parent: [record.row for record in records]
            + [row for row in data[parent] if row["id"] not in incoming_ids]
        }
        key_counts = {parent: Counter(row["id"] for row in tables[parent])}
        for table in (
            table for table in ARRAY_SOURCES if ARRAY_SOURCES[table][0] == parent
        ):
            key_counts[table] = Counter(
                row[:-1] for row in get_child_rows(tables, table)
            )
            if table in LINE_TABLES:
                key_counts[f"{table}_impuestos"] = Counter(
                    row[:-1] for row in get_tax_rows(tables, table)
                )
        duplicate_counts = {
            table: sum(count for count in counts.values() if count > 1)
            for table, counts in key_counts.items()
        }
        for table, counts in key_counts.items():
            outcome = (
                ("rejected", initial_row_counts[table])
                if any(duplicate_counts.values())
                else ("published", counts.total())
            )
            yield table, counts.total(), duplicate_counts[table], *outcome


def repair_foreign_keys(data):
    for child, column, parent in FOREIGN_KEYS:
        orphan_count = len(orphans(data, child, column, parent))
        null_count = sum(row[column] is None for row in data[child])
        silver_column = get_silver_column_name(child, column)
        yield child, silver_column, parent, f"fk_{child}_{silver_column}", orphan_count, len(
            data[child]
        ) - orphan_count - null_count, null_count


def delete_contacts_set_null(data):
    deleted_ids = {
        row["id"] for row in data["contactos"] if row["estado"] == "inactive"
    }
    yield from (
        ("contactos", contact_id, "deleted", contact_id) for contact_id in deleted_ids
    )
    for child, column, parent in FOREIGN_KEYS:
        if parent == "contactos":
            yield from (
                (child, row["id"], "nulled", row[column])
                for row in data[child]
                if row[column] in deleted_ids
            )


def delete_invoices_cascade(data):
    remaining = {
        "facturas_venta": [
            row for row in data["facturas_venta"] if row["estado"] != "void"
        ]
    }
    yield from (
        ("facturas_venta", row["id"], 0, 0) for row in remaining["facturas_venta"]
    )
    for table in ("facturas_venta_items", "facturas_venta_pagos_aplicados"):
        yield from ((table, *key, 0) for *key, _ in get_child_rows(remaining, table))
    yield from (
        ("facturas_venta_items_impuestos", *key)
        for *key, _ in get_tax_rows(remaining, "facturas_venta_items")
    )


def silver_incremental_merge(data):
    existing = data.by_id("cotizaciones")
    landed = data.landed("cotizaciones")
    resolve_old_client = make_foreign_key_resolver(data["contactos"])
    resolve_new_client = make_foreign_key_resolver(
        data.merged("contactos", data.accepted("contactos"))
    )
    for quote_id, row in (existing | landed).items():
        client_id = resolve_new_client(row["cliente_id"])
        if quote_id in landed:
            change_type = "updated" if quote_id in existing else "inserted"
        else:
            change_type = (
                "untouched"
                if client_id == resolve_old_client(row["cliente_id"])
                else "relinked"
            )
        lines, taxes = _extract_lines_and_taxes(row)
        line_metrics = (
            len(lines),
            len(taxes),
            add(number(line, "total") for line in lines),
        )
        yield quote_id, client_id, *get_column_values(
            row, "estado total"
        ), *line_metrics, change_type
