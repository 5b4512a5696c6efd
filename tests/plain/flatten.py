"""Reference implementations for flattening nested JSON arrays into child tables."""

from tests.plain.values import (
    get_json_path,
    bare_number,
    elements,
    filled,
    integer_id,
    number,
    parse_json,
    text,
)

ARRAY_SOURCES = {
    "facturas_venta_items": ("facturas_venta", "items", ""),
    "cotizaciones_items": ("cotizaciones", "items", ""),
    "notas_credito_items": ("notas_credito", "items", ""),
    "facturas_compra_compras": ("facturas_compra", "compras", "categories"),
    "ordenes_compra_compras": ("ordenes_compra", "compras", "categories"),
    "facturas_venta_pagos_aplicados": ("facturas_venta", "pagos_aplicados", ""),
    "facturas_compra_pagos_aplicados": ("facturas_compra", "pagos_aplicados", ""),
    "notas_credito_facturas_relacionadas": (
        "notas_credito",
        "facturas_relacionadas",
        "",
    ),
    "pagos_facturas_aplicadas": ("pagos", "facturas_compra_aplicadas", ""),
    "productos_impuestos": ("productos", "impuestos", ""),
    "productos_subitems": ("productos", "subitems", ""),
}
LINE_TABLES = list(ARRAY_SOURCES)[:5]


def get_child_rows(tables, child_table):
    """Yield (parent ID, 1-based position, element) for each element of the child table's source array."""
    parent, column, path = ARRAY_SOURCES[child_table]
    for row in tables[parent]:
        for position, element in enumerate(elements(parse_json(row[column]), path), 1):
            yield row["id"], position, element


def get_tax_rows(tables, line_table):
    """Yield (document ID, line position, tax position, tax) for each tax on each line item."""
    for document_id, line_position, line in get_child_rows(tables, line_table):
        for tax_position, tax in enumerate(elements(line, "tax"), 1):
            yield document_id, line_position, tax_position, tax


def _extract_texts(element, paths):
    return [filled(element, path) for path in paths.split()]


def _extract_numbers(element, paths):
    return [number(element, path) for path in paths.split()]


def _get_discount_percentage(line, parse_scalar=bare_number):
    discount = get_json_path(line, "discount")
    return (
        number(discount, "percentage")
        if isinstance(discount, dict)
        else parse_scalar(discount)
    )


def _flatten_sales_line(line, text_paths="name reference description"):
    return (
        integer_id(line),
        *_extract_texts(line, text_paths),
        *_extract_numbers(line, "quantity price"),
        _get_discount_percentage(line),
    )


def flatten_invoice_lines(data):
    for *key, line in get_child_rows(data, "facturas_venta_items"):
        discount_path = (
            "discount.value"
            if isinstance(get_json_path(line, "discount"), dict)
            else "discountAmount"
        )
        leading_values = _flatten_sales_line(
            line, "name unit reference itemType description"
        )
        yield *key, *leading_values, *_extract_numbers(
            line, f"{discount_path} total"
        ), *_extract_texts(line, "discountType idItemRemission")


def flatten_quote_lines(data):
    for *key, line in get_child_rows(data, "cotizaciones_items"):
        yield *key, *_flatten_sales_line(line), number(line, "total")


def flatten_credit_note_lines(data):
    for *key, line in get_child_rows(data, "notas_credito_items"):
        yield *key, *_flatten_sales_line(line), *_extract_numbers(
            line, "subtotal total"
        )


def flatten_credit_note_invoices(data):
    for *key, allocation in get_child_rows(data, "notas_credito_facturas_relacionadas"):
        text_values = _extract_texts(
            allocation, "number prefix fullNumber date dueDate"
        )
        yield *key, integer_id(allocation), *text_values, *_extract_numbers(
            allocation, "total amount balance"
        )


def flatten_payment_bills(data):
    for *key, allocation in get_child_rows(data, "pagos_facturas_aplicadas"):
        yield *key, integer_id(allocation), *_extract_texts(
            allocation, "number date dueDate"
        ), *_extract_numbers(allocation, "total amount")


def flatten_product_taxes(data):
    for *key, tax in get_child_rows(data, "productos_impuestos"):
        yield *key, text(tax, "id"), *_extract_texts(
            tax, "name type percentage status deductible description"
        )


def flatten_kit_components(data):
    for *key, component in get_child_rows(data, "productos_subitems"):
        item = get_json_path(component, "item")
        inventory = get_json_path(component, "item.inventory")
        item_values = text(item, "id"), *_extract_texts(
            item, "name type status reference description"
        )
        inventory_values = (
            number(inventory, "availableQuantity"),
            filled(inventory, "unit"),
            number(inventory, "unitCost"),
        )
        yield *key, *_extract_numbers(
            component, "quantity price"
        ), *item_values, *inventory_values


def flatten_purchase_lines(data):
    for table in ("facturas_compra_compras", "ordenes_compra_compras"):
        for *key, line in get_child_rows(data, table):
            bill_amounts = (
                _extract_numbers(line, "subtotal taxAmount")
                if table.startswith("facturas")
                else (None, None)
            )
            leading_values = (
                integer_id(line),
                filled(line, "name"),
                *_extract_numbers(line, "quantity price"),
            )
            trailing_values = number(line, "total"), filled(line, "observations")
            yield table, *key, *leading_values, _get_discount_percentage(
                line, number
            ), *bill_amounts, *trailing_values


def flatten_applied_payments(data):
    for table in ("facturas_venta_pagos_aplicados", "facturas_compra_pagos_aplicados"):
        for *key, payment in get_child_rows(data, table):
            leading_values = (
                integer_id(payment),
                *_extract_texts(payment, "number prefix date status"),
                number(payment, "amount"),
            )
            yield table, *key, *leading_values, *_extract_texts(
                payment, "paymentMethod anotation observations"
            )


def flatten_child_tables(data):
    for table in ARRAY_SOURCES:
        rows = list(get_child_rows(data, table))
        yield table, len(rows), len({row[0] for row in rows}), max(
            (row[1] for row in rows), default=0
        )


def flatten_line_taxes(data):
    for line_table in LINE_TABLES:
        deductible_map = (
            {}
            if line_table in ("facturas_venta_items", "notas_credito_items")
            else {"true": True, "false": False}
        )
        for *key, tax in get_tax_rows(data, line_table):
            leading_values = (
                text(tax, "id"),
                *_extract_texts(tax, "name type"),
                number(tax, "amount"),
                *_extract_texts(tax, "percentage status"),
            )
            yield f"{line_table}_impuestos", *key, *leading_values, deductible_map.get(
                text(tax, "deductible")
            ), filled(tax, "description")


def strict_line_audit(data):
    for line_table in LINE_TABLES:
        parent = ARRAY_SOURCES[line_table][0]
        for row in data[parent]:
            if not isinstance(parse_json(row.get("items")), list | None):
                yield parent, row["id"], 0, "items", None
        for *key, line in get_child_rows(data, line_table):
            for field in ("quantity", "price", "total"):
                if filled(line, field) and number(line, field) is None:
                    yield parent, *key, field, (
                        None
                        if isinstance(get_json_path(line, field), dict | list)
                        else text(line, field)
                    )
