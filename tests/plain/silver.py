"""Plain-Python reference implementations of the cleaned silver tables."""

import re
from decimal import Decimal

from cuadre.model.entities import CLEANED_TABLES, LOOKUP_CATALOG_TABLES
from tests.plain.values import (
    bare_number,
    dump,
    elements,
    number,
    parse_json,
    get_column_values,
    text,
    trim,
)

TRUE_WORDS = "true t yes y on 1".split()
FALSE_WORDS = "false f no n off 0".split()


def rnc(contact):
    return trim(text(parse_json(contact["identificacion"]), "number")) or "0000000"


def has_role(contact, role):
    roles = parse_json(contact["tipo"])
    return None if roles is None else role in dump(roles).lower()


def phone(contact):
    raw_phone = (
        contact["celular"]
        if contact["telefono_principal"] is None
        else contact["telefono_principal"]
    )
    digits = "".join(re.findall("[0-9]", raw_phone or ""))
    return (
        digits[-10:]
        if len(digits) == 10 or (len(digits) == 11 and digits[0] == "1")
        else None
    )


def get_exchange_rate(quote):
    rate = number(parse_json(quote["moneda"]), "exchangeRate")
    return Decimal(1) if rate is None else rate


def _count_json_elements(raw_json):
    return len(elements(parse_json(raw_json)))


def silver_contactos(data):
    passthrough_cols = """limite_credito lista_precio_id vendedor_id termino_pago_id uuid fecha_creacion
        fecha_actualizacion estado sincronizado_en"""
    for row in data["contactos"]:
        identity = (
            trim(row["nombre"]),
            rnc(row),
            text(parse_json(row["identificacion"]), "type"),
        )
        address_fields = ("description", "municipality", "province", "country")
        address = [
            trim(text(parse_json(row["direccion"]), field)) or None
            for field in address_fields
        ]
        role_flags = has_role(row, "client"), has_role(row, "provider")
        yield row["id"], *identity, *role_flags, row["correo"], phone(
            row
        ), *address, *get_column_values(row, passthrough_cols)


def _find_price(product, main_flag_values):
    for entry in elements(parse_json(product["precio"])):
        if (trim(text(entry, "main")) or "").lower() in main_flag_values:
            return number(entry, "price")
    return None


def silver_productos(data):
    for row in data["productos"]:
        inventory = parse_json(row["inventario"])
        yield (
            row["id"],
            row["nombre"] and trim(row["nombre"])[:80],
            *get_column_values(row, "descripcion tipo tipo_item estado"),
            trim(text(parse_json(row["referencia"]), "reference")) or None,
            _find_price(row, TRUE_WORDS) or 0,
            _find_price(row, FALSE_WORDS),
            number(inventory, "unitCost") or 0,
            number(inventory, "availableQuantity"),
            trim(text(inventory, "unit")) or None,
            any(
                text(tax, "type") == "ITBIS"
                for tax in elements(parse_json(row["impuestos"]))
            ),
            *get_column_values(row, "categoria_id sincronizado_en"),
        )


def silver_usuarios(data):
    for row in data["usuarios"]:
        name_parts = (trim(row["nombre"]), trim(row["apellido"]))
        role = parse_json(row["rol"])
        yield (
            row["id"],
            *name_parts,
            " ".join(filter(None, name_parts)),
            *get_column_values(row, "correo nombre_usuario"),
            (
                text(role, "name")
                if role is None or isinstance(role, dict)
                else dump(role)
            ),
            row["cargo"],
            "".join(re.findall("[0-9]", row["telefono"] or "")) or None,
            trim(row["codigo_telefono"]) or None,
            *get_column_values(row, "idioma estado sincronizado_en"),
        )


def _parse_discount_and_tax(row):
    return bare_number(parse_json(row.get("descuento"))), bare_number(
        parse_json(row.get("impuesto"))
    )


def silver_facturas_venta(data):
    leading_cols = "id numero cliente_id vendedor_id fecha fecha_vencimiento estado subtotal subtotal_con_descuento"
    trailing_cols = """total total_pagado saldo metodo_pago tipo_pago tipo_ingreso bodega_id centro_costo_id
        lista_precio_id termino_pago_id plantilla_numeracion_id observaciones"""
    for row in data["facturas_venta"]:
        yield *get_column_values(row, leading_cols), *_parse_discount_and_tax(
            row
        ), *get_column_values(row, trailing_cols), _count_json_elements(
            row["items"]
        ), row[
            "sincronizado_en"
        ]


def silver_cotizaciones(data):
    leading_cols = "id numero cliente_id vendedor_id fecha fecha_vencimiento estado"
    trailing_cols = "total bodega_id centro_costo_id lista_precio_id plantilla_numeracion_id observaciones"
    for row in data["cotizaciones"]:
        currency = (
            text(parse_json(row["moneda"]), "code"),
            text(parse_json(row["moneda"]), "symbol"),
            get_exchange_rate(row),
        )
        yield *get_column_values(row, leading_cols), *currency, *get_column_values(
            row, trailing_cols
        ), _count_json_elements(row["items"]), row["sincronizado_en"]


def silver_pagos(data):
    columns = """id numero tipo fecha monto estado metodo_pago cliente_id cuenta_bancaria_id centro_costo_id
        plantilla_numeracion_id observaciones sincronizado_en"""
    return [get_column_values(row, columns) for row in data["pagos"]]


def silver_facturas_compra(data):
    columns = """id proveedor_id fecha fecha_vencimiento estado total total_pagado saldo bodega_id
        centro_costo_id sujeta_proporcionalidad observaciones"""
    return [
        (
            *get_column_values(row, columns),
            _count_json_elements(row["compras"]),
            row["sincronizado_en"],
        )
        for row in data["facturas_compra"]
    ]


def silver_ordenes_compra(data):
    columns = "id proveedor_id fecha fecha_entrega estado subtotal total bodega_id centro_costo_id observaciones"
    return [
        (
            *get_column_values(row, columns),
            _count_json_elements(row["compras"]),
            row["sincronizado_en"],
        )
        for row in data["ordenes_compra"]
    ]


def silver_notas(data):
    trailing_cols = "total saldo total_aplicado bodega_id centro_costo_id observaciones sincronizado_en"
    for table, status_col in (
        ("notas_credito", "estado"),
        ("notas_debito", "estado_emision"),
    ):
        for row in data[table]:
            yield table, *get_column_values(
                row, f"id cliente_id fecha tipo {status_col} subtotal"
            ), *_parse_discount_and_tax(row), *get_column_values(row, trailing_cols)


def silver_catalogos(data):
    columns = """codigo descripcion tipo porcentaje dias es_principal centro_costo_id tipo_retencion_606
        calculado_por numero saldo_inicial fecha_saldo_inicial estado sincronizado_en"""
    for table in LOOKUP_CATALOG_TABLES:
        for row in data[table]:
            yield table, row["id"], trim(row["nombre"]), *get_column_values(
                row, columns
            )


def silver_rebuild(data):
    return [
        (table, len(data[table]), len(data[table]), "OK") for table in CLEANED_TABLES
    ]
