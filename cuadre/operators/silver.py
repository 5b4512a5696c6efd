"""Build the 17 cleaned silver tables, with one flat row per bronze row and no shuffle.

Amounts are copied, never recomputed. Keys pass through unchanged and are repaired by ``integrity``.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import Tables, project, passthrough_columns
from cuadre.functions import rules
from cuadre.functions.coerce import parse_json_number, parse_sql_boolean, to_number
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import clean_text, digits_only, full_name
from cuadre.functions.variant import (
    any_match,
    array_length,
    first_match,
    read_elements,
    read_json,
    read_object,
)
from cuadre.model.relations import get_silver_key_name


def _select_silver_columns(bronze: DataFrame, /, **columns: Column | str) -> DataFrame:
    return project(bronze, source_id="id", **columns, source_sync_at="sincronizado_en")


def _header_adjustments() -> dict[str, Column]:
    """Parse the header-level discount and tax when they are plain numbers rather than breakdowns."""
    return {
        "descuento_monto": parse_json_number("descuento"),
        "impuesto_monto": parse_json_number("impuesto"),
    }


def clean_contacts(bronze: DataFrame) -> DataFrame:
    """Normalize the tax id and ten-digit phone, derive client and supplier flags, and flatten the address."""
    identification = F.col("identificacion")
    address = F.col("direccion")
    parsed_df = bronze.withColumns(
        {
            "identificacion": read_object(identification, "type", "number"),
            "direccion": read_object(
                address, "description", "municipality", "province", "country"
            ),
        }
    )
    return _select_silver_columns(
        parsed_df,
        nombre=F.trim("nombre"),
        rnc=rules.normalize_tax_id(identification["number"]),
        tipo_identificacion=identification["type"],
        es_cliente=rules.has_role("tipo", "client"),
        es_proveedor=rules.has_role("tipo", "provider"),
        email="correo",
        telefono=rules.normalize_phone("telefono_principal", "celular"),
        dir_descripcion=clean_text(address["description"]),
        dir_municipio=clean_text(address["municipality"]),
        dir_provincia=clean_text(address["province"]),
        dir_pais=clean_text(address["country"]),
        **passthrough_columns(
            "limite_credito",
            "lista_precio_id",
            "vendedor_id",
            "termino_pago_id",
            "uuid",
        ),
        **passthrough_columns("fecha_creacion", "fecha_actualizacion", "estado"),
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Extract each product's main and secondary prices, cost, stock, product code and VAT flag."""
    prices = F.col("precio")
    inventory = F.col("inventario")
    parsed_df = bronze.withColumns(
        {
            "precio": read_elements(prices, "main", "price"),
            "inventario": read_object(
                inventory, "unitCost", "availableQuantity", "unit"
            ),
        }
    )

    def get_first_price(main: bool) -> Column:
        return to_number(
            first_match(prices, lambda entry: parse_sql_boolean(entry["main"]) == main)[
                "price"
            ]
        )

    return _select_silver_columns(
        parsed_df,
        nombre=rules.normalize_product_name("nombre"),
        **passthrough_columns("descripcion", "tipo", "tipo_item", "estado"),
        referencia=clean_text(read_json("referencia", "string", "reference")),
        precio_1=coalesce_zero(get_first_price(main=True)),
        precio_2=get_first_price(main=False),
        costo=coalesce_zero(to_number(inventory["unitCost"])),
        stock_disponible=to_number(inventory["availableQuantity"]),
        unidad=clean_text(inventory["unit"]),
        tiene_itbis=any_match(
            read_elements("impuestos", "type"),
            lambda tax: tax["type"] == rules.VAT_TYPE,
        ),
        categoria_id="categoria_id",
    )


def clean_users(bronze: DataFrame) -> DataFrame:
    """Build each user's full name, extract the role and strip non-digits from the phone number."""
    return _select_silver_columns(
        bronze,
        nombre=F.trim("nombre"),
        apellido=F.trim("apellido"),
        nombre_completo=full_name("nombre", "apellido"),
        email="correo",
        nombre_usuario="nombre_usuario",
        rol=rules.name_or_json(read_json("rol")),
        cargo="cargo",
        telefono=digits_only("telefono"),
        codigo_telefono=clean_text("codigo_telefono"),
        **passthrough_columns("idioma", "estado"),
    )


def clean_invoices(bronze: DataFrame) -> DataFrame:
    """Select invoice headers with the fiscal number, numeric discount and tax, and line item count."""
    return _select_silver_columns(
        bronze,
        ncf="numero",
        cliente_source_id="cliente_id",
        vendedor_source_id="vendedor_id",
        **passthrough_columns(
            "fecha", "fecha_vencimiento", "estado", "subtotal", "subtotal_con_descuento"
        ),
        **_header_adjustments(),
        **passthrough_columns(
            "total", "total_pagado", "saldo", "metodo_pago", "tipo_pago", "tipo_ingreso"
        ),
        **passthrough_columns(
            "bodega_id", "centro_costo_id", "lista_precio_id", "termino_pago_id"
        ),
        **passthrough_columns("plantilla_numeracion_id", "observaciones"),
        num_items=array_length("items"),
    )


def clean_quotes(bronze: DataFrame) -> DataFrame:
    """Flatten each quote's currency, default the exchange rate to 1 and count the line items."""
    currency = F.col("moneda")
    return _select_silver_columns(
        bronze.withColumn(
            "moneda", read_object(currency, "code", "symbol", "exchangeRate")
        ),
        numero="numero",
        cliente_source_id="cliente_id",
        vendedor_source_id="vendedor_id",
        **passthrough_columns("fecha", "fecha_vencimiento", "estado"),
        moneda_codigo=currency["code"],
        moneda_simbolo=currency["symbol"],
        tasa_cambio=F.coalesce(to_number(currency["exchangeRate"]), F.lit(1)),
        **passthrough_columns(
            "total", "bodega_id", "centro_costo_id", "lista_precio_id"
        ),
        **passthrough_columns("plantilla_numeracion_id", "observaciones"),
        num_items=array_length("items"),
    )


def clean_payments(bronze: DataFrame) -> DataFrame:
    """Clean incoming and outgoing payments. The contact is either the client or the supplier."""
    return _select_silver_columns(
        bronze,
        **passthrough_columns(
            "numero", "tipo", "fecha", "monto", "estado", "metodo_pago"
        ),
        contacto_source_id="cliente_id",
        **passthrough_columns(
            "cuenta_bancaria_id",
            "centro_costo_id",
            "plantilla_numeracion_id",
            "observaciones",
        ),
    )


def clean_bills(bronze: DataFrame) -> DataFrame:
    """Clean supplier bills. ``num_items`` only counts a top-level array, so it is 0 for lines nested in categories."""
    return _select_silver_columns(
        bronze,
        proveedor_source_id="proveedor_id",
        **passthrough_columns(
            "fecha", "fecha_vencimiento", "estado", "total", "total_pagado", "saldo"
        ),
        **passthrough_columns(
            "bodega_id", "centro_costo_id", "sujeta_proporcionalidad", "observaciones"
        ),
        num_items=array_length("compras"),
    )


def clean_purchase_orders(bronze: DataFrame) -> DataFrame:
    """Clean purchase orders, counting ``num_items`` as in ``clean_bills``."""
    return _select_silver_columns(
        bronze,
        proveedor_source_id="proveedor_id",
        **passthrough_columns("fecha", "fecha_entrega", "estado", "subtotal", "total"),
        **passthrough_columns("bodega_id", "centro_costo_id", "observaciones"),
        num_items=array_length("compras"),
    )


def clean_credit_notes(bronze: DataFrame) -> DataFrame:
    """Clean credit notes, parsing the discount and tax as numbers."""
    return _select_silver_columns(
        bronze,
        cliente_source_id="cliente_id",
        **passthrough_columns("fecha", "estado", "subtotal"),
        **_header_adjustments(),
        **passthrough_columns(
            "total", "total_aplicado", "bodega_id", "centro_costo_id", "observaciones"
        ),
    )


def clean_debit_notes(bronze: DataFrame) -> DataFrame:
    """Clean debit notes, using the issuance status as their status."""
    return _select_silver_columns(
        bronze,
        cliente_source_id="cliente_id",
        **passthrough_columns("fecha", "tipo"),
        estado="estado_emision",
        **passthrough_columns(
            "total",
            "saldo",
            "total_aplicado",
            "bodega_id",
            "centro_costo_id",
            "observaciones",
        ),
    )


def _clean_catalog(columns: tuple[str, ...], bronze: DataFrame) -> DataFrame:
    return _select_silver_columns(
        bronze,
        **(passthrough_columns(*columns, "estado") | {"nombre": F.trim("nombre")}),
    )


_CATALOG_COLUMNS = {
    "categorias_productos": ("nombre", "descripcion"),
    "bodegas": ("nombre", "es_principal", "centro_costo_id"),
    "centros_costo": ("codigo", "nombre", "descripcion"),
    "impuestos": ("nombre", "porcentaje", "tipo"),
    "terminos_pago": ("nombre", "dias"),
    "retenciones": (
        "nombre",
        "porcentaje",
        "tipo",
        "tipo_retencion_606",
        "calculado_por",
        "descripcion",
    ),
    "cuentas_bancarias": (
        "nombre",
        "numero",
        "tipo",
        "descripcion",
        "saldo_inicial",
        "fecha_saldo_inicial",
    ),
}

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "contactos": clean_contacts,
    "productos": clean_products,
    "facturas_venta": clean_invoices,
    "cotizaciones": clean_quotes,
    "pagos": clean_payments,
    "facturas_compra": clean_bills,
    "ordenes_compra": clean_purchase_orders,
    "notas_credito": clean_credit_notes,
    "notas_debito": clean_debit_notes,
    "usuarios": clean_users,
    **{
        table: partial(_clean_catalog, columns)
        for table, columns in _CATALOG_COLUMNS.items()
    },
}


def with_silver_keys(bronze: DataFrame, table: str) -> DataFrame:
    """Rename a bronze table's key columns to their silver names, for checks that do not need cleaned data."""
    return bronze.toDF(
        *(get_silver_key_name(table, column) for column in bronze.columns)
    )


def select_silver_keyed_tables(
    bronze: Tables, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Apply ``with_silver_keys`` to each of the given tables."""
    return {table: with_silver_keys(bronze[table], table) for table in set(tables)}
