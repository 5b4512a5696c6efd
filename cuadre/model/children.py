"""The 16 silver tables that are unnested from JSON arrays: 11 child tables and 5 line-tax tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column

from cuadre.functions.coerce import integer_id, strict_boolean, to_number
from cuadre.functions.rules import (
    purchase_discount,
    sales_discount_amount,
    sales_discount_percentage,
)
from cuadre.functions.text import empty_to_null

# Element fields are passed to their parsers as strings, except these, where parsing depends on the JSON type.
VARIANT_PATHS = frozenset({"discount"})


@dataclass(frozen=True)
class Attribute:
    """A column of an unnested table, computed by applying ``read`` to the array element's values at ``paths``."""

    column: str
    paths: tuple[str, ...]
    read: Callable[..., Column]


@dataclass(frozen=True)
class UnnestedTable:
    """A table with one row per array element."""

    name: str
    attributes: tuple[Attribute, ...]

    def only(self, *columns: str) -> Self:
        """Return a copy pruned to ``columns``, so that the other fields are never decoded."""
        by_column = {attribute.column: attribute for attribute in self.attributes}
        return replace(self, attributes=tuple(by_column[column] for column in columns))


@dataclass(frozen=True)
class ChildTable(UnnestedTable):
    """A table unnested from ``array``, a JSON column of bronze table ``parent`` or a dotted path into one.

    ``key`` is the foreign key column that references the parent's id.
    """

    parent: str
    array: str
    key: str


@dataclass(frozen=True)
class TaxTable(UnnestedTable):
    """A table unnested from the ``tax`` array of each row of ``lines``."""

    lines: ChildTable

    @property
    def parent(self) -> str:
        return self.lines.parent

    @property
    def key(self) -> str:
        return self.lines.key


def _text_attribute(column: str, path: str) -> Attribute:
    return Attribute(column, (path,), empty_to_null)


def _number_attribute(column: str, path: str) -> Attribute:
    return Attribute(column, (path,), to_number)


def _integer_id_attribute(column: str) -> Attribute:
    return Attribute(column, ("id",), integer_id)


def _text_id_attribute(column: str, path: str = "id") -> Attribute:
    return Attribute(column, (path,), lambda text: text)


_ITEM_ID = _integer_id_attribute("item_id")
_NAME = _text_attribute("nombre", "name")
_TYPE = _text_attribute("tipo", "type")
_STATUS = _text_attribute("estado", "status")
_REFERENCE = _text_attribute("referencia", "reference")
_DESCRIPTION = _text_attribute("descripcion", "description")
_OBSERVATIONS = _text_attribute("observaciones", "observations")
_PREFIX = _text_attribute("prefijo", "prefix")
# Dates and rates inside arrays are kept as strings in their source format.
_DATE = _text_attribute("fecha", "date")
_DUE_DATE = _text_attribute("fecha_vencimiento", "dueDate")
_RATE = _text_attribute("porcentaje", "percentage")
_QUANTITY = _number_attribute("cantidad", "quantity")
_UNIT_PRICE = _number_attribute("precio_unitario", "price")
_SUBTOTAL = _number_attribute("subtotal", "subtotal")
_TOTAL = _number_attribute("total", "total")
_AMOUNT = _number_attribute("monto", "amount")
_SALES_DISCOUNT = Attribute(
    "descuento_porcentaje", ("discount",), sales_discount_percentage
)
_PURCHASE_DISCOUNT = Attribute("descuento", ("discount",), purchase_discount)

_SALES_LINE = (
    _ITEM_ID,
    _NAME,
    _REFERENCE,
    _DESCRIPTION,
    _QUANTITY,
    _UNIT_PRICE,
    _SALES_DISCOUNT,
)
_PURCHASE_LINE = (_ITEM_ID, _NAME, _QUANTITY, _UNIT_PRICE, _PURCHASE_DISCOUNT)
_APPLIED_PAYMENT = (
    _integer_id_attribute("pago_id"),
    _text_attribute("numero_pago", "number"),
    _PREFIX,
    _DATE,
    _STATUS,
    _AMOUNT,
    _text_attribute("metodo_pago", "paymentMethod"),
    _text_attribute("anotacion", "anotation"),
    _OBSERVATIONS,
)
_TAX = (_text_id_attribute("impuesto_id"), _NAME, _TYPE, _AMOUNT, _RATE, _STATUS)
_PLAIN_TAX = (*_TAX, _DESCRIPTION)
_DEDUCTIBLE_TAX = (
    *_TAX,
    Attribute("deducible", ("deductible",), strict_boolean),
    _DESCRIPTION,
)

INVOICE_LINES = ChildTable(
    name="facturas_venta_items",
    parent="facturas_venta",
    array="items",
    key="factura_source_id",
    attributes=(
        _ITEM_ID,
        _NAME,
        _text_attribute("unidad", "unit"),
        _REFERENCE,
        _text_attribute("tipo_item", "itemType"),
        _DESCRIPTION,
        _QUANTITY,
        _UNIT_PRICE,
        _SALES_DISCOUNT,
        Attribute(
            "descuento_monto", ("discount", "discountAmount"), sales_discount_amount
        ),
        _TOTAL,
        _text_attribute("tipo_descuento", "discountType"),
        _text_attribute("id_item_remission", "idItemRemission"),
    ),
)
INVOICE_PAYMENTS = ChildTable(
    name="facturas_venta_pagos_aplicados",
    parent="facturas_venta",
    array="pagos_aplicados",
    key="factura_source_id",
    attributes=_APPLIED_PAYMENT,
)
QUOTE_LINES = ChildTable(
    name="cotizaciones_items",
    parent="cotizaciones",
    array="items",
    key="cotizacion_source_id",
    attributes=(*_SALES_LINE, _TOTAL),
)
CREDIT_NOTE_LINES = ChildTable(
    name="notas_credito_items",
    parent="notas_credito",
    array="items",
    key="nota_credito_source_id",
    attributes=(*_SALES_LINE, _SUBTOTAL, _TOTAL),
)
CREDIT_NOTE_INVOICES = ChildTable(
    name="notas_credito_facturas_relacionadas",
    parent="notas_credito",
    array="facturas_relacionadas",
    key="nota_credito_source_id",
    attributes=(
        _integer_id_attribute("factura_id"),
        _text_attribute("numero_factura", "number"),
        _PREFIX,
        _text_attribute("numero_completo", "fullNumber"),
        _DATE,
        _DUE_DATE,
        _number_attribute("total_factura", "total"),
        _number_attribute("monto_aplicado", "amount"),
        _number_attribute("saldo", "balance"),
    ),
)
BILL_LINES = ChildTable(
    name="facturas_compra_compras",
    parent="facturas_compra",
    array="compras.categories",
    key="factura_compra_source_id",
    attributes=(
        *_PURCHASE_LINE,
        _SUBTOTAL,
        _number_attribute("monto_impuesto", "taxAmount"),
        _TOTAL,
        _OBSERVATIONS,
    ),
)
BILL_PAYMENTS = ChildTable(
    name="facturas_compra_pagos_aplicados",
    parent="facturas_compra",
    array="pagos_aplicados",
    key="factura_compra_source_id",
    attributes=_APPLIED_PAYMENT,
)
ORDER_LINES = ChildTable(
    name="ordenes_compra_compras",
    parent="ordenes_compra",
    array="compras.categories",
    key="orden_compra_source_id",
    attributes=(*_PURCHASE_LINE, _TOTAL, _OBSERVATIONS),
)
PAYMENT_BILLS = ChildTable(
    name="pagos_facturas_aplicadas",
    parent="pagos",
    array="facturas_compra_aplicadas",
    key="pago_source_id",
    attributes=(
        _integer_id_attribute("factura_id"),
        _text_attribute("numero_factura", "number"),
        _DATE,
        _DUE_DATE,
        _number_attribute("total_factura", "total"),
        _number_attribute("monto_aplicado", "amount"),
    ),
)
PRODUCT_TAXES = ChildTable(
    name="productos_impuestos",
    parent="productos",
    array="impuestos",
    key="producto_source_id",
    attributes=(
        _text_id_attribute("impuesto_id"),
        _NAME,
        _TYPE,
        _RATE,
        _STATUS,
        _text_attribute("deducible", "deductible"),
        _DESCRIPTION,
    ),
)
KIT_COMPONENTS = ChildTable(
    name="productos_subitems",
    parent="productos",
    array="subitems",
    key="producto_source_id",
    attributes=(
        _QUANTITY,
        _number_attribute("precio", "price"),
        _text_id_attribute("subitem_id", "item.id"),
        _text_attribute("nombre", "item.name"),
        _text_attribute("tipo", "item.type"),
        _text_attribute("estado", "item.status"),
        _text_attribute("referencia", "item.reference"),
        _text_attribute("descripcion", "item.description"),
        _number_attribute("stock_disponible", "item.inventory.availableQuantity"),
        _text_attribute("unidad", "item.inventory.unit"),
        _number_attribute("costo_unitario", "item.inventory.unitCost"),
    ),
)

CHILD_TABLES = (
    INVOICE_LINES,
    INVOICE_PAYMENTS,
    QUOTE_LINES,
    CREDIT_NOTE_LINES,
    CREDIT_NOTE_INVOICES,
    BILL_LINES,
    BILL_PAYMENTS,
    ORDER_LINES,
    PAYMENT_BILLS,
    PRODUCT_TAXES,
    KIT_COMPONENTS,
)

INVOICE_TAXES = TaxTable("facturas_venta_items_impuestos", _PLAIN_TAX, INVOICE_LINES)
QUOTE_TAXES = TaxTable("cotizaciones_items_impuestos", _DEDUCTIBLE_TAX, QUOTE_LINES)
CREDIT_NOTE_TAXES = TaxTable(
    "notas_credito_items_impuestos", _PLAIN_TAX, CREDIT_NOTE_LINES
)
BILL_TAXES = TaxTable("facturas_compra_compras_impuestos", _DEDUCTIBLE_TAX, BILL_LINES)
ORDER_TAXES = TaxTable("ordenes_compra_compras_impuestos", _DEDUCTIBLE_TAX, ORDER_LINES)

TAX_TABLES = (INVOICE_TAXES, QUOTE_TAXES, CREDIT_NOTE_TAXES, BILL_TAXES, ORDER_TAXES)

# Arrays that reports unnest on demand; they are not materialized in silver.
BILL_WITHHOLDINGS = ChildTable(
    name="facturas_compra_retenciones",
    parent="facturas_compra",
    array="retenciones",
    key="factura_compra_source_id",
    attributes=(_text_id_attribute("retencion_id"), _AMOUNT),
)
ADJUSTMENT_LINES = ChildTable(
    name="ajustes_inventario_items",
    parent="ajustes_inventario",
    array="items",
    key="ajuste_source_id",
    attributes=(_ITEM_ID, _TYPE, _QUANTITY),
)


def get_descendant_tables(table: str) -> list[ChildTable | TaxTable]:
    """Return the silver tables unnested from ``table``, with tax tables before their parent line tables."""
    return [
        descendant
        for descendant in (*TAX_TABLES, *CHILD_TABLES)
        if descendant.parent == table
    ]
