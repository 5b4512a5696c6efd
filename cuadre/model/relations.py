"""Silver layer keys: 33 primary keys, 25 lookup foreign keys and 16 parent-child foreign keys."""

from dataclasses import dataclass

from cuadre.model import children
from cuadre.model.children import CHILD_TABLES, TAX_TABLES
from cuadre.model.entities import CLEANED_TABLES


@dataclass(frozen=True)
class Relation:
    """A foreign key from ``columns`` of table ``child`` to ``parent_columns`` of table ``parent``."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ("source_id",)

    @property
    def column(self) -> str:
        """The key column name; for a composite key, the column names joined with underscores."""
        return "_".join(self.columns)

    @property
    def name(self) -> str:
        return f"fk_{self.child}_{self.column}"


def get_silver_key_name(table: str, column: str) -> str:
    """Return the silver name for a key column of bronze table ``table``."""
    if column == "id":
        return "source_id"
    if (table, column) == ("pagos", "cliente_id"):
        return "contacto_source_id"
    if column in ("cliente_id", "proveedor_id", "vendedor_id") and table != "contactos":
        return column.removesuffix("id") + "source_id"
    return column


# The table that each bronze foreign key references, and the foreign keys enforced in each table.
# Other lookup-like columns, such as a credit or debit note's cost center, are not enforced and never repaired.
_PARENT_TABLE_BY_FK = {
    "cliente_id": "contactos",
    "proveedor_id": "contactos",
    "vendedor_id": "usuarios",
    "bodega_id": "bodegas",
    "centro_costo_id": "centros_costo",
    "termino_pago_id": "terminos_pago",
    "cuenta_bancaria_id": "cuentas_bancarias",
    "categoria_id": "categorias_productos",
}
_ENFORCED_FOREIGN_KEYS = {
    "facturas_venta": (
        "cliente_id",
        "vendedor_id",
        "bodega_id",
        "centro_costo_id",
        "termino_pago_id",
    ),
    "cotizaciones": ("cliente_id", "vendedor_id", "bodega_id", "centro_costo_id"),
    "pagos": ("cliente_id", "cuenta_bancaria_id", "centro_costo_id"),
    "facturas_compra": ("proveedor_id", "bodega_id", "centro_costo_id"),
    "ordenes_compra": ("proveedor_id", "bodega_id", "centro_costo_id"),
    "notas_credito": ("cliente_id", "bodega_id"),
    "notas_debito": ("cliente_id", "bodega_id"),
    "productos": ("categoria_id",),
    "contactos": ("vendedor_id", "termino_pago_id"),
}

# Lookup keys are set to null when their parent is missing or deleted. Both tuples have the same order.
BRONZE_LOOKUP_RELATIONS = tuple(
    Relation(table, (column,), _PARENT_TABLE_BY_FK[column], ("id",))
    for table, columns in _ENFORCED_FOREIGN_KEYS.items()
    for column in columns
)
LOOKUP_RELATIONS = tuple(
    Relation(
        lookup.child, (get_silver_key_name(lookup.child, lookup.column),), lookup.parent
    )
    for lookup in BRONZE_LOOKUP_RELATIONS
)

# Deletes cascade from parent rows to their child rows.
CHILD_RELATIONS = tuple(
    Relation(child.name, (child.key,), child.parent) for child in CHILD_TABLES
)
TAX_RELATIONS = tuple(
    Relation(tax.name, (tax.key, "item_linea"), tax.lines.name, (tax.key, "linea"))
    for tax in TAX_TABLES
)
RELATIONS = LOOKUP_RELATIONS + CHILD_RELATIONS + TAX_RELATIONS

# Ids inside arrays may reference records since deleted at the source, so they are audited but not enforced.
SOFT_REFERENCES = (
    Relation(children.INVOICE_LINES.name, ("item_id",), "productos"),
    Relation(children.QUOTE_LINES.name, ("item_id",), "productos"),
    Relation(children.CREDIT_NOTE_LINES.name, ("item_id",), "productos"),
    Relation(children.KIT_COMPONENTS.name, ("subitem_id",), "productos"),
    Relation(children.INVOICE_PAYMENTS.name, ("pago_id",), "pagos"),
    Relation(children.BILL_PAYMENTS.name, ("pago_id",), "pagos"),
    Relation(children.CREDIT_NOTE_INVOICES.name, ("factura_id",), "facturas_venta"),
    Relation(children.PAYMENT_BILLS.name, ("factura_id",), "facturas_compra"),
    Relation(children.PRODUCT_TAXES.name, ("impuesto_id",), "impuestos"),
)

PRIMARY_KEYS = {
    **dict.fromkeys(CLEANED_TABLES, ("source_id",)),
    **{child.name: (child.key, "linea") for child in CHILD_TABLES},
    **{tax.name: (tax.key, "item_linea", "impuesto_linea") for tax in TAX_TABLES},
}
