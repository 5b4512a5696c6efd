"""The 27 entities exposed by the accounting API and their bronze tables.

To load another entity, add it to ``STATIC_ENTITIES`` or ``TRANSACTIONAL_ENTITIES``; these lists drive every loader.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cuadre.functions.money import AMOUNT

# Column metadata that marks a string column as holding JSON.
JSON_METADATA_KEY = "json"


class FieldType(StrEnum):
    """The logical type that determines how a JSON value is parsed into a column."""

    TEXT = "text"
    NUMBER = "number"
    FLAG = "flag"
    DAY = "day"
    INSTANT = "instant"
    JSON = "json"


_SPARK_TYPES = {
    FieldType.TEXT: StringType(),
    FieldType.NUMBER: AMOUNT,
    FieldType.FLAG: BooleanType(),
    FieldType.DAY: DateType(),
    FieldType.INSTANT: TimestampType(),
    FieldType.JSON: StringType(),
}


@dataclass(frozen=True)
class Field:
    """A bronze column and the dotted path of its source field."""

    column: str
    path: str
    kind: FieldType = FieldType.TEXT

    @property
    def struct_field(self) -> StructField:
        metadata = {JSON_METADATA_KEY: True} if self.kind is FieldType.JSON else None
        return StructField(self.column, _SPARK_TYPES[self.kind], metadata=metadata)


@dataclass(frozen=True)
class Entity:
    """An API record type and its mapping to a bronze table.

    ``key`` is the record's primary key field, or None if the whole response is a single
    record. ``created`` is the field that incremental loads compare with their watermark.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    key: str | None = "id"
    created: Field | None = None

    @property
    def schema(self) -> StructType:
        """The bronze table schema: primary key, typed fields, raw record and load timestamp."""
        return StructType(
            [
                StructField("id", StringType()),
                *(field.struct_field for field in self.fields),
                RAW_RECORD.struct_field,
                StructField("sincronizado_en", TimestampType()),
            ]
        )

    def field(self, column: str) -> Field:
        return {field.column: field for field in self.fields}[column]

    def with_fields(self, extra_fields: Sequence[Field]) -> "Entity":
        """Return a copy with ``extra_fields`` added. Skip exact duplicates; raise on other column name collisions."""
        extended = replace(
            self, fields=tuple(dict.fromkeys((*self.fields, *extra_fields)))
        )
        names = [name.lower() for name in extended.schema.names]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"{self.table} already has a column {', '.join(duplicates)}"
            )
        return extended


RAW_RECORD = Field("datos_originales", "", FieldType.JSON)

# Column names and record paths match the warehouse and API spelling, including "anotation" and
# "subTotal". Shared fields come first, followed by each entity with its fields in column order.
NAME = Field("nombre", "name")
DESCRIPTION = Field("descripcion", "description")
STATUS = Field("estado", "status")
TYPE = Field("tipo", "type")
CODE = Field("codigo", "code")
NUMBER = Field("numero", "number")
PREFIX = Field("prefijo", "prefix")
EMAIL = Field("correo", "email")
PHONE = Field("telefono", "phone")
PAYMENT_METHOD = Field("metodo_pago", "paymentMethod")
OBSERVATIONS = Field("observaciones", "observations")
ANNOTATION = Field("observaciones", "anotation")
CLIENT = Field("cliente_id", "client.id")
PROVIDER = Field("proveedor_id", "provider.id")
SELLER = Field("vendedor_id", "seller.id")
WAREHOUSE = Field("bodega_id", "warehouse.id")
COST_CENTER = Field("centro_costo_id", "costCenter.id")
PRICE_LIST = Field("lista_precio_id", "priceList.id")
TERM = Field("termino_pago_id", "term.id")
TEMPLATE = Field("plantilla_numeracion_id", "numberTemplate.id")
DATE = Field("fecha", "date", FieldType.DAY)
DUE_DATE = Field("fecha_vencimiento", "dueDate", FieldType.DAY)
START_DATE = Field("fecha_inicio", "startDate", FieldType.DAY)
END_DATE = Field("fecha_fin", "endDate", FieldType.DAY)
CREATED_AT = Field("fecha_creacion", "created_at", FieldType.INSTANT)
PERCENTAGE = Field("porcentaje", "percentage", FieldType.NUMBER)
AMOUNT_PAID = Field("monto", "amount", FieldType.NUMBER)
SUBTOTAL = Field("subtotal", "subtotal", FieldType.NUMBER)
TOTAL = Field("total", "total", FieldType.NUMBER)
TOTAL_PAID = Field("total_pagado", "totalPaid", FieldType.NUMBER)
TOTAL_APPLIED = Field("total_aplicado", "totalApplied", FieldType.NUMBER)
BALANCE = Field("saldo", "balance", FieldType.NUMBER)
ADDRESS = Field("direccion", "address", FieldType.JSON)
CURRENCY = Field("moneda", "currency", FieldType.JSON)
DISCOUNT = Field("descuento", "discount", FieldType.JSON)
TAX = Field("impuesto", "tax", FieldType.JSON)
ITEMS = Field("items", "items", FieldType.JSON)
PURCHASES = Field("compras", "purchases", FieldType.JSON)
PAYMENTS = Field("pagos_aplicados", "payments", FieldType.JSON)

# Reference data and settings, ingested by full loads only.
STATIC_ENTITIES = (
    Entity("item_categories", "categorias_productos", (NAME, DESCRIPTION, STATUS)),
    Entity(
        "price_lists",
        "listas_precio",
        (NAME, TYPE, Field("principal", "main", FieldType.FLAG), CURRENCY, STATUS),
    ),
    Entity(
        "custom_fields",
        "campos_adicionales",
        (
            NAME,
            Field("clave", "key"),
            TYPE,
            DESCRIPTION,
            Field("valor_predeterminado", "defaultValue", FieldType.JSON),
            Field("configuracion", "settings", FieldType.JSON),
            STATUS,
        ),
    ),
    Entity(
        "warehouses",
        "bodegas",
        (NAME, Field("es_principal", "isDefault", FieldType.FLAG), COST_CENTER, STATUS),
    ),
    Entity(
        "number_templates",
        "plantillas_numeracion",
        (
            NAME,
            PREFIX,
            Field("tipo_documento", "documentType"),
            Field("tipo_subdocumento", "subDocumentType", FieldType.JSON),
            Field("es_principal", "isDefault", FieldType.FLAG),
            Field("es_electronica", "isElectronic", FieldType.FLAG),
            Field("autoincremento", "autoincrement", FieldType.FLAG),
            Field("siguiente_numero", "nextInvoiceNumber", FieldType.NUMBER),
            Field("numero_maximo", "maxInvoiceNumber", FieldType.NUMBER),
            START_DATE,
            END_DATE,
            STATUS,
        ),
    ),
    Entity("taxes", "impuestos", (NAME, PERCENTAGE, TYPE, STATUS)),
    Entity(
        "retentions",
        "retenciones",
        (
            NAME,
            PERCENTAGE,
            TYPE,
            Field("tipo_retencion_606", "retentionType606"),
            Field("calculado_por", "calculatedBy"),
            DESCRIPTION,
            STATUS,
        ),
    ),
    Entity(
        "terms",
        "terminos_pago",
        (NAME, Field("dias", "days", FieldType.NUMBER), STATUS),
    ),
    Entity(
        "currencies",
        "monedas",
        (
            NAME,
            Field("simbolo", "symbol"),
            Field("tasa_cambio", "exchangeRate", FieldType.NUMBER),
            STATUS,
        ),
        key="code",
    ),
    Entity(
        "users",
        "usuarios",
        (
            NAME,
            Field("apellido", "lastName"),
            EMAIL,
            Field("nombre_usuario", "username"),
            Field("rol", "role", FieldType.JSON),
            Field("cargo", "position"),
            PHONE,
            Field("codigo_telefono", "phoneCode"),
            Field("idioma", "language"),
            Field("permisos", "permissions", FieldType.JSON),
            STATUS,
        ),
    ),
    Entity("cost_centers", "centros_costo", (CODE, NAME, DESCRIPTION, STATUS)),
    Entity(
        "categories",
        "cuentas_contables",
        (
            CODE,
            NAME,
            DESCRIPTION,
            TYPE,
            Field("naturaleza", "nature"),
            Field("uso", "use", FieldType.JSON),
            Field("bloqueada", "blocked", FieldType.FLAG),
            Field("solo_lectura", "readOnly", FieldType.FLAG),
            Field("id_global", "idGlobal"),
            STATUS,
        ),
    ),
    Entity(
        "bank_accounts",
        "cuentas_bancarias",
        (
            NAME,
            NUMBER,
            TYPE,
            DESCRIPTION,
            Field("saldo_inicial", "initialBalance", FieldType.NUMBER),
            Field("fecha_saldo_inicial", "initialBalanceDate", FieldType.DAY),
            STATUS,
        ),
    ),
    Entity(
        "company",
        "empresa",
        (
            NAME,
            Field("nombre_comercial", "tradeName"),
            Field("identificacion", "identification", FieldType.JSON),
            Field("tipo_identificacion", "identificationType"),
            EMAIL,
            PHONE,
            ADDRESS,
            Field("sitio_web", "website"),
            CURRENCY,
            Field("zona_horaria", "timezone"),
            Field("regimen", "regime"),
            Field("sector", "sector"),
            Field("numero_empleados", "employeesNumber", FieldType.NUMBER),
            Field("configuracion", "settings", FieldType.JSON),
        ),
        key=None,
    ),
)

# Master data and documents, ingested by both full and incremental loads.
TRANSACTIONAL_ENTITIES = (
    Entity(
        "contacts",
        "contactos",
        (
            NAME,
            Field("tipo", "type", FieldType.JSON),
            STATUS,
            EMAIL,
            Field("telefono_principal", "phonePrimary"),
            Field("telefono_secundario", "phoneSecondary"),
            Field("celular", "mobile"),
            ADDRESS,
            Field("identificacion", "identificationObject", FieldType.JSON),
            Field("limite_credito", "creditLimit", FieldType.NUMBER),
            PRICE_LIST,
            SELLER,
            TERM,
            CREATED_AT,
            Field("fecha_actualizacion", "updated_at", FieldType.INSTANT),
            Field("uuid", "uuid"),
        ),
        created=CREATED_AT,
    ),
    Entity(
        "items",
        "productos",
        (
            NAME,
            DESCRIPTION,
            Field("referencia", "reference", FieldType.JSON),
            TYPE,
            Field("tipo_item", "itemType"),
            STATUS,
            Field("categoria_id", "itemCategory.id"),
            Field("precio", "price", FieldType.JSON),
            Field("inventario", "inventory", FieldType.JSON),
            Field("impuestos", "tax", FieldType.JSON),
            Field("subitems", "subitems", FieldType.JSON),
        ),
    ),
    Entity(
        "inventory_adjustments",
        "ajustes_inventario",
        (
            DATE,
            NUMBER,
            PREFIX,
            WAREHOUSE,
            COST_CENTER,
            Field("total_costo", "totalCostOnlyAdjustment", FieldType.NUMBER),
            ITEMS,
        ),
        created=DATE,
    ),
    Entity(
        "invoices",
        "facturas_venta",
        (
            Field("numero", "numberTemplate.fullNumber"),
            TEMPLATE,
            CLIENT,
            DATE,
            DUE_DATE,
            STATUS,
            SUBTOTAL,
            Field("subtotal_con_descuento", "subtotalWithDiscount", FieldType.NUMBER),
            DISCOUNT,
            TAX,
            TOTAL,
            TOTAL_PAID,
            BALANCE,
            PAYMENT_METHOD,
            Field("tipo_pago", "paymentType"),
            Field("tipo_ingreso", "incomeType"),
            SELLER,
            WAREHOUSE,
            COST_CENTER,
            PRICE_LIST,
            TERM,
            OBSERVATIONS,
            ITEMS,
            PAYMENTS,
        ),
        created=DATE,
    ),
    Entity(
        "estimates",
        "cotizaciones",
        (
            NUMBER,
            TEMPLATE,
            CLIENT,
            DATE,
            DUE_DATE,
            STATUS,
            CURRENCY,
            TOTAL,
            SELLER,
            WAREHOUSE,
            COST_CENTER,
            PRICE_LIST,
            ANNOTATION,
            ITEMS,
        ),
        created=DATE,
    ),
    Entity(
        "remissions",
        "remisiones",
        (
            NUMBER,
            TEMPLATE,
            CLIENT,
            DATE,
            DUE_DATE,
            STATUS,
            TOTAL,
            SELLER,
            WAREHOUSE,
            COST_CENTER,
            Field("cotizacion_id", "idEstimate"),
            ANNOTATION,
            ITEMS,
        ),
        created=DATE,
    ),
    Entity(
        "credit_notes",
        "notas_credito",
        (
            CLIENT,
            DATE,
            STATUS,
            SUBTOTAL,
            DISCOUNT,
            TAX,
            TOTAL,
            TOTAL_APPLIED,
            Field("facturas_relacionadas", "invoices", FieldType.JSON),
            WAREHOUSE,
            COST_CENTER,
            ANNOTATION,
            ITEMS,
        ),
        created=DATE,
    ),
    Entity(
        "debit_notes",
        "notas_debito",
        (
            CLIENT,
            DATE,
            Field("estado_emision", "emissionStatus"),
            TYPE,
            TOTAL,
            BALANCE,
            TOTAL_APPLIED,
            Field("facturas_compra_relacionadas", "bills", FieldType.JSON),
            Field("categorias", "categories", FieldType.JSON),
            WAREHOUSE,
            COST_CENTER,
            OBSERVATIONS,
        ),
        created=DATE,
    ),
    Entity(
        "bills",
        "facturas_compra",
        (
            PROVIDER,
            DATE,
            DUE_DATE,
            STATUS,
            TOTAL,
            TOTAL_PAID,
            BALANCE,
            PURCHASES,
            Field("retenciones", "retentions", FieldType.JSON),
            PAYMENTS,
            WAREHOUSE,
            COST_CENTER,
            Field(
                "sujeta_proporcionalidad", "subjectToProportionality", FieldType.FLAG
            ),
            OBSERVATIONS,
        ),
        created=DATE,
    ),
    Entity(
        "purchase_orders",
        "ordenes_compra",
        (
            PROVIDER,
            DATE,
            Field("fecha_entrega", "deliveryDate", FieldType.DAY),
            STATUS,
            Field("subtotal", "subTotal", FieldType.NUMBER),
            TOTAL,
            PURCHASES,
            WAREHOUSE,
            COST_CENTER,
            ANNOTATION,
        ),
        created=DATE,
    ),
    Entity(
        "payments",
        "pagos",
        (
            TYPE,
            DATE,
            AMOUNT_PAID,
            STATUS,
            PAYMENT_METHOD,
            CLIENT,
            Field("cuenta_bancaria_id", "bankAccount.id"),
            NUMBER,
            TEMPLATE,
            COST_CENTER,
            Field("facturas_compra_aplicadas", "bills", FieldType.JSON),
            ANNOTATION,
        ),
        created=DATE,
    ),
    Entity(
        "recurring_payments",
        "pagos_recurrentes",
        (
            CLIENT,
            Field("cuenta_id", "account.id"),
            AMOUNT_PAID,
            START_DATE,
            END_DATE,
            Field("repetir_cada", "repeatEvery", FieldType.JSON),
            Field("fechas_editables", "datesEditable", FieldType.FLAG),
            TEMPLATE,
        ),
        created=START_DATE,
    ),
    Entity(
        "journals",
        "comprobantes_contables",
        (
            DATE,
            Field("referencia", "reference"),
            CLIENT,
            TOTAL,
            STATUS,
            OBSERVATIONS,
            Field("asientos", "entries", FieldType.JSON),
        ),
        created=DATE,
    ),
)

ENTITIES = STATIC_ENTITIES + TRANSACTIONAL_ENTITIES
ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
ENTITIES_BY_TABLE = {entity.table: entity for entity in ENTITIES}

# The 17 bronze tables that are cleaned into a silver table of the same name.
MASTER_TABLES = ("contactos", "productos")
DOCUMENT_TABLES = (
    "facturas_venta",
    "cotizaciones",
    "pagos",
    "facturas_compra",
    "ordenes_compra",
    "notas_credito",
    "notas_debito",
)
LOOKUP_CATALOG_TABLES = (
    "categorias_productos",
    "bodegas",
    "centros_costo",
    "impuestos",
    "terminos_pago",
    "retenciones",
    "cuentas_bancarias",
)
CATALOG_TABLES = ("usuarios", *LOOKUP_CATALOG_TABLES)
CLEANED_TABLES = MASTER_TABLES + DOCUMENT_TABLES + CATALOG_TABLES
