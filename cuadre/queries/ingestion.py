"""Queries that profile landed responses and load them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.analytics import profiling
from cuadre.analytics.history import build_version_history
from cuadre.frames import project, union_with_label, passthrough_columns
from cuadre.functions.variant import array_length, json_path
from cuadre.model.entities import (
    ENTITIES_BY_NAME,
    ENTITIES_BY_TABLE,
    CLEANED_TABLES,
    STATIC_ENTITIES,
    TRANSACTIONAL_ENTITIES,
    Field,
    FieldType,
)
from cuadre.operators import listings
from cuadre.operators.bronze import (
    classify_changes,
    drop_nested_columns,
    build_bronze_rows,
)
from cuadre.operators.pages import (
    LISTING_KEY,
    PAGE_KEY,
    deduplicate_pages,
    select_pages,
    explode_records,
)
from cuadre.operators.sync import plan_sync
from cuadre.plans import load
from cuadre.queries import read_bronze_tables, create_temp_warehouse
from cuadre.session import map_concurrently
from cuadre.sources.export import SYNC_STATE, Export
from cuadre.sources.landing import land_responses, read_responses
from cuadre.sources.scratch import materialize, create_scratch_folder

# Representative flag and amount columns for the static tables that have them.
_CATALOG_SUMMARY_COLUMNS = {
    "listas_precio": {"flag": "principal"},
    "bodegas": {"flag": "es_principal"},
    "plantillas_numeracion": {"flag": "es_principal", "amount": "siguiente_numero"},
    "impuestos": {"amount": "porcentaje"},
    "retenciones": {"amount": "porcentaje"},
    "terminos_pago": {"amount": "dias"},
    "monedas": {"amount": "tasa_cambio"},
    "cuentas_contables": {"flag": "solo_lectura"},
    "cuentas_bancarias": {"amount": "saldo_inicial"},
    "empresa": {"amount": "numero_empleados"},
}

# Fields that the source has always sent but that the model leaves unmapped, by table.
_LATE_DOCUMENT_FIELDS = (
    Field("cliente_nombre", "client.name"),
    Field("campos_adicionales", "customFields", FieldType.JSON),
)
_LATE_FIELDS = {
    "facturas_venta": _LATE_DOCUMENT_FIELDS,
    "cotizaciones": (
        *_LATE_DOCUMENT_FIELDS,
        Field("tasa_cambio", "currency.exchangeRate", FieldType.NUMBER),
    ),
    "pagos": (
        *_LATE_DOCUMENT_FIELDS,
        Field("cuenta_bancaria_nombre", "bankAccount.name"),
    ),
}


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages as JSON Lines, read them back and explode each parseable page into one row per record."""
    landing_dir = create_scratch_folder(spark).child("landing")
    land_responses(select_pages(Export(spark, data_dir).responses), landing_dir)
    return project(
        explode_records(deduplicate_pages(read_responses(spark, landing_dir))),
        **passthrough_columns(*PAGE_KEY, "record_pos", "envelope", "id"),
        field_count=F.array_size(
            F.map_keys(json_path("record", as_type="map<string,boolean>"))
        ),
        record=F.to_json("record"),
    )


def listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pagination end offset, load eligibility and accepted records per run and entity."""
    report = listings.build_listing_report(
        select_pages(Export(spark, data_dir).responses)
    )
    return report.select(
        *LISTING_KEY, "pages", "end_offset", "kept_pages", "status", "accepted"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed listings and accepted records per extraction run."""
    return profiling.run_summary(select_pages(Export(spark, data_dir).responses))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and return each rejected page and record with its rejection reason."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    return load.quarantine(warehouse, export.responses).drop("raw")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each listing."""
    return listings.find_duplicate_ids(select_pages(Export(spark, data_dir).responses))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each mapped column is present in the landed records and how often it can be parsed."""
    return profiling.profile_columns(select_pages(Export(spark, data_dir).responses))


def field_drift_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's top-level source fields, their JSON types and whether bronze maps them."""
    return profiling.profile_fields(select_pages(Export(spark, data_dir).responses))


def bronze_mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table, the stored rows and values that differ from the current mapping of their raw records."""
    bronze = read_bronze_tables(spark, data_dir)
    drift = map_concurrently(
        spark,
        lambda table: profiling.detect_mapping_drift(
            bronze[table], ENTITIES_BY_TABLE[table]
        ),
        CLEANED_TABLES,
    )
    return profiling.summarize_drift(drift)


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next incremental sync for each transactional entity."""
    export = Export(spark, data_dir)
    return plan_sync(export, export[SYNC_STATE], export.responses)


def sync_state_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sync state that results from loading all landed runs."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    return load.advance_sync_state(warehouse, export.responses)


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all 27 bronze tables from the full runs and return a load report per entity."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    return load.backfill(warehouse, export.responses).report.drop("sync_mode")


def bronze_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental runs of changed entities and return a load report per entity."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    return load.incremental_sync(warehouse, export.responses).report


def upsert_facturas_venta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed invoices into bronze and return the table's scalar columns and line counts."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    entity = ENTITIES_BY_NAME["invoices"]
    load.load_entities(warehouse, export.responses, [entity])
    merged = warehouse.bronze[entity.table]
    *scalar_columns, loaded_at_column = drop_nested_columns(merged).columns
    return merged.select(
        *scalar_columns, array_length("items").alias("num_items"), loaded_at_column
    )


def upsert_contactos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed contacts into bronze and return each row's scalar columns and change type."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    entity = ENTITIES_BY_NAME["contacts"]
    updates = materialize(build_bronze_rows(export.responses, entity))
    merged = load.upsert_rows(warehouse.bronze, entity.table, updates)
    compare_columns = [
        field.column for field in entity.fields if field.kind is not FieldType.JSON
    ]
    changes = classify_changes(export[entity.table], updates, compare_columns)
    return (
        drop_nested_columns(merged)
        .join(changes, "id", "left")
        .fillna({"change": "untouched"})
    )


def bronze_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the invoice, quote and payment schemas and return the added columns.

    The new columns are backfilled from the stored raw records before the landed records are loaded.
    """
    export, warehouse = create_temp_warehouse(spark, data_dir)
    map_concurrently(
        spark,
        lambda table: load.add_fields(warehouse.bronze, table, _LATE_FIELDS[table]),
        _LATE_FIELDS,
    )
    load.load_entities(
        warehouse,
        export.responses,
        [ENTITIES_BY_TABLE[table] for table in _LATE_FIELDS],
    )
    return project(
        union_with_label({table: warehouse.bronze[table] for table in _LATE_FIELDS}),
        **passthrough_columns(
            "tabla", "id", "cliente_nombre", "tasa_cambio", "cuenta_bancaria_nombre"
        ),
        num_campos=array_length("campos_adicionales"),
        sincronizado_en="sincronizado_en",
    )


def load_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 14 static entities and return each row's name, status and representative flag and amount."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    load.load_entities(warehouse, export.responses, STATIC_ENTITIES)
    tables = {}
    for entity in STATIC_ENTITIES:
        df = warehouse.bronze[entity.table]
        common_columns = [
            name
            for name in ("id", "nombre", "estado", "sincronizado_en")
            if name in df.columns
        ]
        tables[entity.table] = project(
            df,
            **passthrough_columns(*common_columns),
            **_CATALOG_SUMMARY_COLUMNS.get(entity.table, {}),
        )
    return union_with_label(tables).select(
        "tabla", "id", "nombre", "estado", "flag", "amount", "sincronizado_en"
    )


def load_bronze_only_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four document types that have no silver table and return their main columns."""
    export, warehouse = create_temp_warehouse(spark, data_dir)
    entities = [
        entity
        for entity in TRANSACTIONAL_ENTITIES
        if entity.table not in CLEANED_TABLES
    ]
    load.load_entities(warehouse, export.responses, entities)
    tables = {entity.table: warehouse.bronze[entity.table] for entity in entities}
    return project(
        union_with_label(tables),
        **passthrough_columns(
            "tabla", "id", "numero", "cliente_id", "bodega_id", "cotizacion_id"
        ),
        fecha=F.coalesce("fecha", "fecha_inicio"),
        estado="estado",
        total=F.coalesce("total", "monto"),
        **passthrough_columns("fecha_fin", "fechas_editables"),
        detail_count=array_length(F.coalesce("items", "asientos")),
        sincronizado_en="sincronizado_en",
    )


def invoice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per version of each invoice's status, total and balance, with its validity interval."""
    export = Export(spark, data_dir)
    entity = ENTITIES_BY_NAME["invoices"]
    records = listings.get_accepted_records(select_pages(export.responses, [entity]))
    return build_version_history(
        export[entity.table], records, entity, ["estado", "total", "saldo"]
    )
