"""Reference implementations of API page parsing, listing validation and bronze loads."""

from collections import Counter
from datetime import timedelta

from cuadre.model.entities import (
    ENTITIES_BY_NAME,
    ENTITIES_BY_TABLE,
    CLEANED_TABLES,
    ENTITIES,
    STATIC_ENTITIES,
    TRANSACTIONAL_ENTITIES,
    FieldType,
)
from tests.plain.data import READERS
from tests.plain.values import (
    add,
    get_json_path,
    dump,
    elements,
    group_by,
    is_number,
    parse_json,
    get_column_values,
    text,
)

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}
CATALOG_BOOLEAN_COLUMNS = "principal es_principal solo_lectura"
CATALOG_NUMERIC_COLUMNS = (
    "porcentaje dias tasa_cambio saldo_inicial siguiente_numero numero_empleados"
)


def _first_non_null(values):
    return next((value for value in values if value is not None), None)


def unwrap_pages(data):
    for page in data.pages:
        for record in page.records:
            field_count = len(record.value) if isinstance(record.value, dict) else None
            record_key = (page.run_id, page.entity, page.start_offset, record.position)
            yield *record_key, page.envelope, record.id, field_count, dump(record.value)


def listing_status(data):
    for listing in data.listings():
        yield listing.run_id, listing.entity, len(listing.pages), listing.end, len(
            listing.kept
        ), listing.status, len(listing.accepted)


def run_summary(data):
    for run_id, listings in group_by(
        data.listings(), lambda listing: listing.run_id
    ).items():
        pages, in_range_pages = (
            [page for listing in listings for page in getattr(listing, attr)]
            for attr in ("pages", "kept")
        )
        issue_counts = sum(listing.status != "ok" for listing in listings), sum(
            listing.end is None for listing in listings
        )
        accepted_count = sum(len(listing.accepted) for listing in listings)
        finished_at = max(page.fetched_at for page in in_range_pages)
        yield run_id, len(listings), *issue_counts, len(pages), len(pages) - len(
            in_range_pages
        ), accepted_count, finished_at


def bronze_mapping_drift(data):
    for table in CLEANED_TABLES:
        mismatch_counts = []
        for row in data[table]:
            record, fields = (
                parse_json(row["datos_originales"]),
                ENTITIES_BY_TABLE[table].fields,
            )
            row = row | {
                spec.column: READERS[spec.kind](parse_json(row[spec.column]))
                for spec in fields
                if spec.kind is FieldType.JSON
            }
            mismatch_counts.append(
                sum(
                    row[spec.column]
                    != READERS[spec.kind](get_json_path(record, spec.path))
                    for spec in fields
                )
            )
        yield table, len(mismatch_counts), sum(map(bool, mismatch_counts)), sum(
            mismatch_counts
        )


def rejected_records(data):
    for listing in data.listings():
        for page in listing.pages:
            page_key = (page.run_id, page.entity, page.start_offset)
            if not page.readable:
                yield *page_key, 0, None, "unreadable_page"
            for record in page.records:
                reasons = {
                    "stray": listing.end is not None
                    and page.start_offset > listing.end,
                    "not_object": not isinstance(record.value, dict),
                    "no_id": record.id is None,
                    "bad_date": record.bad_date,
                    "broken_listing": listing.status != "ok",
                }
                if any(reasons.values()):
                    yield *page_key, record.position, record.id, next(
                        filter(reasons.get, reasons)
                    )


def duplicate_key_audit(data):
    for listing in data.listings():
        records = [record for page in listing.pages for record in page.delivered]
        for record_id, occurrences in group_by(
            records, lambda record: record.id
        ).items():
            offset_counts = Counter(record.page.start_offset for record in occurrences)
            if len(occurrences) > 1:
                page_stats = (
                    len(offset_counts),
                    min(offset_counts),
                    max(offset_counts),
                    max(offset_counts.values()) > 1,
                )
                yield listing.run_id, listing.entity, record_id, len(
                    occurrences
                ), *page_stats


def bronze_column_profile(data):
    for entity in ENTITIES:
        records = data.delivered(entity.table)
        for spec in entity.fields:
            present_count = sum(
                get_json_path(record.value, spec.path) is not None for record in records
            )
            values = [
                record.row[spec.column]
                for record in records
                if record.row[spec.column] is not None
            ]
            true_count = sum(values) if spec.kind is FieldType.FLAG else None
            total = add(values) if spec.kind is FieldType.NUMBER and values else None
            yield entity.table, spec.column, len(records), present_count, len(
                values
            ), true_count, total


def field_drift_census(data):
    for entity in ENTITIES:
        mapped_fields = {
            entity.key,
            *(spec.path.split(".")[0] for spec in entity.fields),
        }
        observed_fields = [
            (name, JSON_TYPES.get(type(value), "number"), record.page.run_id)
            for record in data.delivered(entity.table)
            for name, value in record.value.items()
        ]
        for (name, json_type), occurrences in group_by(
            observed_fields, lambda entry: entry[:2]
        ).items():
            yield entity.name, name, json_type, len(occurrences), min(occurrences)[
                2
            ], max(occurrences)[2], name in mapped_fields


def sync_plan(data):
    mode = "incremental" if data["facturas_venta"] else "full"
    last_fetched_at = max(
        (row["fetched_at"] for row in data["api_pages"]), default=None
    )
    for entity in TRANSACTIONAL_ENTITIES:
        state = data.by_id("sync_metadata").get(entity.name, {})
        watermark = _first_non_null(
            [
                *get_column_values(state, "last_incr last_full"),
                last_fetched_at and last_fetched_at - timedelta(hours=8),
            ]
        )
        count_responses = [
            row
            for row in data["api_pages"]
            if get_column_values(row, "kind entity") == ("count", entity.name)
        ]
        latest_response = max(
            count_responses,
            key=lambda row: get_column_values(row, "run_id start_offset"),
            default={},
        )
        body = (
            parse_json(latest_response["body"])
            if latest_response.get("http_status") == 200
            else None
        )
        raw_total = get_json_path(
            body,
            (
                "metadata.total"
                if isinstance(body, dict) and "metadata" in body
                else "total"
            ),
        )
        source_count = (
            raw_total
            if is_number(raw_total)
            and isinstance(raw_total, int)
            and -(2**63) <= raw_total < 2**63
            else None
        )
        local_count = len(data[entity.table])
        skipped = (
            mode == "incremental"
            and source_count is not None
            and source_count <= local_count
        )
        yield entity.name, mode, watermark and watermark.date(), source_count, local_count, skipped


def sync_state_advance(data):
    existing_state = data.by_id("sync_metadata")
    for entity_name in {*existing_state, *ENTITIES_BY_NAME}:
        timestamps = {}
        for mode, column in (("full", "last_full"), ("incremental", "last_incr")):
            valid_listings = [
                listing
                for listing in data.listings(mode)
                if listing.entity == entity_name and listing.status == "ok"
            ]
            if valid_listings:
                timestamps[column] = max(
                    page.fetched_at
                    for page in max(
                        valid_listings, key=lambda listing: listing.run_id
                    ).kept
                )
        if timestamps:
            timestamps["updated_at"] = max(timestamps.values())
        yield entity_name, *get_column_values(
            existing_state.get(entity_name, {}) | timestamps,
            "last_full last_incr updated_at",
        )


def _compute_load_metrics(data, entity, mode, records):
    listings = [
        listing for listing in data.listings(mode) if listing.entity == entity.name
    ]
    latest_listing = max(listings, key=lambda listing: listing.run_id, default=None)
    status = (
        "NO_DATA"
        if latest_listing is None
        else "OK" if latest_listing.status == "ok" else "ERROR"
    )
    incoming_ids = {record.id for record in records}
    existing_ids = set(data.by_id(entity.table))
    return (
        status,
        len(records),
        len(incoming_ids - existing_ids),
        len(incoming_ids & existing_ids),
        len(incoming_ids | existing_ids),
    )


def bronze_backfill(data):
    for entity in ENTITIES:
        yield entity.name, entity.table, *_compute_load_metrics(
            data, entity, "full", data.accepted(entity.table, "full")
        )


def _get_creation_date(row):
    return (
        row["fecha_creacion"].date()
        if row.get("fecha_creacion")
        else _first_non_null(get_column_values(row, "fecha fecha_inicio"))
    )


def bronze_incremental_sync(data):
    if not data["facturas_venta"]:
        yield from (
            (entity_name, table, "full", *metrics)
            for entity_name, table, *metrics in bronze_backfill(data)
        )
        return
    for entity_name, mode, watermark, _, local_count, skipped in sync_plan(data):
        entity = ENTITIES_BY_NAME[entity_name]
        records = [
            record
            for record in data.accepted(entity.table, mode)
            if (_get_creation_date(record.row) or watermark) >= watermark
        ]
        metrics = (
            ("SKIPPED", 0, 0, 0, local_count)
            if skipped
            else _compute_load_metrics(data, entity, mode, records)
        )
        yield entity_name, entity.table, mode, *metrics


def upsert_facturas_venta(data):
    columns = """id numero plantilla_numeracion_id cliente_id fecha fecha_vencimiento estado subtotal
        subtotal_con_descuento total total_pagado saldo metodo_pago tipo_pago tipo_ingreso vendedor_id
        bodega_id centro_costo_id lista_precio_id termino_pago_id observaciones"""
    for row in data.merged("facturas_venta", data.accepted("facturas_venta")):
        yield *get_column_values(row, columns), len(
            elements(parse_json(row["items"]))
        ), row["sincronizado_en"]


def upsert_contactos(data):
    columns = """id nombre estado correo telefono_principal telefono_secundario celular limite_credito
        lista_precio_id vendedor_id termino_pago_id fecha_creacion fecha_actualizacion uuid"""
    existing = data.by_id("contactos")
    landed = data.landed("contactos")
    for contact_id, row in (existing | landed).items():
        if contact_id in existing and contact_id in landed:
            change_type = (
                "same"
                if get_column_values(row, columns)
                == get_column_values(existing[contact_id], columns)
                else "changed"
            )
        else:
            change_type = "inserted" if contact_id in landed else "untouched"
        yield *get_column_values(row, columns), row["sincronizado_en"], change_type


def bronze_add_columns(data):
    for table in ("facturas_venta", "cotizaciones", "pagos"):
        for row in data.merged(table, data.accepted(table)):
            record = parse_json(row["datos_originales"])
            exchange_rate = (
                READERS[FieldType.NUMBER](
                    get_json_path(record, "currency.exchangeRate")
                )
                if table == "cotizaciones"
                else None
            )
            account_name = (
                text(record, "bankAccount.name") if table == "pagos" else None
            )
            custom_field_count = len(elements(record, "customFields"))
            yield table, row["id"], text(
                record, "client.name"
            ), exchange_rate, account_name, custom_field_count, row["sincronizado_en"]


def load_catalogs(data):
    for entity in STATIC_ENTITIES:
        for row in data.merged(entity.table, data.accepted(entity.table)):
            coalesced_values = _first_non_null(
                get_column_values(row, CATALOG_BOOLEAN_COLUMNS)
            ), _first_non_null(get_column_values(row, CATALOG_NUMERIC_COLUMNS))
            yield entity.table, *get_column_values(
                row, "id nombre estado"
            ), *coalesced_values, row["sincronizado_en"]


def load_bronze_only_documents(data):
    for table in (
        "remisiones",
        "comprobantes_contables",
        "ajustes_inventario",
        "pagos_recurrentes",
    ):
        summary_columns = (
            "fecha_inicio estado monto"
            if table == "pagos_recurrentes"
            else "fecha estado total"
        )
        columns = f"id numero cliente_id bodega_id cotizacion_id {summary_columns} fecha_fin fechas_editables"
        for row in data.landed(table).values():
            lines = elements(
                parse_json(_first_non_null(get_column_values(row, "items asientos")))
            )
            yield table, *get_column_values(row, columns), len(lines), row[
                "sincronizado_en"
            ]


def invoice_status_history(data):
    snapshots = data["facturas_venta"] + [
        record.row for record in data.accepted("facturas_venta")
    ]
    for invoice_id, rows in group_by(snapshots, lambda row: row["id"]).items():
        versions = []
        for row in rows:
            if (
                not versions
                or get_column_values(row, "estado total saldo") != versions[-1][:3]
            ):
                versions.append(
                    get_column_values(row, "estado total saldo sincronizado_en")
                )
        end_timestamps = [version[3] for version in versions[1:]] + [None]
        for version_no, (version, valid_to) in enumerate(
            zip(versions, end_timestamps), 1
        ):
            yield invoice_id, version_no, *version, valid_to
