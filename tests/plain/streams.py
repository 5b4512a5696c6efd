"""Expected output of the streaming queries after all pages have been processed."""

from cuadre.model.entities import ENTITIES_BY_TABLE, DOCUMENT_TABLES
from tests.plain.values import (
    add,
    elements,
    group_by,
    integer_id,
    number,
    parse_json,
    get_column_values,
)


def _get_current_rows(data, table):
    return data.merged(table, data.delivered(table))


def stream_bronze_sync(data):
    for table in ENTITIES_BY_TABLE:
        yield from (
            (table, *get_column_values(row, "id estado fecha total sincronizado_en"))
            for row in _get_current_rows(data, table)
        )


def stream_silver_invoice_lines(data):
    for row in _get_current_rows(data, "facturas_venta"):
        for position, line in enumerate(elements(parse_json(row["items"])), 1):
            amounts = (number(line, field) for field in ("quantity", "price", "total"))
            yield row["id"], position, integer_id(line), *amounts, row[
                "sincronizado_en"
            ]


def stream_quotes_by_status(data):
    for status, rows in group_by(
        _get_current_rows(data, "cotizaciones"), lambda row: row["estado"]
    ).items():
        yield status, len(rows), add(row["total"] for row in rows)


def stream_listing_completeness(data):
    for listing in data.listings():
        offsets = {page.start_offset for page in listing.kept}
        missing_page_count = len(set(range(0, max(offsets) + 1, 30)) - offsets)
        if all(page.readable for page in listing.kept):
            state = (
                "complete"
                if listing.end is not None and not missing_page_count
                else "waiting"
            )
        else:
            state = "failed"
        yield listing.run_id, listing.entity, listing.end, len(listing.kept), sum(
            len(page.records) for page in listing.kept
        ), missing_page_count, state


def stream_orphan_watch(data):
    existing_contacts = data.by_id("contactos")
    incoming_contacts = group_by(data.delivered("contactos"), lambda record: record.id)
    for table in DOCUMENT_TABLES:
        for document_id, row in {
            record.id: record.row for record in data.delivered(table)
        }.items():
            contact_id = row.get("cliente_id", row.get("proveedor_id"))
            if contact_id is not None and contact_id not in existing_contacts:
                first_fetched_at = min(
                    (
                        record.page.fetched_at
                        for record in incoming_contacts[contact_id]
                    ),
                    default=None,
                )
                state = "resolved" if first_fetched_at else "orphan"
                yield ENTITIES_BY_TABLE[table].name, document_id, contact_id, row[
                    "sincronizado_en"
                ], first_fetched_at, state
