"""Load an export into memory and parse each API page into records."""

from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

from cuadre.model.entities import (
    ENTITIES_BY_NAME,
    ENTITIES_BY_TABLE,
    CATALOG_TABLES,
    FieldType,
)
from tests.plain.values import (
    INVALID_JSON,
    get_json_path,
    column_number,
    day,
    dump,
    elements,
    flag,
    group_by,
    instant,
    parse_json,
    text,
)

READERS = {
    FieldType.TEXT: text,
    FieldType.NUMBER: column_number,
    FieldType.FLAG: flag,
    FieldType.DAY: day,
    FieldType.INSTANT: instant,
    FieldType.JSON: lambda value: None if value is None else dump(value),
}


@dataclass
class Record:
    page: SimpleNamespace = field(repr=False)
    position: int
    value: object

    @property
    def entity(self):
        return ENTITIES_BY_NAME[self.page.entity]

    @property
    def id(self):
        return text(self.value, self.entity.key) if self.entity.key else "1"

    @cached_property
    def row(self):
        typed_values = {
            spec.column: READERS[spec.kind](get_json_path(self.value, spec.path))
            for spec in self.entity.fields
        }
        return {
            "id": self.id,
            **typed_values,
            "datos_originales": dump(self.value),
            "sincronizado_en": self.page.fetched_at,
        }

    @property
    def bad_date(self):
        date_fields = [
            spec
            for spec in self.entity.fields
            if spec.kind in (FieldType.DAY, FieldType.INSTANT)
        ]
        return any(
            get_json_path(self.value, spec.path) is not None
            and self.row[spec.column] is None
            for spec in date_fields
        )


def _parse_page(response):
    page = SimpleNamespace(**response)
    body = (
        parse_json(page.body, INVALID_JSON) if page.http_status == 200 else INVALID_JSON
    )
    page.readable = body is not INVALID_JSON
    if page.entity == "company":
        page.envelope, values = "single", [body] if isinstance(body, dict) else []
    elif isinstance(body, dict):
        page.envelope = "data" if "data" in body else "results"
        values = elements(body, page.envelope)
    else:
        page.envelope, values = "array", elements(body)
    page.records = [
        Record(page, position, value) for position, value in enumerate(values, 1)
    ]
    page.delivered = [record for record in page.records if record.id is not None]
    return page


def _build_listing(pages):
    last_page_offset = next(
        (page.start_offset for page in pages if len(page.records) < 30), None
    )
    in_range_pages = [
        page
        for page in pages
        if last_page_offset is None or page.start_offset <= last_page_offset
    ]
    errors = {
        "http_error": any(page.http_status != 200 for page in in_range_pages),
        "bad_body": any(not page.readable for page in in_range_pages),
        "not_object": any(
            not isinstance(record.value, dict)
            for page in in_range_pages
            for record in page.records
        ),
        "bad_date": any(
            record.bad_date for page in in_range_pages for record in page.delivered
        ),
    }
    status = next((error for error, detected in errors.items() if detected), "ok")
    accepted = (
        [record for page in in_range_pages for record in page.delivered]
        if status == "ok"
        else []
    )
    return SimpleNamespace(
        run_id=pages[0].run_id,
        entity=pages[0].entity,
        pages=pages,
        end=last_page_offset,
        kept=in_range_pages,
        status=status,
        accepted=accepted,
    )


class ReferenceData:
    """In-memory view of an export. ``data[table]`` returns a list of dicts; records are in arrival order."""

    def __init__(self, path):
        self.path = str(path)
        self._tables, self._listings = {}, {}

    def __getitem__(self, table):
        if table in CATALOG_TABLES:
            columns = ENTITIES_BY_TABLE[table].schema.names
            return [
                {name: row[name] for name in columns}
                for row in self["catalogos"]
                if row["tabla"] == table
            ]
        if table not in self._tables:
            file_path = Path(self.path, f"{table}.parquet")
            self._tables[table] = (
                pq.read_table(file_path).to_pylist() if file_path.exists() else []
            )
        return self._tables[table]

    def by_id(self, table):
        return {row["id"]: row for row in self[table]}

    @cached_property
    def pages(self):
        rows = [
            row
            for row in self["api_pages"]
            if row["kind"] == "page" and row["entity"] in ENTITIES_BY_NAME
        ]
        deduplicated = {
            (row["run_id"], row["start_offset"], row["entity"]): row for row in rows
        }
        return [_parse_page(deduplicated[key]) for key in sorted(deduplicated)]

    def listings(self, mode=None):
        if mode not in self._listings:
            pages = [page for page in self.pages if mode in (None, page.run_mode)]
            self._listings[mode] = list(
                map(
                    _build_listing,
                    group_by(pages, lambda p: (p.run_id, p.entity)).values(),
                )
            )
        return self._listings[mode]

    def delivered(self, table):
        return [
            record
            for page in self.pages
            if page.entity == ENTITIES_BY_TABLE[table].name
            for record in page.delivered
        ]

    def accepted(self, table, mode=None):
        entity_name = ENTITIES_BY_TABLE[table].name
        return [
            record
            for listing in self.listings(mode)
            if listing.entity == entity_name
            for record in listing.accepted
        ]

    def landed(self, table):
        return {record.id: record.row for record in self.accepted(table)}

    def merged(self, table, records):
        return list(
            (self.by_id(table) | {record.id: record.row for record in records}).values()
        )
