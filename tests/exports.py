"""Builders for small test exports. All names, addresses, phone numbers and malformed responses are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre.model.entities import (
    ENTITIES_BY_TABLE,
    CATALOG_TABLES,
    DOCUMENT_TABLES,
    ENTITIES,
    MASTER_TABLES,
    TRANSACTIONAL_ENTITIES,
    FieldType,
)
from cuadre.sources.export import BRONZE_SCHEMAS, CATALOGS_SCHEMA, SYNC_STATE
from cuadre.sources.landing import RESPONSE_SCHEMA
from tests.plain.data import READERS
from tests.plain.values import get_json_path, parse_json

STORED_AT = datetime(2025, 6, 30, 12, tzinfo=UTC)


def fetched_at(run_id, offset=0):
    return STORED_AT + timedelta(days=run_id, seconds=offset, microseconds=123_456)


def make_response(
    entity, body, run_id=1, offset=0, mode="full", status=200, kind="page"
):
    """Build a landing row for an API response. ``body`` is serialised as JSON unless it is a string or None."""
    return {
        "run_id": run_id,
        "entity": entity,
        "kind": kind,
        "start_offset": offset,
        "run_mode": mode,
        "http_status": status,
        "fetched_at": fetched_at(run_id, offset),
        "body": body if isinstance(body, str | None) else json.dumps(body),
    }


def stored(table, record):
    """Build the bronze row that a previous load would have produced from ``record``."""
    raw_json = json.dumps(record)
    typed_columns = {
        spec.column: READERS[spec.kind](get_json_path(parse_json(raw_json), spec.path))
        for spec in ENTITIES_BY_TABLE[table].fields
    }
    return {
        "id": str(record["id"]),
        **typed_columns,
        "datos_originales": raw_json,
        "sincronizado_en": STORED_AT,
    }


def write_export(export_dir, responses=(), **tables):
    """Write the given rows as a Parquet export. Omitted tables are written empty."""
    export_dir = Path(export_dir)
    export_dir.mkdir(parents=True, exist_ok=True)
    catalogs = [
        {"tabla": table, **row}
        for table in CATALOG_TABLES
        for row in tables.get(table, ())
    ]
    files = {
        table: (tables.get(table, ()), BRONZE_SCHEMAS[table])
        for table in (*MASTER_TABLES, *DOCUMENT_TABLES, SYNC_STATE)
    }
    files |= {
        "catalogos": (catalogs, CATALOGS_SCHEMA),
        "api_pages": (responses, RESPONSE_SCHEMA),
    }
    for name, (rows, schema) in files.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


_IDS = ["1", 1, "1", "2", 2, "3", "4", 5, "6"]
_EDGE_CASE_IDS = [
    "01",
    "007",
    "",
    0,
    "9\n",
    "a1",
    "-1",
    "99",
    98,
    "3000000000",
    "9223372036854775808",
    "٣",
    True,
    None,
]
_NUMBERS = [100, "100", 100.0, 18, 2.5, "0.01", 1]
_EDGE_CASE_NUMBERS = [
    *(
        0,
        -7.25,
        " 5 ",
        "1e3",
        "+.5E-1",
        "5.",
        "0.000000005",
        "123456789012.12345678",
        0.0049999996,
        "1e20",
    ),
    *(
        "",
        " ",
        "N/D",
        "1,200",
        "\t5",
        "NaN",
        "٥",
        '"5"',
        True,
        False,
        None,
        [1],
        {"value": 1},
    ),
]
_TEXTS = [
    "Ana Paz",
    "  padded ",
    "",
    " ",
    "\ttab",
    "ÑANDÚ\xa0",
    'say "hi"\\',
    "😀" * 90,
    12,
    True,
    None,
    ["x"],
]
_FLAGS = [
    True,
    False,
    "true",
    "TRUE",
    "SI",
    "sí",
    " yes",
    "off",
    " N ",
    "t",
    "",
    0,
    1,
    2,
    [],
    [0],
    {},
    None,
]
_TIMESTAMPS = [
    "2025-07-01T23:30:00-04:00",
    "2025-07-01 00:00:00",
    "2025-06-29T10:00:00.1234567Z",
    None,
]
_TIMESTAMPS += ["1500-01-01T00:00:00Z"]
_BAD_DATES = [
    "",
    "2025-02-30",
    "2025",
    "2025-7-1",
    " 2025-07-01",
    "0000-01-01",
    "2025-07-01T24:00:00",
    20250701,
]
_MALFORMED_JSON = [
    "",
    "{",
    "[1] junk",
    "18 %",
    "{'id': 1}",
    "null",
    "NaN",
    '[{"id":"1"}]]',
    '[{"id":1}],"x":1',
]
_BAD_BODIES = [
    None,
    "502 Bad Gateway",
    '{"data":[{"id":',
    "<p>busy</p>",
    '[{"id":1}][]',
    '[{"id":1}]}]<p>',
]
_VALUES_BY_PATH = {
    "status": [
        "open",
        "open",
        "closed",
        "closed",
        "billed",
        "unbilled",
        "inactive",
        "void",
        "VOID",
        "",
        None,
    ],
    "type": ["in", "in", "out", "out", "IN", None],
    "name": [
        "Ferretería Sol",
        "ferretería  SOL ",
        "Ferreteria Sol",
        "Ferretería Sole",
        "erretería Sol",
        *_TEXTS,
    ],
    "email": [
        "a@example.test",
        " A@EXAMPLE.test",
        "É@example.test",
        "é@example.test",
        "none",
        *[None] * 9,
    ],
    "phonePrimary": [
        "+1 (809) 555-0100",
        "28095550100",
        "555-0100",
        "",
        "٨٠٩5550100",
        *[None] * 6,
    ],
    "mobile": ["809-555-0100", "809 555 0101", "n/a", *[None] * 6],
    "numberTemplate.fullNumber": [
        f"B01{n:08d}" for n in (1, 2, 5, 99_999, 100_001, 300_000)
    ]
    + [
        " E310000000007 ",
        "E3100000009",
        "b0100000003",
        "B01123",
        "B0100000004\n",
        None,
    ],
}


class EdgeCaseGenerator:
    """Generates random records with edge-case values, sampling from small value pools to force key collisions."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, typical_values, edge_cases=(), edge_case_rate=0.25):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else typical_values
        )

    def id(self):
        return self.one(_IDS, _EDGE_CASE_IDS)

    def number(self):
        return self.one(_NUMBERS, _EDGE_CASE_NUMBERS)

    def day(self):
        days_back = self.one([-3, 0, 0, 1, 3, 4, 7, 30, 31, 60, 61, 90, 91, 200, 400])
        typical_date = date(2025, 6, 30) - timedelta(days_back)
        return self.one(
            [typical_date.isoformat()], [None, None, "0001-01-01", "9999-12-31"], 0.12
        )

    def array(self, make_element):
        items = [
            self.one([make_element()], [None, 7, "stray", []], 0.08)
            for _ in range(self.random.randint(0, 5))
        ]
        return self.one([items], [None, "", 3, {"0": make_element()}], 0.12)

    def element(self, numeric_fields, text_fields):
        return {
            "id": self.id(),
            **{name: self.number() for name in numeric_fields.split()},
            **{
                name: self.one(_VALUES_BY_PATH.get(name, _TEXTS))
                for name in text_fields.split()
            },
        }

    def tax(self):
        tax_fields = {
            "type": self.one(["ITBIS"], ["itbis", None]),
            "deductible": self.one(_FLAGS),
        }
        return self.element("amount percentage", "name status description") | tax_fields

    def line(self):
        discount = self.one(
            [self.number(), {"percentage": self.number()}, {"value": self.number()}]
        )
        return self.element(
            "quantity price total subtotal taxAmount discountAmount debit credit",
            "name type unit reference itemType description discountType idItemRemission observations",
        ) | {"discount": discount, "tax": self.array(self.tax), "Total": 1}

    def link(self):
        fields = self.element(
            "total amount balance",
            "number prefix fullNumber status paymentMethod anotation",
        )
        return fields | {
            "date": self.one([self.day()], _BAD_DATES),
            "dueDate": self.day(),
        }

    def inventory(self):
        return {
            "unit": self.one(_TEXTS),
            "unitCost": self.number(),
            "availableQuantity": self.number(),
        }

    def component(self):
        item = self.element("", "name type status reference description") | {
            "inventory": self.inventory()
        }
        item["id"] = self.one(range(1, 90), _EDGE_CASE_IDS)
        return {
            "quantity": self.one([1, 2, "0.5", None, "N/D", 0]),
            "price": self.number(),
            "item": item,
        }

    def nested(self, entity, path):
        factories = {
            "type": lambda: self.one(
                [
                    ["client"],
                    ["CLIENT", "provider"],
                    "ex-client",
                    {"provider": False},
                    [],
                ]
            ),
            "role": lambda: self.one([{"name": "admin"}, "seller", {}, 2, "null"]),
            "address": lambda: self.element(
                "", "description municipality province country"
            ),
            "identificationObject": lambda: {
                "type": self.one(_TEXTS),
                "number": self.one(
                    [" ", "0000000", None], ["101", " 101 ", 102, "102"]
                ),
            },
            "reference": lambda: self.one([{"reference": self.one(_TEXTS)}, "R1"]),
            "price": lambda: self.array(
                lambda: {"main": self.one(_FLAGS), "price": self.number()}
            ),
            "inventory": self.inventory,
            "currency": lambda: self.element("exchangeRate", "code symbol"),
            "subitems": lambda: self.array(self.component),
            "purchases": lambda: self.one(
                [{"categories": self.array(self.line)}], [self.array(self.line)]
            ),
            "tax": lambda: (
                self.array(self.tax) if entity.table == "productos" else self.number()
            ),
            "discount": self.number,
            "items": lambda: self.array(self.line),
            "entries": lambda: self.array(self.line),
        }
        return factories[path]() if path in factories else self.array(self.link)

    def value(self, entity, spec):
        if spec.kind is FieldType.TEXT:
            return (
                self.id()
                if spec.column.endswith("_id")
                else self.one(_VALUES_BY_PATH.get(spec.path, _TEXTS))
            )
        if spec.kind is FieldType.JSON:
            return self.one([self.nested(entity, spec.path)], [None], 0.1)
        if spec.kind in (FieldType.FLAG, FieldType.INSTANT):
            return self.one(_FLAGS if spec.kind is FieldType.FLAG else _TIMESTAMPS)
        return self.number() if spec.kind is FieldType.NUMBER else self.day()

    def record(self, entity, key):
        record = {self.one(["extra", "ID", "a.b"]): self.one(_FLAGS)}
        for spec in entity.fields:
            root_key, _, nested_key = spec.path.partition(".")
            if nested_key:
                record.setdefault(root_key, {"name": self.one(_TEXTS)})[nested_key] = (
                    self.value(entity, spec)
                )
            else:
                record[root_key] = self.value(entity, spec)
        record.pop(self.one(list(record)))
        return record | {entity.key or "id": key}

    def table(self, table, size):
        rows = [
            stored(table, self.record(ENTITIES_BY_TABLE[table], key))
            for key in [*range(size), "", "007"]
        ]
        json_columns = [
            spec.column
            for spec in ENTITIES_BY_TABLE[table].fields
            if spec.kind is FieldType.JSON
        ]
        for row in self.random.sample(rows, len(rows) // 5):
            row[self.one([*json_columns, "datos_originales"])] = self.one(
                _MALFORMED_JSON
            )
        return rows

    def page(self, entity, size):
        records = [
            self.record(entity, self.one([*_IDS, *range(25, 55)], _EDGE_CASE_IDS))
            for _ in range(size)
        ]
        date_paths = [
            spec.path
            for spec in entity.fields
            if spec.kind in (FieldType.DAY, FieldType.INSTANT)
        ]
        if records and date_paths and self.random.random() < 0.08:
            records[0][self.one(date_paths)] = self.one(_BAD_DATES)
        if records and self.random.random() < 0.04:
            records[-1] = self.one([None, "error", [1]])
        typical_payloads = (
            [records, {"data": records, "results": []}, {"results": records}]
            if entity.key
            else records or [{}]
        )
        body = json.dumps(
            self.one(
                typical_payloads,
                [{"data": None, "results": records}, None, 5, []],
                0.06,
            )
        )
        # Inject duplicate JSON keys; the last occurrence takes precedence.
        return self.one(
            [body.replace('"name":', '"name": "first", "name":', 2)], _BAD_BODIES, 0.05
        )

    def listing(self, entity, run_id, mode):
        page_sizes = self.one(
            [[6], [6], [0], [30, 4], [30], [3, 2], [30, 30, 1]]
            if entity in TRANSACTIONAL_ENTITIES
            else [[3]]
        )
        for index, size in enumerate(page_sizes):
            body = self.page(entity, size)
            status = self.one([200], [503], 0.04)
            offset = 30 * index + self.one([0], [-1, 7, 3_000_000], 0.08)
            page = make_response(
                entity.name,
                body,
                run_id,
                offset,
                self.one([mode], ["FULL", "full"], 0.05),
                status,
            )
            page["fetched_at"] += timedelta(days=self.one([0], [-9, 9]))
            yield from [page] * self.one([1], [0, 2, 3], 0.2)

    def count(self, entity, run_id):
        total = self.one([500, 500, 500, 1, "500", 500.0, 2**63, None])
        body = self.one(
            [{"metadata": {"total": total}}, {"total": total}],
            [{"metadata": None, "total": 1}, "oops"],
        )
        return make_response(
            entity.name,
            body,
            run_id,
            0,
            "incremental",
            self.one([200], [503], 0.1),
            "count",
        )


def write_edge_case_export(export_dir, seed=0, size=40):
    """Write an export of about ``size`` rows per table, with edge cases injected at random throughout."""
    generator = EdgeCaseGenerator(seed)
    tables = {
        table: generator.table(table, size) for table in MASTER_TABLES + DOCUMENT_TABLES
    }
    tables |= {table: generator.table(table, 4) for table in CATALOG_TABLES}
    timestamps = [
        None,
        STORED_AT,
        STORED_AT - timedelta(days=45),
        STORED_AT + timedelta(hours=36),
    ]
    tables[SYNC_STATE] = [
        {
            "id": name,
            "last_full": generator.one(timestamps),
            "last_incr": generator.one(timestamps),
            "updated_at": generator.one(timestamps),
        }
        for name in [
            "retired",
            *(entity.name for entity in ENTITIES if generator.random.random() < 0.8),
        ]
    ]
    responses = [make_response(name, [{"id": 1}]) for name in ("unknown", "Items")]
    for run_id, mode in enumerate(["full", "incremental", "full", "incremental"], 1):
        for entity in ENTITIES if mode == "full" else TRANSACTIONAL_ENTITIES:
            responses += generator.listing(entity, run_id, mode)
            if mode == "incremental":
                responses.append(generator.count(entity, run_id))
    generator.random.shuffle(responses)
    return write_export(export_dir, responses, **tables)
