"""Parse raw API responses into records.

A *page* is a response containing up to ``PAGE_SIZE`` records of one entity, starting at an offset. It is
*readable* if its status is 200 and its body is valid JSON. A record counts as *delivered* if it has an id.
*Arrival order* is defined by run, offset and position in the page.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.coerce import to_day, to_instant
from cuadre.functions.money import coalesce_zero
from cuadre.functions.variant import (
    ANY_ARRAY,
    ANY_OBJECT,
    document_value,
    json_text,
    parse_document,
    text_struct,
)
from cuadre.model.entities import ENTITIES, Entity, FieldType

PAGE_SIZE = 30
SINGLETON_ID = "1"
HTTP_OK = 200

LISTING_KEY = ["run_id", "entity"]
PAGE_KEY = [*LISTING_KEY, "start_offset"]
RECORD_KEY = ["entity", "id"]
ARRIVAL_ORDER = ["run_id", "start_offset", "record_pos"]

# Reads a top-level field of a record as a string, regardless of how the record is represented.
FieldReader = Callable[[str], Column]

_DATE_PARSERS = {FieldType.DAY: to_day, FieldType.INSTANT: to_instant}


def _group_entities_by_date_field() -> dict[tuple[str, FieldType], list[str]]:
    entities_by_field = defaultdict(list)
    for entity in ENTITIES:
        for field in entity.fields:
            if field.kind in _DATE_PARSERS:
                entities_by_field[field.path, field.kind].append(entity.name)
    return dict(entities_by_field)


_DATE_FIELDS = _group_entities_by_date_field()
_KEY_FIELDS = sorted({entity.key for entity in ENTITIES if entity.key})


def is_entity(names: Iterable[str]) -> Column:
    """Check whether ``entity`` is one of the given entity names from the model."""
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return F.expr(f"entity IN ({quoted_names})" if quoted_names else "false")


def _is_keyed_by(key: str | None) -> Column:
    return is_entity(entity.name for entity in ENTITIES if entity.key == key)


def select_pages(
    responses: DataFrame,
    entities: Iterable[Entity] = ENTITIES,
    run_mode: str | None = None,
) -> DataFrame:
    """Filter responses to the pages of the given entities, optionally for a single run mode."""
    condition = (F.col("kind") == "page") & is_entity(
        entity.name for entity in entities
    )
    return responses.where(
        condition & (F.col("run_mode") == run_mode) if run_mode else condition
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by page key. This shuffles the bodies, so use it only where duplicates would affect counts."""
    return pages.dropDuplicates(PAGE_KEY)


def _with_envelope(pages: DataFrame) -> DataFrame:
    """Add the parsed body (null if unreadable) and the envelope type, which locates the records in it."""
    document = F.when(F.col("http_status") == HTTP_OK, parse_document("body"))
    return pages.withColumn("document", document).withColumn(
        "envelope", _detect_envelope()
    )


@cache
def _detect_envelope() -> Column:
    def has_type(data_type: str, path: str = "") -> Column:
        return document_value("document", data_type, path).isNotNull()

    return (
        F.when(_is_keyed_by(None), F.when(has_type(ANY_OBJECT), "single"))
        .when(has_type(ANY_ARRAY), "array")
        # "data" takes precedence over "results" even when null. The first check avoids copying an actual array.
        .when(has_type(ANY_ARRAY, "data") | has_type("variant", "data"), "data")
        .otherwise("results")
    )


@cache
def _extract_records(record_type: str) -> Column:
    envelope = F.col("envelope")
    array_type = f"array<{record_type}>"
    return (
        F.when(envelope == "single", F.array(document_value("document", record_type)))
        .when(envelope == "array", document_value("document", array_type))
        .when(envelope == "data", document_value("document", array_type, "data"))
        .when(envelope == "results", document_value("document", array_type, "results"))
    )


def extract_record_id(read_field: FieldReader) -> Column:
    """Return a record's key as a string, so that 5 and "5" match, or null if it has none."""
    record_id = F.when(_is_keyed_by(None), SINGLETON_ID)
    for path in _KEY_FIELDS:
        if path != "id":
            record_id = record_id.when(_is_keyed_by(path), read_field(path))
    return record_id.otherwise(read_field("id"))


def has_bad_date(read_field: FieldReader) -> Column:
    """Check whether any date or timestamp field of the record's entity has an unparseable value."""

    def has_invalid_value(field_type: FieldType) -> Column:
        values = [
            F.when(is_entity(names), read_field(path))
            for (path, kind), names in _DATE_FIELDS.items()
            if kind is field_type
        ]
        return F.exists(
            F.array(values),
            lambda value: value.isNotNull() & _DATE_PARSERS[field_type](value).isNull(),
        )

    return has_invalid_value(FieldType.DAY) | has_invalid_value(FieldType.INSTANT)


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with a non-200 status or a body that is not valid JSON."""
    return pages.where(
        (F.col("http_status") != HTTP_OK) | parse_document("body").isNull()
    )


def explode_records(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode pages into one row per record, with its 1-based ``record_pos``, ``id`` and ``record`` variant."""
    columns = [*PAGE_KEY, "fetched_at", "envelope", *carry]
    records_df = _with_envelope(pages).select(
        *columns,
        F.posexplode(_extract_records("variant")).alias("record_pos", "record"),
    )
    return records_df.withColumns(
        {
            "record_pos": F.col("record_pos") + 1,
            "id": extract_record_id(lambda path: json_text("record", path)),
        }
    )


def delivered_records(pages: DataFrame) -> DataFrame:
    """Return the rows of ``explode_records`` that have an id."""
    return explode_records(pages).where("id IS NOT NULL")


def delivered_ids(pages: DataFrame) -> DataFrame:
    """Return the page key and ``id`` of each delivered record, counting duplicate pages once."""
    ids = F.transform(
        _extract_records(text_struct(*_KEY_FIELDS)),
        lambda record: extract_record_id(record.getField),
    )
    ids_by_page_df = (
        _with_envelope(pages).select(*PAGE_KEY, ids.alias("ids")).distinct()
    )
    return ids_by_page_df.select(*PAGE_KEY, F.explode_outer("ids").alias("id")).where(
        "id IS NOT NULL"
    )


def page_sizes(pages: DataFrame) -> DataFrame:
    """Return the ``readable`` flag and the number of ``records`` for each page row."""
    return _with_envelope(pages).select(
        *PAGE_KEY,
        F.isnotnull("document").alias("readable"),
        coalesce_zero(F.array_size(_extract_records("boolean"))).alias("records"),
    )


def page_summaries(pages: DataFrame) -> DataFrame:
    """Return the ``records`` and ``delivered`` counts and the first error (``fault``) for each page row.

    Only the key and date fields are parsed, and the body is dropped in the scan stage.
    """
    record_schema = text_struct(*_KEY_FIELDS, *(path for path, _ in _DATE_FIELDS))
    parsed_df = _with_envelope(pages).withColumn(
        "listed", _extract_records(record_schema)
    )
    return parsed_df.withColumn("keyed", _filter_records_with_id()).select(
        *PAGE_KEY,
        "fetched_at",
        coalesce_zero(F.array_size("listed")).alias("records"),
        coalesce_zero(F.array_size("keyed")).alias("delivered"),
        _classify_page_error().alias("fault"),
    )


@cache
def _filter_records_with_id() -> Column:
    return F.filter(
        "listed", lambda record: extract_record_id(record.getField).isNotNull()
    )


@cache
def _classify_page_error() -> Column:
    return (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.isnull("document"), "bad_body")
        .when(F.exists("listed", F.isnull), "not_object")
        .when(
            F.exists("keyed", lambda record: has_bad_date(record.getField)), "bad_date"
        )
    )


def get_latest_records(
    records_df: DataFrame, payload_columns: Sequence[str] = ("fetched_at", "record")
) -> DataFrame:
    """Return the ``arrival`` and ``payload_columns`` of the latest record per entity and id, by arrival order.

    Partial aggregation keeps one candidate per id in each task before the shuffle, so heavily duplicated ids
    do not cause skew. Duplicate pages do not affect the result. Also supports streaming DataFrames.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    latest_record = F.max_by(
        F.struct(arrival.alias("arrival"), *payload_columns), arrival
    )
    return (
        records_df.groupBy(*RECORD_KEY)
        .agg(latest_record.alias("newest"))
        .select(*RECORD_KEY, "newest.*")
    )
