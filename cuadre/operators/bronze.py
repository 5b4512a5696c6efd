"""Transform raw records into typed bronze rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from cuadre.functions.coerce import lenient_boolean, lenient_number, to_day, to_instant
from cuadre.functions.variant import json_serialize, json_text, read_json
from cuadre.model.entities import (
    JSON_METADATA_KEY,
    RAW_RECORD,
    Entity,
    Field,
    FieldType,
)
from cuadre.operators.listings import get_accepted_records
from cuadre.operators.pages import get_latest_records, select_pages

_READERS = {
    FieldType.TEXT: json_text,
    FieldType.NUMBER: lenient_number,
    FieldType.FLAG: lenient_boolean,
    FieldType.DAY: lambda value, path: to_day(json_text(value, path)),
    FieldType.INSTANT: lambda value, path: to_instant(json_text(value, path)),
    FieldType.JSON: json_serialize,
}


def extract_field(field_type: FieldType, value: Column | str, path: str = "") -> Column:
    """Extract ``path`` from a variant as a bronze column of the given type, or null if it cannot be parsed."""
    return _READERS[field_type](value, path)


@cache
def read_field(field: Field) -> Column:
    """Extract ``field`` from the variant column ``record``, aliased to its bronze column name."""
    value = extract_field(field.kind, "record", field.path)
    return value.alias(field.column, metadata=field.struct_field.metadata or None)


def bronze_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """Project an entity's records to its bronze schema, using the page fetch time as the load timestamp."""
    columns = [read_field(field) for field in (*entity.fields, RAW_RECORD)]
    return records.select("id", *columns, F.col("fetched_at").alias("sincronizado_en"))


def backfill_fields(
    existing: DataFrame, entity: Entity, fields: Sequence[Field]
) -> DataFrame:
    """Conform existing rows to the schema of ``entity``, backfilling ``fields`` from each row's raw record."""
    backfilled = {field.column: read_field(field) for field in fields}
    parsed = existing.select(
        F.struct("*").alias("row"), read_json(RAW_RECORD.column).alias("record")
    )
    columns = [
        backfilled.get(name, F.col("row")[name].alias(name))
        for name in entity.schema.names
    ]
    return parsed.select(*columns).to(entity.schema)


def build_bronze_rows(responses: DataFrame, entity: Entity) -> DataFrame:
    """Build bronze rows from the latest accepted version of each record of an entity."""
    return bronze_rows(
        get_latest_records(get_accepted_records(select_pages(responses, [entity]))),
        entity,
    )


def classify_changes(
    existing: DataFrame, incoming: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return each incoming row's ``id`` and ``change`` (inserted, changed or same), based on ``compare_columns``."""
    values = F.struct(*compare_columns)
    before = existing.select("id", values.alias("before"))
    after = incoming.select("id", values.alias("after"))
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.equal_null("before", "after"), "same")
        .otherwise("changed")
    )
    return after.join(before, "id", "left").select("id", change_type.alias("change"))


def get_nested_columns(df: DataFrame) -> list[str]:
    """Return the names of columns that hold JSON strings or a nested type."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    return [
        field.name
        for field in df.schema
        if field.metadata.get(JSON_METADATA_KEY)
        or isinstance(field.dataType, nested_types)
    ]


def drop_nested_columns(df: DataFrame) -> DataFrame:
    """Drop JSON and nested columns, keeping only scalar columns."""
    return df.drop(*get_nested_columns(df))
