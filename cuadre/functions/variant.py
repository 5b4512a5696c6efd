"""Helpers for reading semi-structured JSON whose schema varies between rows.

Paths are dot-separated and case-sensitive. Reads never raise: they return null if a path segment is
missing, null or not an object, or if the value cannot be cast to the requested type.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.numerals import normalize_json_numbers

# A parsed document is an array whose first element is the value.
_ROOT = "$[0]"

# Cast targets that check a value's top-level type without copying its contents.
ANY_ARRAY = "array<boolean>"
ANY_OBJECT = "struct<>"


def _join_path(root: str, path: str) -> str:
    return f"{root}.{path}" if path else root


def parse_document(text: Column | str) -> Column:
    """Parse a JSON string once for reuse across ``document_value`` calls; return null for invalid JSON."""
    return _parse_column(text) if isinstance(text, str) else _parse_with_sentinel(text)


@cache
def _parse_column(name: str) -> Column:
    return _parse_with_sentinel(F.col(name))


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]`` and validate that the sentinel is the second element.

    Spark's parser stops after the first value, so it would parse "502 Bad Gateway" as a number. Inside the
    array, input that is not exactly one value either fails to parse or shifts the sentinel. The sentinel
    is a hash of the input, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        normalize_json_numbers(text),
        F.lit(","),
        sentinel.cast("string"),
        F.lit("]"),
    )
    parsed = F.array(F.try_parse_json(wrapped))
    return first_match(
        parsed,
        lambda document: F.try_variant_get(document, "$[1]", "bigint") == sentinel,
    )


def document_value(
    document: Column | str, as_type: str = "variant", path: str = ""
) -> Column:
    """Extract the value at ``path`` from a parsed document."""
    return F.try_variant_get(document, _join_path(_ROOT, path), as_type)


def read_json(text: Column | str, as_type: str = "variant", path: str = "") -> Column:
    """Extract the value at ``path`` from a JSON string column."""
    return document_value(parse_document(text), as_type, path)


def struct_type(types_by_path: Mapping[str, str]) -> str:
    """Build the DDL string for a nested struct containing exactly the given dot-separated paths."""
    fields: dict[str, str] = {}
    nested_fields: dict[str, dict[str, str]] = {}
    for path, leaf_type in types_by_path.items():
        segment, _, subpath = path.partition(".")
        if subpath:
            nested_fields.setdefault(segment, {})[subpath] = leaf_type
        else:
            fields[segment] = leaf_type
    fields |= {
        segment: struct_type(child_types)
        for segment, child_types in nested_fields.items()
    }
    return (
        "struct<"
        + ",".join(f"`{name}`:{field_type}" for name, field_type in fields.items())
        + ">"
    )


def text_struct(*paths: str) -> str:
    """Build the DDL string for a struct with a string field at each path."""
    return struct_type(dict.fromkeys(paths, "string"))


def read_object(text: Column | str, *paths: str) -> Column:
    """Read the given paths of a JSON object as a struct of strings; return null for non-objects."""
    return read_json(text, text_struct(*paths))


def read_elements(text: Column | str, *paths: str) -> Column:
    """Read a JSON array as structs of strings. Non-object elements and non-array input become null."""
    return read_json(text, f"array<{text_struct(*paths)}>")


def array_length(text: Column | str) -> Column:
    """Return the length of a JSON array, or 0 for any other input."""
    return F.coalesce(F.array_size(read_json(text, ANY_ARRAY)), F.lit(0))


def json_path(value: Column | str, path: str = "", as_type: str = "variant") -> Column:
    """Extract the value at ``path`` from a variant."""
    return F.try_variant_get(value, _join_path("$", path), as_type)


def json_text(value: Column | str, path: str = "") -> Column:
    """Extract a variant's value at ``path`` as a string. Strings are unquoted; other values are returned as JSON."""
    return json_path(value, path, "string")


def json_serialize(value: Column | str, path: str = "") -> Column:
    """Serialize a variant's value at ``path`` to JSON, mapping JSON null to SQL null."""
    return F.nullif(F.to_json(json_path(value, path) if path else value), F.lit("null"))


def is_object(value: Column | str) -> Column:
    """Check whether a variant is a JSON object. Never returns null."""
    return json_path(value, as_type=ANY_OBJECT).isNotNull()


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type name: null, object, array, string, boolean or number."""
    return (
        F.when(F.is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(json_path(value, as_type=ANY_ARRAY).isNotNull(), "array")
        # Strings are the only scalars that can be cast to binary.
        .when(json_path(value, as_type="binary").isNotNull(), "string")
        .when(json_text(value).isin("true", "false"), "boolean")
        .when(F.isnotnull(value), "number")
    )


def first_match(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null if none does."""
    return F.get(F.filter(array, predicate), 0)


def any_match(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Check whether any element satisfies ``predicate``. Never returns null."""
    return F.coalesce(F.exists(array, predicate), F.lit(False))
