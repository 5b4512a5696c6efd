"""Type coercion for loosely typed JSON. Unparseable values become null, even in ANSI mode.

Spark's casts are too permissive for accounting data (they accept ``2024`` as a date and strip
tabs around numbers), so each value is validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cuadre.functions import as_column
from cuadre.functions.money import AMOUNT, array_sum
from cuadre.functions.variant import json_path, json_serialize, json_text

_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = rf" *[+-]?{_MANTISSA}(?:[eE](?:\+?\d+|-0*\d{{1,5}}))? *"
# Values that evaluate to 0 but are unsafe to cast: Spark treats a large exponent as overflow even with a
# zero mantissa, and would compute the full power of ten for a very large negative exponent.
_ZERO_OR_UNDERFLOW = (
    rf" *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+|{_MANTISSA}[eE]-0*[1-9]\d{{5,}}) *"
)
_JSON_NUMBER = r"\A[ \t\r\n]*(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)[ \t\r\n]*\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Boolean patterns for top-level record fields and for fields of nested elements.
_RECORD_TRUE = r'(?i)\A"(true|1|yes|si)"\z'
_EMPTY_OR_ZERO = r"\A(false|-?0(\.0+)?|\[\]|\{\})\z"
_ELEMENT_TRUE = r"(?i)\A *(true|t|yes|y|on|1) *\z"
_ELEMENT_FALSE = r"(?i)\A *(false|f|no|n|off|0) *\z"

_SECONDS_PER_DAY = 86_400


def _matches(text: Column | str, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def _cast_matching(
    text: Column | str, pattern: str, data_type: DataType | str
) -> Column:
    # Validating first also avoids the cost of an exception inside the cast for each malformed value.
    return F.when(_matches(text, pattern), as_column(text).try_cast(data_type))


def to_number(text: Column | str) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces, rounding half up to 8 places."""
    return F.coalesce(
        _cast_matching(text, _NUMBER, AMOUNT),
        F.when(_matches(text, _ZERO_OR_UNDERFLOW), 0),
    )


def sum_field(elements: Column, field: str) -> Column:
    """Sum a numeric string field over an array of structs, returning 0 if there are no values."""
    return array_sum(F.transform(elements[field], to_number))


def lenient_number(value: Column | str, path: str = "") -> Column:
    """Coerce a variant to a number, accepting numbers, numeric strings and booleans (true is 1, false is 0)."""
    text = json_text(value, path)
    return F.when(text.isin("true", "false"), json_path(value, path, "int")).otherwise(
        to_number(text)
    )


def parse_json_number(raw_json: Column | str) -> Column:
    """Parse a JSON number literal. Quoted numbers return null."""
    return to_number(F.regexp_extract(raw_json, _JSON_NUMBER, 1))


def integer_id(text: Column | str) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null on invalid input or overflow."""
    return _cast_matching(text, r"\d+", "bigint")


def to_day(text: Column | str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _cast_matching(text, _DATE, "date")


def to_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with seconds. A missing offset means UTC, regardless of session time zone."""
    text_with_offset = F.regexp_replace(text, rf"{_TIME}\z", "$0Z")
    return _cast_matching(text_with_offset, _DATE + _TIME + _UTC_OFFSET, "timestamp")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def lenient_boolean(value: Column | str, path: str = "") -> Column:
    """Coerce a variant to a boolean: strings are true if true/1/yes/si, other values unless false, zero or empty."""
    serialized = json_serialize(value, path)
    return F.when(serialized.startswith('"'), serialized.rlike(_RECORD_TRUE)).otherwise(
        ~serialized.rlike(_EMPTY_OR_ZERO)
    )


def parse_sql_boolean(text: Column) -> Column:
    """Parse a SQL-style boolean string (t, yes, on, 0, ...), returning null if unrecognized."""
    return F.when(text.rlike(_ELEMENT_TRUE), True).when(
        text.rlike(_ELEMENT_FALSE), False
    )


def strict_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false``, returning null for anything else."""
    return F.when(text == "true", True).when(text == "false", False)
