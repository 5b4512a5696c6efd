"""Plain-Python helpers for parsing and casting individual JSON values."""

import decimal
import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

decimal.getcontext().prec = 100

INVALID_JSON = object()
CENT = Decimal("0.01")


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(raw_json, default=None):
    try:
        return json.loads(
            raw_json, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        return default


def dump(value):
    """Serialize a value to compact JSON with sorted keys and no trailing zeros."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    if isinstance(value, Decimal):
        return f"{value.normalize() + 0:f}"
    return json.dumps(value, ensure_ascii=False)


def get_json_path(value, path=""):
    for key in filter(None, path.split(".")):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def elements(value, path=""):
    value = get_json_path(value, path)
    return value if isinstance(value, list) else []


def text(value, path=""):
    value = get_json_path(value, path)
    return value if value is None or isinstance(value, str) else dump(value)


def filled(value, path=""):
    return text(value, path) or None


def trim(value):
    return value and value.strip(" ")


def is_number(value):
    return isinstance(value, int | Decimal) and not isinstance(value, bool)


def number(value, path=""):
    value = get_json_path(value, path)
    if isinstance(value, str) and re.fullmatch(
        r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *", value
    ):
        value = Decimal(value)
    if not is_number(value) or abs(value) >= 10**20:
        return None
    rounded = Decimal(value).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**20 else None


def bare_number(value):
    return number(value) if is_number(value) else None


def column_number(value):
    return Decimal(value) if isinstance(value, bool) else number(value)


def integer_id(value, path="id"):
    digits = text(value, path) or ""
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and int(digits) < 2**63
        else None
    )


def named_id(element):
    """Return the element's integer ID as a string join key, or None if it is missing or invalid."""
    return None if integer_id(element) is None else str(integer_id(element))


def flag(value):
    if isinstance(value, str):
        return value.lower() in {"true", "1", "yes", "si"}
    return None if value is None else bool(value)


def day(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
            else None
        )
    except (TypeError, ValueError):
        return None


def instant(value):
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?"
    try:
        timestamp = (
            datetime.fromisoformat(value)
            if re.fullmatch(pattern, value, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(
        UTC
    )


def round_to_cents(amount):
    return amount.quantize(CENT, ROUND_HALF_UP)


def add(amounts):
    return sum((amount for amount in amounts if amount is not None), Decimal(0))


def close(left, right):
    return left is not None and right is not None and abs(left - right) <= CENT


def month(date_value):
    return date_value and date_value.replace(day=1)


def exclude_voided(rows):
    return [row for row in rows if row["estado"] != "void"]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_column_values(row, columns):
    """Return the row's values for the space-separated ``columns``, with None for missing columns."""
    return tuple(row.get(column) for column in columns.split())
