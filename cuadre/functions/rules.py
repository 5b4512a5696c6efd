"""Field-level business rules for contacts, products, users and document line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.coerce import to_number
from cuadre.functions.text import clean_text, empty_to_null
from cuadre.functions.variant import is_object, json_serialize, json_text, read_json

# The placeholder for a missing tax ID, the tax type for VAT, and the status of a cancelled document.
NO_TAX_ID = "0000000"
VAT_TYPE = "ITBIS"
VOID = "void"

PRODUCT_NAME_LENGTH = 80


def normalize_tax_id(tax_id: Column | str) -> Column:
    """Return the trimmed tax ID, or ``NO_TAX_ID`` if it is null or blank."""
    return F.coalesce(clean_text(tax_id), F.lit(NO_TAX_ID))


def has_role(roles: Column | str, role: str) -> Column:
    """Check whether the ``roles`` JSON contains ``role``, ignoring case; return null if ``roles`` is null.

    Roles arrive as arrays, strings and objects, so this is a substring search, not a membership test.
    """
    return read_json(roles, "string").rlike(rf"(?i)\Q{role}\E")


def normalize_phone(primary: Column | str, mobile: Column | str) -> Column:
    """Return the ten-digit phone number without a leading country code 1, or null if it is invalid.

    Falls back to ``mobile`` only when ``primary`` is null, not when it is invalid.
    """
    digits = F.regexp_replace(F.coalesce(primary, mobile), r"\D+", "")
    return empty_to_null(F.regexp_extract(digits, r"\A1?(\d{10})\z", 1))


def normalize_product_name(name: Column | str) -> Column:
    """Trim a product's display name and truncate it to ``PRODUCT_NAME_LENGTH`` characters."""
    return F.substring(F.trim(name), 1, PRODUCT_NAME_LENGTH)


def name_or_json(value: Column | str) -> Column:
    """Return an object's ``name`` field, or serialize any other variant to JSON (strings keep their quotes)."""
    return F.when(is_object(value), json_text(value, "name")).otherwise(
        json_serialize(value)
    )


def sales_discount_percentage(discount: Column) -> Column:
    """Return an object's ``percentage``, or the discount itself if it is a JSON number (null if it is a string)."""
    return to_number(F.coalesce(json_text(discount, "percentage"), F.to_json(discount)))


def sales_discount_amount(discount: Column, stated_amount: Column) -> Column:
    """Return the discount's ``value`` if it is an object (with no fallback), otherwise ``stated_amount``."""
    return to_number(
        F.when(is_object(discount), json_text(discount, "value")).otherwise(
            stated_amount
        )
    )


def purchase_discount(discount: Column) -> Column:
    """Return an object's ``percentage``, or the discount itself. Numeric strings are cast to numbers."""
    return to_number(F.coalesce(json_text(discount, "percentage"), json_text(discount)))


def is_not_void(status: Column | str = "estado") -> Column:
    """Check that ``status`` is not exactly ``void``; return true for null."""
    return ~F.equal_null(status, F.lit(VOID))


def month_start(date: Column | str = "fecha") -> Column:
    """Truncate ``date`` to the first day of its month."""
    return F.trunc(date, "month")
