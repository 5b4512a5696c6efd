"""Text cleaning. Trimming removes only leading and trailing spaces; tabs and non-breaking spaces are preserved."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, without trimming."""
    return F.nullif(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim text and replace empty strings with null."""
    return empty_to_null(F.trim(text))


def digits_only(text: Column | str) -> Column:
    """Keep only ASCII digits; return null if there are none."""
    return empty_to_null(F.regexp_replace(text, r"\D+", ""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the non-blank name parts with a space; return an empty string if there are none."""
    return F.concat_ws(" ", clean_text(first_name), clean_text(last_name))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse its whitespace, preserving accents and word order."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\n\u00a0]+", " "))
