"""Exact decimal arithmetic. Amounts keep a scale of 8 throughout and are never cast to float."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cuadre.functions import as_column

AMOUNT = DecimalType(28, 8)
TOTAL = DecimalType(38, 8)
CENT = Decimal("0.01")

# Spark reduces the scale by one when adding two decimals of precision 38; precision 37 leaves room for the carry.
_OPERAND = DecimalType(37, 8)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` across rows, optionally filtered by ``where``; return 0 if there are no non-null values."""
    if where is not None:
        amount = F.when(where, as_column(amount))
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def array_sum(amounts: Column) -> Column:
    """Sum an array of amounts, ignoring nulls; return 0 for a null or empty array."""
    zero = F.lit(0).cast(_OPERAND)
    summed = F.aggregate(
        amounts, zero, lambda acc, amount: (acc + coalesce_zero(amount)).cast(_OPERAND)
    )
    return coalesce_zero(summed).cast(TOTAL)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def add_amounts(first: Column, *others: Column) -> Column:
    """Add amounts, preserving all 8 decimal places; return null if any operand is null."""
    for other in others:
        first = first.try_cast(_OPERAND) + other.try_cast(_OPERAND)
    return first


def subtract_amounts(first: Column, *others: Column) -> Column:
    """Subtract ``others`` from ``first``, preserving all 8 decimal places; return null if any operand is null."""
    return add_amounts(first, *(-other for other in others))


def multiply_to_cents(amount: Column, factor: Column) -> Column:
    """Multiply two amounts and round half up to 2 decimal places.

    Spark rounds the product to a scale of 6, so double rounding would turn 0.0049999996 into 0.01.
    Scaling one operand by 0.0001 first aligns the cent with Spark's sixth decimal place.
    """
    scaled = (amount * F.lit(Decimal("0.0001"))).cast(DecimalType(28, 12))
    return F.try_multiply(
        F.round(F.try_multiply(scaled, factor), 6), F.lit(10_000)
    ).try_cast(TOTAL)


def amounts_match(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by at most one cent; return false if either is null."""
    return F.coalesce(F.abs(subtract_amounts(left, right)) <= F.lit(CENT), F.lit(False))
