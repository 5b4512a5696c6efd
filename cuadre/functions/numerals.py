"""Normalization of JSON numbers that would lose precision when Spark parses them as doubles.

Spark parses a number exactly only if it has no exponent and at most 38 digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_PRECISION = 38
# Numbers with more leading fractional zeros than this stay doubles; they round to 0 at scale 8 anyway.
_MAX_LEADING_ZEROS = 20

# Coarse prefilter that consumes whole runs of characters, so it is much faster than the stricter pattern below.
_LONG_OR_EXPONENT_DIGITS = (
    rf"\A(?>\D*(?>[.-9]{{1,{_MAX_PRECISION}}})(?![.-9eE]))*+(?>\D*)\d"
)
_MAY_BE_INEXACT = (
    rf"\d[\d.]*+(?:[eE][-+]?\d++(?![^\s,\]}}])|(?<=[\d.]{{{_MAX_PRECISION + 1}}}))"
)
# Matches a string, a run of numeric characters, or anything else. Tokens cover the whole input, even invalid JSON.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\deE]++(?:\s*+:)?|[^-+.\deE"]++'
_INEXACT = rf"\A(?=.*[eE]|.{{{_MAX_PRECISION + 1}}})(-?)(0|[1-9]\d*)(?:\.(\d+))?(?:[eE]([-+]?\d+))?\z"
_LONG_INTEGER = rf"\A-?[1-9]\d{{{_MAX_PRECISION},}}\z"


def normalize_json_numbers(json: Column) -> Column:
    """Rewrite numbers that would lose precision as plain decimals truncated to 38 digits, and quote longer integers.

    Invalid JSON stays invalid, and typical input costs only one regex check.
    """
    tokens = F.regexp_extract_all(json, F.lit(_TOKEN), 0)
    normalized = F.array_join(
        F.transform(F.transform(tokens, _parse_number_parts), _format_number), ""
    )
    return F.when(
        json.rlike(_LONG_OR_EXPONENT_DIGITS) & json.rlike(_MAY_BE_INEXACT), normalized
    ).otherwise(json)


def _parse_number_parts(token: Column) -> Column:
    """Parse a token into its ``sign``, ``digits`` without leading zeros, and decimal ``point`` position."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(token, _INEXACT, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    point = shift + F.length(digits) - F.length(fraction)
    return F.struct(
        token.alias("token"),
        sign.alias("sign"),
        digits.alias("digits"),
        point.alias("point"),
    )


def _format_number(number: Column) -> Column:
    token = number["token"]
    digits = number["digits"]
    point = number["point"]
    zero = F.lit("0")
    int_len = F.greatest(point, F.lit(1)).cast("int")
    padded = F.concat(
        F.repeat(zero, (1 - point).cast("int")),
        digits,
        F.repeat(zero, int_len + 1 - F.length(digits)),
    )
    fraction = F.substring(padded, int_len + 1, _MAX_PRECISION - int_len)
    plain_decimal = F.concat(
        number["sign"], F.left(padded, int_len), F.lit("."), fraction
    )
    return (
        F.when(token.rlike(_LONG_INTEGER), F.concat(F.lit('"'), token, F.lit('"')))
        .when(
            (digits != "") & point.between(-_MAX_LEADING_ZEROS, _MAX_PRECISION - 1),
            plain_decimal,
        )
        .otherwise(token)
    )
