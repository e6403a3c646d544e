"""Parse strings into typed values. Each function returns null for malformed input and never raises.

Spark's casts alone are too lenient for financial data: they accept a bare date as a timestamp and digits
from any Unicode script as a number. The format is therefore validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.expressions import let
from haulbook.tables import MONEY, TIME

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_SHORT_DECIMAL_PATTERN = r"\A *+[+-]?\d{1,20}+(?:\.\d{0,20}+)? *+\z"
# Capture groups: (1) minus sign, (2) integer digits, (3) fractional digits, (4) exponent.
_DECIMAL_PARTS_PATTERN = r"\A *+\+?(-?)(\d*+)\.?(\d*+)[eE]?([+-]?\d*+) *+\z"
# Only this many leading digits are needed to round an amount below 10 ** 12 to cents.
_WHOLE_DIGITS, _DECISIVE_DIGITS = 12, 15
_MAYBE_SUBCENT_PATTERN = r"\.\d{3}|[eE]"


def parse_timestamp(text: Column) -> Column:
    """Parse a valid, zero-padded `YYYY-MM-DD HH:MM:SS` as a timezone-naive timestamp. Trailing text is ignored."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, _TIMESTAMP_LENGTH).try_cast(TIME),
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with magnitude below 10 ** 12, rounding half away from zero to cents.

    The sign, decimal point and exponent are optional. The digits and exponent may be of any length;
    they are never expanded, because that could stall a task.
    """

    def truncate_digits(normalised: Column) -> Column:
        exponent = normalised["power"].try_cast("double")
        leading_digits = F.left(normalised["digits"], F.lit(_DECISIVE_DIGITS))
        return F.when((leading_digits == "") | (exponent < -2), "0").when(
            exponent <= _WHOLE_DIGITS,
            F.concat(
                normalised["sign"],
                F.lit("0."),
                leading_digits,
                F.lit("e"),
                normalised["power"],
            ),
        )

    fallback_text = F.when(
        text.rlike(_DECIMAL_PATTERN), let(_normalise_decimal(text), truncate_digits)
    )
    return (
        F.when(text.rlike(_SHORT_DECIMAL_PATTERN), text)
        .otherwise(fallback_text)
        .try_cast(MONEY)
    )


def unrounded_value(text: Column, rounded: Column) -> Column:
    """Return the value before `parse_decimal` rounded it, or null if rounding had no effect (the usual case).

    The result is a lossless canonical string, such as `0.100001e3` for 100.001, so all representations of a value
    compare equal.
    """

    def format_canonical(normalised: Column) -> Column:
        digits = normalised["digits"]
        exponent = normalised["power"]
        has_subcent_digits = (digits != "") & (
            F.length(digits) - exponent.try_cast("double") > 2
        )
        return F.when(
            has_subcent_digits,
            F.concat(normalised["sign"], F.lit("0."), digits, F.lit("e"), exponent),
        )

    return F.when(
        rounded.isNotNull() & text.rlike(_MAYBE_SUBCENT_PATTERN),
        let(_normalise_decimal(text), format_canonical),
    )


def _normalise_decimal(text: Column) -> Column:
    """Split a valid number into the string fields of `<sign>0.<digits>e<power>`.

    Leading and trailing zeros are stripped from the digits.
    """

    def normalise(parts: Column) -> Column:
        fraction, exponent = parts[2], parts[3]
        digits = F.ltrim(F.concat(parts[1], fraction), F.lit("0"))
        shift = F.length(digits) - F.length(fraction)
        adjusted_exponent = (
            F.when(exponent == "", "0").otherwise(exponent).try_cast("decimal(37,0)")
            + shift
        ).cast("string")
        # If the exponent is too long for decimal addition, encode the shift as its fractional part instead.
        fallback_exponent = F.concat(
            exponent, F.lit("."), (shift.cast("long") + 2**31).cast("string")
        )
        return F.struct(
            parts[0].alias("sign"),
            F.rtrim(digits, F.lit("0")).alias("digits"),
            F.coalesce(adjusted_exponent, fallback_exponent).alias("power"),
        )

    return let(
        F.split(F.regexp_replace(text, _DECIMAL_PARTS_PATTERN, "$1,$2,$3,$4"), ","),
        normalise,
    )
