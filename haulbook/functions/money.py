"""Exact arithmetic on money and ratings.

Rows are priced and summed as integers, which Spark aggregates much faster than high-precision decimals:
amounts in cents, and pay in millionths (cents times basis points). Totals are converted back to decimals
and rounded once, half away from zero. Values are never converted to floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

BASIS_POINTS = 10_000
PAY_UNITS_PER_CENT = BASIS_POINTS


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return _shift_decimal_point(cents, 2)


def from_pay_units(units: Column) -> Column:
    return _shift_decimal_point(units, 6)


def sum_as_decimal(units: Column | str) -> Column:
    """Sum pay units as decimals, since a total across many couriers may overflow 64 bits."""
    return F.sum(
        (F.col(units) if isinstance(units, str) else units).cast(DecimalType(19, 0))
    )


def round_to_scale(value: Column, scale: int = 2, precision: int = 14) -> Column:
    """Round half away from zero. Overflow fails the job regardless of ANSI mode."""
    decimal_type = DecimalType(precision, scale)
    overflow_error = F.raise_error(
        f"a value is too large for {decimal_type.simpleString()}"
    )
    return F.coalesce(
        value.try_cast(decimal_type), F.when(value.isNotNull(), overflow_error)
    )


def round_total(value: Column) -> Column:
    """Round to cents using the high-precision decimal type for company-level totals."""
    return round_to_scale(value, precision=24)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the rounded sum of the non-null values, or 0 if there are none."""
    return round_total(F.coalesce(F.sum(amount), F.lit(0)))


def clip_lower(value: Column, lower_bound: Column | int) -> Column:
    """Clip a value to a lower bound. Nulls are replaced with the bound."""
    return F.greatest(value, F.lit(lower_bound))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)


def basis_points(amount: Column, total: Column) -> Column:
    """Return `amount / total` in basis points, computed exactly and truncated toward zero. Null if `total` is 0."""
    return int_div(to_cents(amount) * BASIS_POINTS, F.nullif(to_cents(total), F.lit(0)))


def mean_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Return the mean rating to three decimal places, or null if there are no ratings.

    Spark's decimal `avg` keeps only a few extra digits, so casting its result would cause double rounding.
    """
    thousandths = int_div(
        F.abs(rating_sum) * 2000 + rating_count, F.nullif(rating_count, F.lit(0)) * 2
    )
    signed_thousandths = F.when(rating_sum < 0, -1).otherwise(1) * thousandths
    return _shift_decimal_point(signed_thousandths, 3).cast(DecimalType(14, 3))


def _shift_decimal_point(unscaled_value: Column, places: int) -> Column:
    scale_factor = F.lit(f"1e-{places}").cast(DecimalType(places, places))
    return unscaled_value.cast(DecimalType(24, 0)) * scale_factor
