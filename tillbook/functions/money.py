"""Exact decimal arithmetic.

Spark silently reduces the scale when a result's precision would exceed 38 digits. Sums are therefore
cast to narrower types that leave room for subsequent additions and one multiplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, floor, lit, when
from pyspark.sql.types import DecimalType

UNITS_TYPE = "decimal(22,4)"
AMOUNT_TYPE = "decimal(32,8)"


def sum_amount(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    filtered_amount = amount if where is None else when(where, _column(amount))
    return zero_if_null(F.sum(filtered_amount).cast(AMOUNT_TYPE))


def sum_units(quantity: Column | str, where: Column | None = None) -> Column:
    """Like :func:`sum_amount`, but cast to a type narrow enough to multiply by a price."""
    return sum_amount(quantity, where).cast(UNITS_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def multiply_amount(amount: Column | str, count: Column | str | int) -> Column:
    """Multiply an amount by an integer, keeping all eight decimal places. Nulls propagate."""
    amount, count = _column(amount), _column(count)
    integer_part = floor(amount)
    fractional_part = (amount - integer_part).cast("decimal(9,8)")
    product = (integer_part * count).cast(AMOUNT_TYPE) + fractional_part * count
    return when(count == 1, amount).otherwise(product.cast(AMOUNT_TYPE))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded double, or null if ``denominator`` is not positive."""
    numerator = _column(numerator)
    denominator = _column(denominator)
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Like :func:`safe_ratio`, but rounded once to ``places`` decimals, half away from zero.

    Uses integer division, because decimal division rounds to six places first and doubles cannot
    represent every tie exactly.
    """
    numerator = _column(numerator)
    denominator = _column(denominator)
    factor = 10**places
    quotient = call_function(
        "div", F.abs(numerator) * (2 * factor) + denominator, denominator * 2
    )
    return when(
        denominator > 0, when(numerator < 0, -quotient).otherwise(quotient) / factor
    )


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Return ``value`` as a double, or 0 if it is null or its magnitude is below ``tolerance``."""
    return when(F.abs(value) >= tolerance, value.cast("double")).otherwise(0.0)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Use as the last step before returning a result."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def _column(value: Column | str | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)
