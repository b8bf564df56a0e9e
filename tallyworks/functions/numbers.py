"""Numeric parsing, division and rounding. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    replace,
    rint,
    signum,
    try_divide,
    typeof,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept '1d', '0x1p3' and 'Infinity'.
DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Money uses decimals with scale 8. At or above the limit, a double has no cent precision anyway.
EXACT_DECIMAL_TYPE = "decimal(28,8)"
EXACT_DECIMAL_LIMIT = 1e20


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(column)
    return when(F.abs(number) < math.inf, number)


def parse_number(column: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring outer whitespace; null if invalid."""
    return _parse_trimmed_number(column, "")


def parse_money(column: ColumnOrName) -> Column:
    """Parse a dollar amount with a decimal comma as a double: ``-$22,50`` becomes -22.5."""
    without_symbol = replace(as_column(column), lit("$"))
    return parse_number(replace(without_symbol, lit(","), lit(".")))


def parse_percent(column: ColumnOrName) -> Column:
    """Parse a percentage as a fraction: ``64%`` becomes 0.64. Numeric columns are not rescaled."""
    value = as_column(column)
    parsed = _parse_trimmed_number(value.cast("string"), "%*+") / 100
    is_string = typeof(value).rlike("^(string|char|varchar)")
    return when(is_string, parsed).otherwise(finite_or_null(value.try_cast("double")))


def _parse_trimmed_number(column: ColumnOrName, affix_pattern: str) -> Column:
    pattern = (
        rf"(?U)^\s*+{affix_pattern}({DECIMAL_NUMBER_PATTERN}){affix_pattern}\s*+\z"
    )
    number = regexp_extract(column, pattern, 1).try_cast("double")
    # Modulo infinity is NaN on overflow and a no-op otherwise; finite_or_null() would parse twice.
    return nanvl(number % math.inf, lit(None))


def exact_sum(column: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate: return the sum as a double, or null if there are no non-null values.

    Values are summed as decimals, so the result does not depend on row order. Values that overflow
    the decimal type are summed as doubles rather than dropped.
    """
    value = as_column(column)
    overflow = when(F.abs(value) >= EXACT_DECIMAL_LIMIT, value.cast("double"))
    sums = F.sum(value.try_cast(EXACT_DECIMAL_TYPE)), F.sum(overflow)
    decimal_sum, overflow_sum = (
        (agg.over(over) if over else agg).cast("double") for agg in sums
    )
    return coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)


def exact_total(column: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate: return :func:`exact_sum`, or 0 if there are no non-null values."""
    return coalesce(exact_sum(column, over), lit(0.0))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Aggregate: check whether any values differ, without the rounding error of a variance test."""
    return F.min(column) < F.max(column)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero or null denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return safe_divide(as_column(part).cast("double") * 100, total)


def floor_divide(column: ColumnOrName, divisor: int) -> Column:
    """Floor-divide by an integer. The result is exact over the full range of a long."""
    value = as_column(column)
    divisor_col = lit(divisor)
    return call_function("div", value, divisor_col) - (value % divisor_col < 0).cast(
        "long"
    )


def round_half_even(column: ColumnOrName, places: int = 0) -> Column:
    """Round a double as NumPy does: scale it, round half to even, and scale it back."""
    scale = 10.0**places
    return rint(as_column(column) * scale) / scale


def round_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the exact quotient, rounded half to even, as a double; null for a zero denominator."""
    return _rounded_quotient(as_column(numerator), as_column(denominator), 1, places)


def round_percent(part: ColumnOrName, total: ColumnOrName, places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`round_ratio`."""
    return _rounded_quotient(as_column(part), as_column(total), 100, places)


def _rounded_quotient(
    numerator: Column, denominator: Column, factor: int, places: int
) -> Column:
    """Divide and round half to even using the remainder, to avoid double rounding near ties.

    Values too large for exact arithmetic fall back to floating-point division.
    """
    approx = safe_divide(numerator, denominator) * factor
    scaled = F.abs(numerator.try_cast(EXACT_DECIMAL_TYPE)) * (factor * 10**places)
    divisor = nullif(F.abs(denominator.try_cast(EXACT_DECIMAL_TYPE)), lit(0))
    quotient = call_function("div", scaled, divisor)
    midpoint_diff = scaled % divisor * 2 - divisor
    rounds_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    signed = (quotient + rounds_up.cast("long")) * signum(approx).cast("long")
    exact = when(F.abs(approx) < 2**53 / 10**places, signed / 10**places)
    return coalesce(exact, bround(approx, places))


def round_product(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Return a two-decimal amount times a factor, rounded half to even to cents, as a double."""
    amount = as_column(amount)
    factor = as_column(factor)
    exact = amount.try_cast("decimal(18,2)") * factor.try_cast("decimal(18,8)")
    return coalesce(bround(exact, 2).cast("double"), bround(amount * factor, 2))


def clamp(column: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null values stay null, and null bounds are ignored."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def inverse_min_max_scale(column: ColumnOrName, low: float, high: float) -> Column:
    """Invert a min-max scaling that mapped ``low`` to 0 and ``high`` to 1."""
    return as_column(column) * (high - low) + low
