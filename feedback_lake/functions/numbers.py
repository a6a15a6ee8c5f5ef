"""Arithmetic whose results do not depend on row order, partitioning or ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(number: Column | str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    number = as_column(number)
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept '8.25d' and 'Infinity'."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def widen_integer(integer: Column | str) -> Column:
    """Widen a 64-bit integer to decimal to prevent overflow in sums and products."""
    return as_column(integer).cast("decimal(19,0)")


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(number), lit(0))


def sum_if(condition: Column, number: Column | str) -> Column:
    """Sum over the rows that match a condition, returning 0 if none match."""
    return total(when(condition, as_column(number)))


def or_zero(ratio: Column) -> Column:
    """Replace a null ratio with 0."""
    return coalesce(ratio, lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int, precision: int = 22
) -> Column:
    """Divide two integers of up to `precision` digits, rounding half away from zero.

    Decimal division keeps exact ties such as 1.005 from falling below the rounding
    boundary, as they do in floating point. The result is null if the denominator is 0.
    """
    dtype = f"decimal({precision},0)"
    quotient = try_divide(
        as_column(numerator).cast(dtype), as_column(denominator).cast(dtype)
    )
    return F.round(quotient, scale).cast("double")


def percent(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Return one count as a percentage of another, rounded exactly to `scale` decimal places."""
    return rounded_ratio(as_column(numerator) * 100, denominator, scale)


def rounded_mean(number: Column | str, scale: int) -> Column:
    """Average the finite values in a group, summing in decimal and rounding half up.

    Groups with a value too large for the decimal type fall back to a floating-point average.
    """
    number = finite_or_null(number)
    decimal_mean = try_divide(F.sum(number.try_cast("decimal(26,18)")), count(number))
    fits_decimal = F.max(F.abs(number)) < 1e6
    return when(fits_decimal, F.round(decimal_mean, scale).cast("double")).otherwise(
        F.round(avg(number), scale)
    )
