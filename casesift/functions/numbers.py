"""Numeric helpers that preserve precision and handle edge cases such as nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    coalesce,
    isnan,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def set_digest(value: Column) -> Column:
    """Aggregate values into an order-independent 128-bit hash without collecting them. Values must be distinct."""
    return array(*[bit_xor(xxhash64(lit(salt), value)) for salt in range(2)])
