"""Strict string casts. Spark's built-in casts are too permissive: '6d' would be parsed as 6."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, least, lit, when

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number with optional sign, fraction, exponent and surrounding spaces. Return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def age_in_years(text: Column) -> Column:
    """Parse an age as a float, its storage type. Range validation happens downstream."""
    return parse_decimal(text, "float")


def compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date. Return null for any other format or an invalid calendar date."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def numeric_code(text: Column) -> Column:
    """Parse a digits-only code, capping it at the largest finite double. Return null for any other input."""
    return when(
        text.rlike(DIGITS_PATTERN),
        least(text.try_cast("double"), lit(sys.float_info.max)),
    )
