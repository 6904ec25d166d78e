"""UTC date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    quarter,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    year,
)

from casesift.functions.numbers import floor_div

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(moment), MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(date).cast("long") * MICROS_PER_DAY)


def utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(moment), "month")


def quarter_number(date: Column) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return year(date) * 4 + quarter(date)
