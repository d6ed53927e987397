"""Timestamp functions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    expr,
    lit,
    pmod,
    timestamp_add,
    unix_micros,
)


def to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return to_utc_ntz(instant).cast("date")


def utc_month(instant: Column) -> Column:
    """Return the UTC month of ``instant``, formatted like ``2020-01``."""
    return date_format(utc_day(instant), "yyyy-MM")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds. Unlike Spark's day intervals, this ignores DST."""
    return duration // timedelta(microseconds=1)


def time_bin(instant: Column, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bin containing ``instant``, from the Unix epoch."""
    micros = unix_micros(instant)
    width_micros = lit(to_micros(width))
    return call_function("div", micros - pmod(micros, width_micros), width_micros)
