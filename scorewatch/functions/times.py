"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    when,
)

from scorewatch.functions.numbers import integer_divide

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period since the epoch that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    return integer_divide(micros - pmod(micros, lit(period_micros)), period_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DDTHH:MM:SSZ``, the format used in monitoring tables."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("SECOND", period_number(timestamp, SECOND), epoch)
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def parse_utc_timestamp(col_name: str) -> Column:
    """Parse strings in the ``format_utc_timestamp`` format, returning null for invalid values."""
    matches_format = col(col_name).rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    return when(matches_format, col(col_name).try_cast("timestamp"))
