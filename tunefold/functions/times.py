"""Timestamp column expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch, in UTC."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(utc_day(timestamp))


def is_more_than_hours_after(
    later: Column | str, earlier: Column | str, hours: int
) -> Column:
    """Check whether ``later`` is more than ``hours`` hours after ``earlier``, with microsecond precision."""
    return F.unix_micros(later) - hours * _MICROS_PER_HOUR > F.unix_micros(earlier)
