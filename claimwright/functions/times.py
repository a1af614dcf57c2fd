"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return trunc(utc_date(timestamp), "month")


def utc_instant(day: Column | str, seconds: int = 0) -> Column:
    """Return the timestamp `seconds` after midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY + seconds)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
