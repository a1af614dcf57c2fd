"""Strict parsing of strings into numbers, dates and timestamps.

Spark's built-in casts accept "NaN", "12d" or a bare year, and raise in ANSI mode. These parsers
trim spaces, accept one documented format per type and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, trim, when
from pyspark.sql.types import DataType, DateType, DoubleType, StringType, TimestampType

_INTEGER = r"[+-]?[0-9]{1,18}"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = _DATE + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?"
_ZONED_TIME = _LOCAL_TIME + r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return trim(text).rlike(rf"\A{pattern}\z")


def is_integer(text: Column) -> Column:
    """Check that the text is an optional sign and up to 18 digits, which always fits a bigint."""
    return _matches_pattern(text, _INTEGER)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = trim(text).try_cast("double")
    return when(
        _matches_pattern(text, _NUMBER) & (F.abs(number) < float("inf")), number
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_matches_pattern(text, _DATE), trim(text).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date, space or T, and HH:mm:ss, with optional fraction and zone (default UTC)."""
    utc_text = when(_matches_pattern(text, _LOCAL_TIME), concat(trim(text), lit("Z")))
    return utc_text.when(_matches_pattern(text, _ZONED_TIME), trim(text)).try_cast(
        "timestamp"
    )


_PARSERS = {
    StringType(): lambda text: text,
    DoubleType(): parse_number,
    DateType(): parse_date,
    TimestampType(): parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`. Strings keep their case and spaces."""
    return _PARSERS[data_type](text)


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """Check whether a non-null value fails to parse as `data_type`."""
    return text.isNotNull() & parse_as(text, data_type).isNull()
