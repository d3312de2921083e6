"""Strict parsers and formatters for string values. Malformed input parses to null."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName, to_column

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATETIME_PATTERN = (
    r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_OFFSET_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(Z|[+-][0-9]{2}:[0-9]{2}) *\z"
_NAIVE_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r" *\z"


def parse_integer(text: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``sql_type``."""
    text = to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a plain decimal number. Scientific notation and ``NaN`` return null."""
    text = to_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of the session time zone."""
    text = to_column(text)
    with_offset = F.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text).when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN), F.concat(F.rtrim(text), F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_compact_date(number: ColumnOrName) -> Column:
    """Parse an eight-digit ``YYYYMMDD`` number as a date, returning null for invalid dates."""
    number = to_column(number)
    iso_date = F.regexp_replace(number.cast("string"), "(....)(..)(..)", "$1-$2-$3")
    return F.when(number.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def parse_as_type(text: ColumnOrName, sql_type: str) -> Column:
    """Parse a string field as its declared SQL type."""
    if sql_type == "string":
        return to_column(text)
    if sql_type in ("int", "bigint"):
        return parse_integer(text, sql_type)
    if sql_type == "double":
        return parse_double(text)
    if sql_type == "timestamp":
        return parse_timestamp(text)
    raise ValueError(f"fields of type {sql_type} cannot be read from text")


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double without scientific notation, which feed consumers would reject."""
    number = to_column(number)
    text = number.cast("string")
    fixed_point = F.call_function("format_number", number, F.lit("0." + "#" * 30))
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def make_id(prefix: str, *cols: ColumnOrName, sep: str = "_") -> Column:
    """Concatenate a literal prefix and column values into an ID. Return null if any value is null."""
    parts = [F.lit(prefix)]
    for col in cols:
        parts += [F.lit(sep), to_column(col).cast("string")]
    return F.concat(*parts)
