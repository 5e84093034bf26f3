"""Parse strings into typed values. Invalid input becomes null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign, leading zeros and surrounding spaces."""
    # The cast alone would also accept tabs and other control characters. Most values round-trip
    # through the cast unchanged, so they skip the slower regex check.
    number = text.try_cast("bigint")
    return when((number.cast("string") == text) | text.rlike(_INTEGER_PATTERN), number)


def parse_date(text: Column) -> Column:
    """Parse the first ten characters as a year/month/day date, with optional zero padding.

    Any remaining characters, such as a time and time zone, are ignored.
    """
    date_str = substring(text, 1, 10)
    iso_date_str = replace(date_str, lit("/"), lit("-"))
    return when(date_str.rlike(_DATE_PATTERN), iso_date_str.try_cast("date"))


def split_semicolon_fields(line: Column) -> Column:
    """Split a semicolon-delimited record into fields, preserving their quotes.

    Unlike ``from_csv``, this distinguishes a missing trailing field from an empty one.
    """
    field_pattern = r';((?:"(?:[^"]++|"")*+"?)?+[^;]*+)'
    return regexp_extract_all(concat(lit(";"), line), lit(field_pattern), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a CSV field and unescape doubled inner quotes."""
    inner, suffix = (
        regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"?(.*)', idx) for idx in (1, 2)
    )
    unquoted = concat(replace(inner, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
