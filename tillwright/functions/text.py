"""Strict parsers for string values.

Spark's casts accept padding, ``NaN``, partial dates and more. These parsers return null for such input.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from tillwright.functions.money import finite

INTEGER = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
TIMESTAMP_PATTERN = DATETIME_PATTERN + r"(?:\.\d{3})?Z"
TIMESTAMP_MILLIS_PATTERN = DATETIME_PATTERN + r"\.\d{3}Z"

# Possessive quantifiers keep matching linear in the length of the line.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. ASCII-only strings use the much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` if it fully matches ``pattern``. Return null if it does not match or the cast fails."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_text_field(text: Column, data_type: DataType) -> Column:
    """Parse one field of a delimited line as ``data_type``, or return null if it is malformed."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return cast_if_matches(text, INTEGER, data_type)
    if isinstance(data_type, DoubleType):
        return finite(cast_if_matches(text, DECIMAL_PATTERN, data_type))
    if isinstance(data_type, TimestampType):
        return cast_if_matches(text, TIMESTAMP_MILLIS_PATTERN, data_type)
    return text.try_cast(data_type)


def split_csv_line(line: Column) -> Column:
    """Split a line into unquoted fields, with null for empty ones. Return null if a quote is unclosed or misplaced."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    terminated = concat(line, lit(","))
    has_valid_quotes = terminated.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z")
    raw_fields = regexp_extract_all(terminated, lit(f"({_CSV_FIELD_PATTERN}),"))
    return transform(
        when(~line.contains('"'), split(line, ",")).when(has_valid_quotes, raw_fields),
        unquote,
    )
