"""Strict parsers for raw text input. Each returns null for malformed values.

Spark's casts trim whitespace and accept values such as ``1d`` or ``2024-1-1``, and its CSV parser
repairs unescaped quotes. Such lines must be reported to the sender, so formats are validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIME = r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?))(?:Z|[+-]\d\d:\d\d)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return F.when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return F.when(text.rlike(rf"\A{_DECIMAL}\z"), finite(text.try_cast("double")))


def parse_numbers(texts: Column, count: int) -> Column:
    """Parse an array of ``count`` decimal, ``true`` or ``false`` strings as doubles.

    Decimals that overflow become infinite. The elements are joined into a single string for
    validation and conversion, which is much cheaper than processing them individually.
    """
    item = f"(?:{_DECIMAL}|true|false)"
    line = F.array_join(texts, ",", "null")
    normalized = F.replace(
        F.replace(line, F.lit("true"), F.lit("1")), F.lit("false"), F.lit("0")
    )
    is_valid = line.rlike(rf"\A{item}(?:,{item}){{{count - 1}}}+\z")
    return F.when(is_valid, F.split(normalized, ",").cast("array<double>"))


def parse_clock_time(text: Column) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring any UTC offset."""
    return F.regexp_extract(text, _TIME, 1).try_cast("timestamp_ntz")


def parse_field(text: Column, data_type: str) -> Column:
    """Parse text as a string, double, ``timestamp_ntz`` or integer type."""
    if data_type == "string":
        return text
    if data_type == "double":
        return parse_decimal(text)
    if data_type == "timestamp_ntz":
        return parse_clock_time(text)
    return parse_integer(text, data_type)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quote is misplaced or unclosed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
