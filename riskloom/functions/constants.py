"""Helpers for embedding fitted values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call and constant-folded by Catalyst."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without loss of precision."""
    return f"double('{float(value)!r}')"


def sql_doubles(values: Iterable[float]) -> str:
    """Format a short list of values as an ``array<double>`` SQL expression."""
    return f"cast(array({', '.join(map(sql_double, values))}) AS array<double>)"


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return constant([float(value) for value in values], "array<double>")


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return constant(list(values), "array<string>")
