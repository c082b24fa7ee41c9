"""Projection helpers for expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a column's expression into every filter on it, which would parse
    the same text several times. A single-row generator acts as an optimization barrier.
    """
    # A generator's argument may run without codegen, so evaluate it in a preceding projection.
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return (
        df.withColumn("_once", struct_col)
        .selectExpr("*", "inline(array(_once))")
        .drop("_once")
    )
