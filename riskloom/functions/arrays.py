"""Array lookups that count from 0, as ``get`` and ``posexplode`` do."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def index_of(items: Column, item: Column) -> Column:
    """Where an item first occurs, or -1 if it doesn't."""
    return F.array_position(items, item).cast("int") - 1


def sparse_vector(size: int, places: Column, values: Column) -> Column:
    """MLlib's sparse vector with the values at ascending places. Its cost ignores ``size``.

    No function builds that type from its parts, but the JSON reader takes its stored form.
    """
    stored = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        places.alias("indices"),
        values.alias("values"),
    )
    wrapped = F.to_json(F.struct(stored.alias("vector")))
    return F.from_json(wrapped, StructType().add("vector", VectorUDT()))["vector"]
