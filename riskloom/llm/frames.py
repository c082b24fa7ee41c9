"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.kernels.words import chunks
from riskloom.session import shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_COPIES_PER_RUN = 1024


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply a kernel to whole texts, processing each Arrow batch in small chunks."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in chunks(texts)])

    return apply_in_chunks(text.cast("string"))


def select_ids_and_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the given columns to avoid name collisions."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *aliased
    )


def build_row_key(*columns: str) -> Column:
    """Build a compact key from ``doc_id`` and text column hashes, shared only by duplicate rows.

    The key is never null and sorts by ``doc_id`` with nulls last.
    """
    doc_id = F.col("doc_id").cast("bigint")
    hashes = [F.xxhash64(F.col(name).cast("string")).alias(name) for name in columns]
    return F.struct(doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), *hashes)


def replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each ``identity``'s row ``copies`` times, numbering the replicas in ``copy``.

    ``copies`` must be positive. The first run of replicas is generated in the row's own partition.
    Additional runs are repartitioned, so only heavily replicated rows are shuffled, once per run.
    """
    extra_runs = (
        df.filter(F.col("copies") > _COPIES_PER_RUN)
        .withColumn(
            "run", F.expr(f"explode(sequence(1, (copies - 1) div {_COPIES_PER_RUN}))")
        )
        .repartition(shuffle_partitions(df.sparkSession), "identity", "run")
    )
    run_start = F.col("run") * _COPIES_PER_RUN
    copy_indices = F.sequence(
        run_start, F.least(run_start + _COPIES_PER_RUN, "copies") - 1
    )
    runs = df.withColumn("run", F.lit(0)).unionByName(extra_runs)
    return runs.withColumn("copy", F.explode(copy_indices)).drop("copies", "run")


def select_rows_by_key(
    docs: DataFrame, row_key: Column, key_counts: DataFrame
) -> DataFrame:
    """Return full rows of ``docs``, ``copies`` times for each ``identity`` in ``key_counts``.

    Rows are deduplicated before the shuffle, so duplicates can't cause partition skew.
    """
    keyed_df = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
    counts = key_counts.selectExpr("identity", "bigint(copies) AS copies").filter(
        "copies > 0"
    )
    selected_df = keyed_df.dropDuplicates(["identity"]).join(counts, "identity")
    return replicate_rows(selected_df).select("row.*")


def hash_range_bucket(hashes: Column, min_buckets: int) -> Column:
    """Bucket 64-bit hashes into at least ``min_buckets`` equal ranges, preserving hash order."""
    return F.shiftright(hashes, 64 - min_buckets.bit_length())


def join_ranges(
    points: DataFrame,
    point: str,
    ranges: DataFrame,
    start: str,
    length: str,
    bin_size: int,
) -> DataFrame:
    """Join each integer point to the range containing it, using an equi-join on fixed-size bins."""
    bins = F.expr(
        f"sequence({start} div {bin_size}, ({start} + {length} - 1) div {bin_size})"
    )
    return (
        points.withColumn("_cell", F.expr(f"{point} div {bin_size}"))
        .join(
            ranges.filter(F.col(length) > 0).withColumn("_cell", F.explode(bins)),
            "_cell",
        )
        .filter(f"{point} >= {start} AND {point} < {start} + {length}")
        .drop("_cell")
    )
