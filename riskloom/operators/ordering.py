"""Exact ranks, running totals and quantiles that never sort a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskloom.functions.constants import constant
from riskloom.operators.projection import with_columns_evaluated_once
from riskloom.session import shuffle_partitions

SLICE_COLUMN = "_slice"
SLICES_PER_TASK = 16
MAX_SLICES = 32_768

_SKETCH_ACCURACY = 10_000


def slice_count(spark: SparkSession) -> int:
    """Return the number of range slices to use for a balanced load across tasks."""
    return min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_SLICES)


@dataclass(frozen=True)
class RangeSlices:
    """Range partitioning of a sort key into slices with similar row counts.

    The boundaries (``cuts``) are randomly sampled keys, so they adapt to any distribution. They
    affect only partitioning, never results. As literals, they are stable across task retries.
    """

    order: tuple[str, ...]
    cuts: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, *order_cols: str) -> RangeSlices:
        """Sample fewer than ``MAX_SLICES`` boundaries in one pass over the non-null key columns."""
        sort_keys = df.select(*order_cols)
        sample_bucket = F.expr(f"int(_draw * {slice_count(df.sparkSession) - 1})")
        samples = (
            sort_keys.withColumn("_draw", F.rand(0))
            .groupBy(sample_bucket)
            .agg(
                F.to_json(
                    F.struct(
                        *[F.min_by(name, "_draw").alias(name) for name in order_cols]
                    )
                )
            )
            .collect()
        )
        boundaries_json = "[" + ",".join(boundary for _, boundary in samples) + "]"
        boundaries = F.sort_array(
            F.from_json(F.lit(boundaries_json), ArrayType(sort_keys.schema))
        )
        return cls(order_cols, boundaries, len(samples))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the boundaries as a DataFrame with a broadcast hint."""
        return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(self.cuts)))

    def number(self, df: DataFrame, output_col: str = SLICE_COLUMN) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or below its key.

        The binary search is unrolled into projections, which support codegen, unlike a lambda.
        """
        *leading, last = [(self.cuts[name], F.col(name)) for name in self.order]
        indexed = df.withColumn("_passed", F.lit(0))
        for power in reversed(range(self.count.bit_length())):
            probe_index = F.expr(f"_passed + {2**power - 1}")
            should_advance = F.get(last[0], probe_index) <= last[1]
            for boundaries, key in reversed(leading):
                should_advance = (F.get(boundaries, probe_index) < key) | (
                    (F.get(boundaries, probe_index) == key) & should_advance
                )
            next_index = F.when(should_advance, F.expr(f"_passed + {2**power}"))
            indexed = indexed.withColumn("_passed", F.coalesce(next_index, "_passed"))
        return with_columns_evaluated_once(
            indexed, **{output_col: F.col("_passed")}
        ).drop("_passed")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
    merge_ties: bool = False,
) -> DataFrame:
    """Add ``<count>_before`` and ``<count>_total``: sums over preceding rows and the whole group.

    Requires non-null ``keys`` and a ``SLICE_COLUMN`` that is non-decreasing in ``order_cols``. Each
    slice is summed independently and offset by the preceding slices, so group-wide windows see
    only one row per slice. ``order_cols`` must be unique within a group unless ``merge_ties`` is
    set, which aggregates tied rows first and keeps only the named columns.
    """
    slice_keys = [SLICE_COLUMN, *keys]
    sum_aggs = [F.sum(name).alias(name) for name in count_cols]

    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy(SLICE_COLUMN)
    offsets = (
        df.groupBy(*slice_keys)
        .agg(*sum_aggs)
        .select(
            *slice_keys,
            *[
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"_{name}")
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )

    if merge_ties:
        df = df.groupBy(*slice_keys, *order_cols).agg(*sum_aggs)
    cumulative_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {
                f"{name}_before": F.sum(name).over(cumulative_window)
                for name in count_cols
            }
        )
        .join(offsets, slice_keys)
        .withColumns(
            {f"{c}_before": F.expr(f"{c}_before - {c} + _{c}") for c in count_cols}
        )
        .drop(SLICE_COLUMN, *[f"_{name}" for name in count_cols])
    )


def running_totals_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Sum the counts per group and distinct value, and add the ``with_running_totals`` columns.

    The input is scanned three times, but only the distinct values are shuffled.
    """
    sliced = RangeSlices.of(df, value_col).number(df)
    return with_running_totals(sliced, keys, [value_col], count_cols, merge_ties=True)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the values at ascending ranks ``ceil(i * n / num_bins)`` for each non-null column.

    A sketch first bounds each of the ``num_bins - 1`` quantiles within its guaranteed error. The
    second pass only counts the values below each interval, and sorts the few inside it.
    The lists are empty if the input is empty.
    """
    margin = 3 / _SKETCH_ACCURACY
    percentiles = [
        min(max(i / num_bins + offset, 0.0), 1.0)
        for i in range(1, num_bins)
        for offset in (-margin, margin)
    ]
    values = df.select(F.posexplode(F.array(*columns)).alias("column", "value"))
    sketches = (
        values.groupBy("column")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", percentiles, _SKETCH_ACCURACY),
        )
        .collect()
    )
    if not sketches:
        return {name: [] for name in columns}

    intervals = [
        [
            {"part": i, "position": -(-i * n // num_bins), "low": low, "high": high}
            for i, (low, high) in enumerate(zip(bounds[::2], bounds[1::2]), start=1)
        ]
        for _, n, bounds in sorted(sketches)
    ]
    intervals_schema = (
        "array<array<struct<part:int,position:bigint,low:double,high:double>>>"
    )
    cumulative_window = Window.partitionBy("column", "part").orderBy("value")
    collapsed_value = F.when(F.col("value") < F.col("low"), -math.inf).otherwise(
        F.col("value")
    )
    quantile_rows = (
        values.select(
            "*", F.inline(constant(intervals, intervals_schema)[F.col("column")])
        )
        .filter("value <= high")
        .groupBy("column", "part", "position", collapsed_value.alias("value"))
        .count()
        .withColumn("reached", F.sum("count").over(cumulative_window))
        .filter("reached >= position AND reached - count < position")
        .select("column", "part", "value")
        .collect()
    )
    quantiles = {(col_index, i): value for col_index, i, value in quantile_rows}
    return {
        name: [quantiles[col_index, i] for i in range(1, num_bins)]
        for col_index, name in enumerate(columns)
    }
