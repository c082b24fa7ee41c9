"""Point-in-time customer features as of each loan's opening.

Joining loans to payments would produce a cross product per customer. Instead, both are unioned
into one timeline per customer, and running aggregates are evaluated at each loan. Long timelines
are range-partitioned into slices, each initialized with the aggregates of the preceding slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numeric import null_to_zero
from riskloom.functions.times import timestamp_ntz_literal, elapsed_days
from riskloom.operators import moments
from riskloom.operators.features import (
    MODES,
    fill_missing,
    mode_sort_key,
    filter_with_customer_id,
)
from riskloom.operators.ordering import SLICE_COLUMN, RangeSlices

_SORT_KEY = ("customer_id", "moment")
_PARTITION_KEY = ["customer_id", SLICE_COLUMN]
_CATEGORICAL_COLUMNS = tuple(MODES.values())


def features_at_opening(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the customer features, ``frequency`` and ``recency`` as of each loan's ``opened_at``.

    A payment is included if it started strictly before that time and was loaded by then. Loans
    with no such payments get zeros, ``Unknown`` modes and a null recency.
    """
    just_after_start = F.col("transaction_start_time") + F.lit(
        dt.timedelta(microseconds=1)
    )
    payment_events = (
        filter_with_customer_id(payments)
        .filter(F.col("transaction_start_time").isNotNull())
        .withColumn("moment", F.greatest(just_after_start, "loaded_at"))
    )
    loan_events = loans.select(
        "customer_id",
        F.col("opened_at").alias("moment"),
        F.struct(*loans.columns).alias("loan"),
    )
    slices = RangeSlices.of(
        payment_events.select(*_SORT_KEY).union(loan_events.select(*_SORT_KEY)),
        *_SORT_KEY,
    )
    timeline = _build_timeline(payment_events, slices.number(loan_events), slices)

    # Counts only increase, so the running minimum of the sort key gives the current mode.
    mode_sort_keys = {
        mode: mode_sort_key(
            F.col(source_col), F.sum("frequency").over(_cumulative_window(source_col))
        )
        for mode, source_col in MODES.items()
    }
    loan_aggregates = (
        timeline.withColumns(mode_sort_keys)
        .select(
            "loan",
            *moments.merge_aggregates(_cumulative_window()),
            *[
                F.min(mode).over(_cumulative_window())["value"].alias(mode)
                for mode in MODES
            ],
        )
        .filter(F.col("loan").isNotNull())
    )
    return fill_missing(
        loan_aggregates.select(
            "loan.*",
            *moments.statistics(),
            *MODES,
            null_to_zero(F.col("frequency")).alias("frequency"),
            elapsed_days(F.col("last_time"), F.col("loan.opened_at")).alias("recency"),
        )
    )


def _build_timeline(
    payments: DataFrame, loan_events: DataFrame, slices: RangeSlices
) -> DataFrame:
    """Union loans with payment aggregates, keeping only customer slices that contain a loan.

    Slice boundaries tend to fall on hot customer keys. Only their payments are worth
    pre-aggregating by timestamp, which also bounds slice size when many payments share a timestamp.
    """
    hot_customers = slices.table(payments.sparkSession)
    keys = [*_SORT_KEY, *_CATEGORICAL_COLUMNS]
    hot_moments = slices.number(
        moments.aggregate_moments(
            payments.join(hot_customers, "customer_id", "left_semi"), keys
        )
    )
    other_moments = slices.number(
        moments.to_row_moments(
            payments.join(hot_customers, "customer_id", "left_anti"), keys
        )
    )
    payment_moments = hot_moments.unionByName(other_moments).unionByName(
        _sum_previous_slices(hot_moments, slices), allowMissingColumns=True
    )
    has_a_loan = F.count("loan").over(Window.partitionBy(*_PARTITION_KEY)) > 0
    return (
        payment_moments.unionByName(loan_events, allowMissingColumns=True)
        .withColumn("has_a_loan", has_a_loan)
        .filter("has_a_loan")
    )


def _cumulative_window(*extra_partition_cols: str) -> WindowSpec:
    """Build a running window per slice: carried-forward rows first, payments before tied loans."""
    return (
        Window.partitionBy(*_PARTITION_KEY, *extra_partition_cols)
        .orderBy(F.col("moment").asc_nulls_first(), F.col("loan").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sum_previous_slices(payment_moments: DataFrame, slices: RangeSlices) -> DataFrame:
    """Carry cumulative aggregates per customer, category and channel forward to later slices."""
    spans_next_slice = F.get(slices.cuts["customer_id"], SLICE_COLUMN) == F.col(
        "customer_id"
    )
    per_slice = (
        payment_moments.filter(spans_next_slice)
        .groupBy(*_PARTITION_KEY, *_CATEGORICAL_COLUMNS)
        .agg(*moments.merge_aggregates())
    )
    slice_window = Window.partitionBy("customer_id", *_CATEGORICAL_COLUMNS).orderBy(
        SLICE_COLUMN
    )
    end_slice = F.coalesce(F.lead(SLICE_COLUMN).over(slice_window), "last_slice")
    return (
        slices.number(
            per_slice.withColumn("moment", timestamp_ntz_literal(dt.datetime.max)),
            "last_slice",
        )
        .select(
            "customer_id",
            *_CATEGORICAL_COLUMNS,
            *moments.merge_aggregates(slice_window),
            F.sequence(F.col(SLICE_COLUMN) + 1, end_slice).alias("later_slices"),
        )
        .withColumn(SLICE_COLUMN, F.explode("later_slices"))
        .drop("later_slices")
    )
