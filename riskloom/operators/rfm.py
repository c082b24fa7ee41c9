"""Recency, frequency and monetary value (RFM) measures of customer engagement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite, null_to_zero
from riskloom.functions.times import (
    TimestampLike,
    timestamp_ntz_literal,
    month_start,
    calendar_months_between,
    elapsed_days,
)
from riskloom.operators.features import customer_statistics, filter_with_customer_id

MEASURES = ("monetary", "frequency", "recency")
SCALED_COLUMNS = tuple(f"{measure}_scaled" for measure in MEASURES)

Bounds = Mapping[str, tuple[float, float]]


def get_latest_payment_time(payments: DataFrame) -> DataFrame:
    """Return one row with the latest payment timestamp as ``reference_time``.

    Payments without a customer id are included.
    """
    return payments.agg(F.max("transaction_start_time").alias("reference_time"))


def with_rfm(
    statistics: DataFrame,
    payments: DataFrame,
    reference_time: TimestampLike | None = None,
) -> DataFrame:
    """Add ``monetary``, ``recency`` and ``reference_time`` to the payments' customer statistics.

    The reference time defaults to the latest payment. It is not a cut-off: later payments are
    included and give a negative recency. Recency is null for customers with no payment timestamp.
    """
    if reference_time is None:
        reference_col = get_latest_payment_time(payments).scalar()
    else:
        reference_col = timestamp_ntz_literal(reference_time)
    return statistics.withColumn("reference_time", reference_col).withColumns(
        {
            "monetary": F.col("amount_sum"),
            "recency": elapsed_days(F.col("last_time"), F.col("reference_time")),
        }
    )


def build_rfm(
    payments: DataFrame, reference_time: TimestampLike | None = None
) -> DataFrame:
    """Compute the three ``MEASURES``, ``last_time`` and ``reference_time`` per customer."""
    rfm = with_rfm(customer_statistics(payments), payments, reference_time)
    return rfm.select("customer_id", *MEASURES, "last_time", "reference_time")


def filter_known_recency(rfm: DataFrame) -> DataFrame:
    """Keep customers with a non-null recency, which clustering requires."""
    return rfm.filter(F.col("recency").isNotNull())


def fit_bounds(rfm: DataFrame) -> Bounds:
    """Compute each measure's minimum and maximum; both are 0 for empty input."""
    min_max_exprs = [
        null_to_zero(agg_fn(m)).cast("double")
        for m in MEASURES
        for agg_fn in (F.min, F.max)
    ]
    min_max = rfm.agg(*min_max_exprs).first()
    return dict(zip(MEASURES, zip(min_max[::2], min_max[1::2])))


def scale(rfm: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``SCALED_COLUMNS`` by min-max scaling without clipping. A constant measure maps to 0."""

    def min_max_scale(measure: str) -> Column:
        low, high = bounds[measure]
        return (F.col(measure) - low) / (high - low) if high > low else F.lit(0.0)

    return rfm.withColumns(
        {
            name: min_max_scale(measure)
            for name, measure in zip(SCALED_COLUMNS, MEASURES)
        }
    )


def monthly_snapshots(
    payments: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute the ``MEASURES`` as of 00:00 on the first of each month from ``start`` to ``end``.

    Each payment is aggregated once, into the first snapshot that includes it, giving at most one
    row per customer and month. Running totals are then forward-filled through inactive months.
    """
    start_date = month_start(timestamp_ntz_literal(start))
    end_date = month_start(timestamp_ntz_literal(end))
    payment_time = F.col("transaction_start_time")
    first_snapshot_date = F.greatest(
        F.add_months(month_start(payment_time), 1), start_date
    )
    monthly_totals = (
        filter_with_customer_id(payments)
        .filter(payment_time < end_date.cast("timestamp_ntz"))
        .groupBy("customer_id", first_snapshot_date.alias("covered_from"))
        .agg(
            F.sum(finite(F.col("amount"))).alias("monetary"),
            F.count("*").alias("frequency"),
            F.max(payment_time).alias("last_time"),
        )
    )

    customer_window = Window.partitionBy("customer_id").orderBy("covered_from")
    valid_to = F.coalesce(
        F.add_months(F.lead("covered_from").over(customer_window), -1), end_date
    )
    running_totals = monthly_totals.withColumns(
        {
            "monetary": null_to_zero(F.sum("monetary").over(customer_window)),
            "frequency": F.sum("frequency").over(customer_window),
            "months": calendar_months_between(F.col("covered_from"), valid_to),
        }
    )
    forward_filled = running_totals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "months"))
    )
    snapshot_date = F.add_months("covered_from", "later")
    return forward_filled.select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        "monetary",
        "frequency",
        elapsed_days(F.col("last_time"), snapshot_date.cast("timestamp_ntz")).alias(
            "recency"
        ),
    )
