"""Behavioural features: aggregate payments into one row per customer.

Every aggregate here uses a fixed-size buffer and is partially aggregated before the shuffle, so
high-volume customers do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.sources.schemas import FEATURE_INPUTS, RFM_INPUTS, require_columns

# Sample stddev, set to exactly 0 for equal values since merging partials adds rounding error.
_STDDEV_TEMPLATE = "if(count({0}) > 1 AND min({0}) = max({0}), 0, stddev_samp({0}))"

# Numeric features, in model input order.
_STATISTIC_AGGREGATES = {
    "amount_sum": "sum(amount)",
    "amount_mean": "avg(amount)",
    "amount_std": _STDDEV_TEMPLATE.format("amount"),
    "amount_min": "min(amount)",
    "amount_max": "max(amount)",
    "hour_mean": "avg(hour)",
    "hour_std": _STDDEV_TEMPLATE.format("hour"),
    "day_mean": "avg(day)",
    "month_mean": "avg(month)",
}
STATISTICS = tuple(_STATISTIC_AGGREGATES)

_AGGREGATES = _STATISTIC_AGGREGATES | {
    "frequency": "count(*)",
    "last_time": "max(transaction_start_time)",
}

# Each categorical feature is the most frequent value of a payment column, or UNKNOWN.
MODES = {"modal_category": "product_category", "modal_channel": "channel_id"}
UNKNOWN = "Unknown"

FEATURES = (*STATISTICS, *MODES)


def filter_with_customer_id(payments: DataFrame) -> DataFrame:
    """Return the payments with a non-null ``customer_id``."""
    return payments.filter(F.col("customer_id").isNotNull())


def with_time_parts(payments: DataFrame) -> DataFrame:
    """Add the ``hour`` (0-23), ``day`` of the month and ``month`` (1-12) of each payment."""
    ts = F.col("transaction_start_time")
    return payments.withColumns(
        {"hour": F.hour(ts), "day": F.day(ts), "month": F.month(ts)}
    )


def with_measurements(payments: DataFrame) -> DataFrame:
    """Add the time parts and cast ``amount`` to double, replacing non-finite values with null."""
    return with_time_parts(payments).withColumn(
        "amount", finite(F.col("amount").cast("double"))
    )


def fill_missing(features: DataFrame) -> DataFrame:
    """Fill null statistics with 0 and null modes with ``Unknown``."""
    defaults = dict.fromkeys(STATISTICS, 0.0) | dict.fromkeys(MODES, UNKNOWN)
    return features.fillna(
        {name: defaults[name] for name in features.columns if name in defaults}
    )


def compute_raw_statistics(
    payments: DataFrame, *extra_aggs: Column, keep_unowned: bool = False
) -> DataFrame:
    """Compute ``customer_statistics`` and any extra aggregates, without filling nulls.

    With ``keep_unowned``, payments with a null ``customer_id`` are aggregated into one row.
    """
    require_columns(payments, RFM_INPUTS)
    aggs = [F.expr(f"{expr} AS {name}") for name, expr in _AGGREGATES.items()]
    prepared = with_measurements(
        payments if keep_unowned else filter_with_customer_id(payments)
    )
    return prepared.groupBy("customer_id").agg(*aggs, *extra_aggs)


def customer_statistics(payments: DataFrame) -> DataFrame:
    """Compute the nine statistics, ``frequency`` and ``last_time`` for each customer."""
    return fill_missing(compute_raw_statistics(payments))


def value_counts(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``keys, mode, value, count``, where ``mode`` is an index into ``MODES``."""
    stack_args = ", ".join(
        f"{index}, {source_col}" for index, source_col in enumerate(MODES.values())
    )
    return (
        payments.selectExpr(
            *keys, f"stack({len(MODES)}, {stack_args}) AS (mode, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(*keys, "mode", "value")
        .count()
    )


def mode_sort_key(value: Column, count: Column) -> Column:
    """Build a sort key whose minimum is the most frequent non-null ``value``, smallest on ties."""
    return F.when(
        value.isNotNull(), F.struct((-count).alias("rank"), value.alias("value"))
    )


def customer_modes(payments: DataFrame) -> DataFrame:
    """Return the most frequent category and channel for each customer who has either."""
    sort_key = mode_sort_key(F.col("value"), F.col("count"))
    mode_aggs = [
        F.min(F.when(F.col("mode") == index, sort_key))["value"].alias(mode)
        for index, mode in enumerate(MODES)
    ]
    counts = value_counts(filter_with_customer_id(payments), ["customer_id"])
    return counts.groupBy("customer_id").agg(*mode_aggs)


def customer_profiles(payments: DataFrame, keep_unowned: bool = False) -> DataFrame:
    """Compute all ``FEATURES`` per customer, plus the label inputs ``frequency`` and ``last_time``.

    Statistics and modes read different columns, and both end up partitioned by customer, so
    joining them needs no extra shuffle.
    """
    require_columns(payments, FEATURE_INPUTS)
    statistics = compute_raw_statistics(payments, keep_unowned=keep_unowned)
    return fill_missing(
        statistics.join(customer_modes(payments), "customer_id", "left")
    )


def build_features(payments: DataFrame) -> DataFrame:
    """Build the nine statistics and two modes for each customer. No value is null."""
    return customer_profiles(payments).select("customer_id", *FEATURES)


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the customers whose label is 0 or 1."""
    return labels.filter(F.col("is_high_risk").isin(0, 1)).select(
        "customer_id", "is_high_risk"
    )


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_high_risk``, keeping only customers with both features and a valid label."""
    return features.join(filter_valid_labels(labels), "customer_id")
