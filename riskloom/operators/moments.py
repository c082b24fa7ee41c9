"""Partial aggregates for the nine statistics, mergeable across batches of payments.

Hours, days and months are small integers, so their sums are exact. Amounts use the sum of squared
deviations from the mean, which is more numerically stable than a plain sum of squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numeric import over, weighted_sum_of_squares
from riskloom.operators.features import with_measurements

# Each moment's aggregate function and its expression for a single payment. ``amount_spread``,
# the sum of squared deviations, is handled separately.
MOMENTS = {
    "frequency": ("sum", "1"),
    "amounts": ("sum", "int(amount IS NOT NULL)"),
    "amount_total": ("sum", "amount"),
    "least_amount": ("min", "amount"),
    "greatest_amount": ("max", "amount"),
    "times": ("sum", "int(hour IS NOT NULL)"),
    "hour_total": ("sum", "hour"),
    "hour_squares": ("sum", "hour * hour"),
    "day_total": ("sum", "day"),
    "month_total": ("sum", "month"),
    "last_time": ("max", "transaction_start_time"),
}
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}

_STATISTIC_EXPRESSIONS = {
    "amount_sum": "amount_total",
    "amount_mean": "try_divide(amount_total, amounts)",
    "amount_std": "if(least_amount < greatest_amount, sqrt(amount_spread / (amounts - 1)), 0)",
    "amount_min": "least_amount",
    "amount_max": "greatest_amount",
    "hour_mean": "try_divide(hour_total, times)",
    "hour_std": (
        "if(times > 1, sqrt(abs(hour_squares - hour_total / times * hour_total) / (times - 1)), 0)"
    ),
    "day_mean": "try_divide(day_total, times)",
    "month_mean": "try_divide(month_total, times)",
}


def aggregate_moments(
    payments: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the ``MOMENTS`` and any extra aggregates for each group of payments."""
    aggs = [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in MOMENTS.items()
    ]
    squared_deviations = F.expr("var_pop(amount) * count(amount) AS amount_spread")
    return (
        with_measurements(payments)
        .groupBy(*keys)
        .agg(*aggs, squared_deviations, *extra_aggs)
    )


def to_row_moments(payments: DataFrame, keys: list[str]) -> DataFrame:
    """Convert each payment to its own row of ``MOMENTS``, without a shuffle."""
    moment_exprs = [f"{expr} AS {name}" for name, (_, expr) in MOMENTS.items()]
    return with_measurements(payments).selectExpr(
        *keys, *moment_exprs, "0D AS amount_spread"
    )


def merge_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Build aggregates that merge rows of ``MOMENTS``, in a group or over a window."""
    aggs = [
        over(F.expr(f"{agg_func}({name})"), window).alias(name)
        for name, (agg_func, _) in MOMENTS.items()
    ]
    ss_between = weighted_sum_of_squares(
        "try_divide(amount_total, amounts)", "amounts", window
    )
    return [
        *aggs,
        (over(F.sum("amount_spread"), window) + ss_between).alias("amount_spread"),
    ]


def merge_with_previous() -> list[Column]:
    """Build columns that merge a row's ``MOMENTS`` with its nullable ``earlier`` struct."""
    merged_cols = [
        F.expr(_MERGE_TEMPLATES[agg_func].format(name, f"earlier.{name}")).alias(name)
        for name, (agg_func, _) in MOMENTS.items()
    ]
    mean_diff = "try_divide(amount_total, amounts) - try_divide(earlier.amount_total, earlier.amounts)"
    ss_between = f"pow({mean_diff}, 2) * amounts * try_divide(earlier.amounts, amounts + earlier.amounts)"
    ss_within = _MERGE_TEMPLATES["sum"].format("amount_spread", "earlier.amount_spread")
    return [
        *merged_cols,
        F.expr(f"{ss_within} + coalesce({ss_between}, 0) AS amount_spread"),
    ]


def statistics() -> list[Column]:
    """Derive the nine statistics from a row of ``MOMENTS``, using 0 where undefined."""
    return [
        F.expr(f"coalesce({expr}, 0) AS {name}")
        for name, expr in _STATISTIC_EXPRESSIONS.items()
    ]
