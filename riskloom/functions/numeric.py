"""Numeric expressions that are safe on dirty data and under ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.constants import sql_double

_OVERFLOW_SCALE = 2.0**64


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. The value must not be null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def null_to_zero(value: Column) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def weighted_sum(values: Iterable[str], weights: Iterable[str]) -> Column:
    """Compute the dot product of ``values`` and ``weights``, both given as SQL expressions.

    Terms that overflow with opposite signs would sum to NaN, so they are scaled down before
    summing. The scale factor is a power of two, which preserves precision.
    """
    scale = sql_double(1 / _OVERFLOW_SCALE)
    terms = [
        f"{value} * ({weight} * {scale})" for value, weight in zip(values, weights)
    ]
    # Pairwise summation keeps the expression tree shallow even with many terms.
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return F.expr(terms[0] if terms else "0D") * _OVERFLOW_SCALE


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def log_odds(probability: Column, epsilon: float = 1e-6) -> Column:
    """Convert a probability to log-odds, clamping it away from 0 and 1 to avoid infinities."""
    clamped = clamp(probability, epsilon, 1 - epsilon)
    return F.log(clamped / (1.0 - clamped))


def over(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply the aggregate over ``window`` if given, otherwise return it unchanged for ``agg``."""
    return aggregate if window is None else aggregate.over(window)


def weighted_sum_of_squares(
    value: str, weight: str, window: WindowSpec | None = None
) -> Column:
    """Build an aggregate for the weighted sum of squared deviations from the weighted mean.

    The naive ``sum(w * x * x) - sum(w * x) ** 2 / sum(w)`` suffers catastrophic cancellation for
    large values with low variance. The terms ``w * (x - mean)`` sum to zero, so the result equals
    the row count times their covariance with ``x``, which Spark computes stably in one pass.
    ``value`` and ``weight`` are SQL expressions; the value may be null only where the weight is 0.
    """
    row_count, weighted_total, weight_sum, product_cov, weight_cov = (
        over(F.expr(aggregate), window)
        for aggregate in (
            f"count({value})",
            f"sum({weight} * {value})",
            f"sum({weight})",
            f"covar_pop({weight} * {value}, {value})",
            f"covar_pop({weight}, {value})",
        )
    )
    sum_squares = row_count * (
        product_cov - F.try_divide(weighted_total, weight_sum) * weight_cov
    )
    return F.greatest(sum_squares, F.lit(0.0))
