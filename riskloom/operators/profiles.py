"""Descriptive statistics of the customer base for exploration and review."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.constants import double_array
from riskloom.functions.numeric import finite
from riskloom.functions.times import month_start
from riskloom.operators.encoding import STATISTIC_INPUTS
from riskloom.operators.features import UNKNOWN
from riskloom.sources.workspace import create_parameter_table

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_FEATURE_ACCURACY = 4000
_AMOUNT_ACCURACY = 1000
# HyperLogLog with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def feature_percentiles(statistics: DataFrame) -> DataFrame:
    """Approximate percentiles 1 to 99 of each statistic. Every estimate is an observed value."""
    probabilities = double_array(percentile / 100 for percentile in range(1, 100))
    return (
        statistics.select(
            *[F.col(column).alias(name) for name, column in STATISTIC_INPUTS.items()]
        )
        .unpivot([], list(STATISTIC_INPUTS), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx("value", probabilities, _FEATURE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "feature", "customers", F.posexplode("estimates").alias("place", "estimate")
        )
        .select(
            "feature", (F.col("place") + 1).alias("percentile"), "customers", "estimate"
        )
    )


def monthly_channel_profile(payments: DataFrame) -> DataFrame:
    """Aggregate payments by month and channel.

    The payment count is exact. Distinct customers and the median and p99 amounts are approximate.
    """
    payment_time = F.col("transaction_start_time")
    distinct_customers = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", _HLL_PRECISION_BITS)
    )
    amount_quantiles = F.percentile_approx(
        finite(F.col("amount")), [0.5, 0.99], _AMOUNT_ACCURACY
    )
    return (
        payments.filter(payment_time.isNotNull())
        .groupBy(
            month_start(payment_time).alias("payment_month"),
            F.coalesce("channel_id", F.lit(UNKNOWN)).alias("channel"),
        )
        .agg(
            F.count("*").alias("payments"),
            distinct_customers.alias("active_customers"),
            amount_quantiles[0].alias("amount_median"),
            amount_quantiles[1].alias("amount_p99"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null columns; null if either is constant."""
    names = sorted(columns)
    min_max_exprs = [agg_fn(name) for name in names for agg_fn in (F.min, F.max)]
    row_count, *min_max = df.agg(F.count("*"), *min_max_exprs).first()
    ranges = {
        name: (low, high) for name, low, high in zip(names, min_max[::2], min_max[1::2])
    }
    # Min-max scale the columns because MLlib treats a very small variance as zero.
    scaled = {
        name: (F.col(name) - low) / (high - low)
        for name, (low, high) in ranges.items()
        if low != high
    }

    coefficients = {}
    if len(scaled) > 1:
        vectors = df.select(
            array_to_vector(F.array(*scaled.values())).alias("variables")
        )
        matrix = Correlation.corr(vectors, "variables").first()[0]
        coefficients = {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(scaled), 2)
            if not math.isnan(matrix[i, j])
        }
    return create_parameter_table(
        df.sparkSession,
        [
            (a, b, row_count, coefficients.get((a, b)))
            for a, b in combinations(names, 2)
        ],
        "feature_a string, feature_b string, customers bigint, correlation double",
    )
