"""Monthly score and feature drift, measured by the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import constant, string_array
from riskloom.functions.scores import SCORE_BANDS, score_band
from riskloom.functions.times import month_start
from riskloom.operators.encoding import input_vector
from riskloom.operators.woe import NUM_BINS, bin_number, decile_edges

# Lower bound on a bin's share, which keeps the logarithm finite.
MIN_BIN_SHARE = 0.0001


def shares(column: str, bins: Iterable[int]) -> Column:
    """Build an aggregate of each bin's share of the rows, floored at ``MIN_BIN_SHARE``."""
    share_exprs = [
        f"greatest(avg(int({column} = {bin_id})), {MIN_BIN_SHARE}D)" for bin_id in bins
    ]
    return F.expr(f"array({', '.join(share_exprs)})")


def population_stability_index(actual: Column, expected: Column) -> Column:
    """Compute the PSI between two arrays of ``shares``."""
    terms = F.zip_with(actual, expected, lambda a, e: (a - e) * F.log(a / e))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def monthly_score_stability(scored: DataFrame) -> DataFrame:
    """Compute each month's score band PSI, using the first month as the baseline.

    ``scored`` holds deduplicated, scored requests. The window processes one row per month.
    """
    banded = scored.withColumn("band", score_band(F.col("credit_score")))
    monthly = banded.groupBy(
        month_start(F.col("received_at")).alias("request_month")
    ).agg(
        F.count("*").alias("requests"),
        F.avg("credit_score").alias("mean_score"),
        shares("band", SCORE_BANDS).alias("shares"),
    )
    return (
        monthly.coalesce(1)
        .withColumn("base", F.first("shares").over(Window.orderBy("request_month")))
        .withColumn("psi", population_stability_index(F.col("shares"), F.col("base")))
        .drop("shares", "base")
    )


def monthly_feature_drift(
    features: DataFrame, requests: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the PSI of request ``inputs`` against customer features, per month and feature.

    Numeric features are binned by the customer deciles, and indicators by whether they are set.
    """
    deciles = decile_edges(features)
    edges = constant(
        [deciles.get(name) for name in feature_names], "array<array<double>>"
    )
    bin_id = F.when(F.isnull("edges"), F.expr("int(value > 0.5)")).otherwise(
        bin_number("value", "edges")
    )

    def compute_distribution(df: DataFrame, *keys: str) -> DataFrame:
        exploded = df.select(*keys, F.posexplode("inputs").alias("pos", "value"))
        binned = exploded.withColumn("edges", edges[F.col("pos")]).withColumn(
            "bin", bin_id
        )
        return binned.groupBy(*keys, "pos").agg(
            F.count("*").alias("requests"),
            shares("bin", range(NUM_BINS)).alias("shares"),
        )

    expected = compute_distribution(
        features.withColumn("inputs", input_vector(feature_names))
    )
    monthly = requests.withColumn("request_month", month_start(F.col("received_at")))
    return (
        compute_distribution(monthly, "request_month")
        .join(expected.select("pos", F.col("shares").alias("expected")), "pos", "left")
        .select(
            "request_month",
            string_array(feature_names)[F.col("pos")].alias("feature"),
            "requests",
            population_stability_index(F.col("shares"), F.col("expected")).alias("psi"),
        )
    )
