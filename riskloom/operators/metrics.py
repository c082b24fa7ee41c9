"""Quality of predictions, for any number of models at once.

Predictions have a 0/1 ``actual`` and a ``probability`` of class 1; ``keys`` name the columns that
tell models and hold-out sets apart. Class 1 is the positive class throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import double_array
from riskloom.functions.numeric import clamp, null_to_zero, weighted_sum_of_squares
from riskloom.functions.scores import credit_score, predicted_class
from riskloom.operators.ordering import running_totals_by_value

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
# Each rate's numerator and denominator.
RATES = {
    "accuracy": "tp + tn, tp + fp + fn + tn",
    "precision": "tp, tp + fp",
    "recall": "tp, tp + fn",
    "f1": "2 * tp, 2 * tp + fp + fn",
}
TEST_METRICS = (*RATES, "roc_auc")

Z_95 = 1.96

# Each class's distribution is off by at most 1 / (2 * points) + 1 / accuracy, and the estimated
# area by at most the sum of both: 0.003.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 2000


def is_valid_prediction() -> Column:
    """True if a prediction has a 0/1 label and a probability from 0 to 1."""
    return F.expr("actual IN (0, 1) AND probability >= 0 AND probability <= 1")


def confusion_aggregates(
    flagged: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Aggregates for the ``CONFUSION`` counts, over rows that stand for so many of each class."""
    cells = product((flagged, ~flagged), (positives, negatives))
    return [
        null_to_zero(F.sum(F.when(*cell))).alias(name)
        for name, cell in zip(CONFUSION_COLUMNS, cells)
    ]


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add the ``RATES`` to confusion counts; each is 0 where its denominator is."""
    rates = [
        f"coalesce(try_divide({quotient}), 0) AS {name}"
        for name, quotient in RATES.items()
    ]
    return confusion.selectExpr("*", *rates)


def threshold_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Confusion counts and rates per group with a usable row; ``skipped`` counts the others."""
    flagged = F.when(is_valid_prediction(), predicted_class(F.col("probability")) == 1)
    positive, negative = ((F.col("actual") == label).cast("int") for label in (1, 0))
    counts = predictions.groupBy(*keys).agg(
        F.count_if(flagged.isNull()).alias("skipped"),
        *confusion_aggregates(flagged, positive, negative),
    )
    return with_rates(counts.filter("tp + fp + fn + tn > 0"))


def evaluate(
    predictions: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Every exact metric per group with a usable row. Those not selected later cost nothing.

    - ``positives``, ``negatives``, the ``CONFUSION`` counts and the ``RATES``;
    - ``roc_auc``, where tied probabilities count half, and its ``standard_error`` after DeLong;
    - ``ks``, the widest gap between the two classes' distributions, and the ``brier`` score.

    A metric is null if a class has too few rows for it. ``weight`` names a count of equal rows.
    Pairs are never formed: equal probabilities are counted together, and each such level only
    needs to know how much of either class lies below it.
    """
    counted = predictions.filter(is_valid_prediction()).selectExpr(
        *keys,
        "probability",
        f"{weight} * actual AS ones",
        f"{weight} * (1 - actual) AS zeros",
    )
    levels = running_totals_by_value(
        counted, keys, "probability", ["ones", "zeros"]
    ).selectExpr(
        "*",
        "zeros_before + zeros / 2 AS zeros_beaten",
        "try_divide(zeros_before + zeros / 2, zeros_total) AS place_among_zeros",
        "try_divide(ones_before + ones / 2, ones_total) AS place_among_ones",
        "try_divide(ones_before + ones, ones_total) AS ones_reached",
        "try_divide(zeros_before + zeros, zeros_total) AS zeros_reached",
        "ones * pow(1 - probability, 2) + zeros * pow(probability, 2) AS squared_error",
    )
    ones, zeros = F.col("ones"), F.col("zeros")
    sums = levels.groupBy(*keys).agg(
        F.expr("sum(ones) AS positives"),
        F.expr("sum(zeros) AS negatives"),
        F.expr("sum(ones * zeros_beaten) AS won_pairs"),
        F.expr("max(abs(ones_reached - zeros_reached)) AS ks"),
        F.expr("sum(squared_error) / sum(ones + zeros) AS brier"),
        weighted_sum_of_squares("place_among_zeros", "ones").alias("spread_of_ones"),
        weighted_sum_of_squares("place_among_ones", "zeros").alias("spread_of_zeros"),
        *confusion_aggregates(predicted_class(F.col("probability")) == 1, ones, zeros),
    )
    return with_rates(sums).selectExpr(
        *keys,
        "positives",
        "negatives",
        *CONFUSION_COLUMNS,
        *RATES,
        "try_divide(won_pairs, double(positives) * negatives) AS roc_auc",
        "sqrt(try_divide(spread_of_ones, double(positives) * (positives - 1))"
        " + try_divide(spread_of_zeros, double(negatives) * (negatives - 1))) AS standard_error",
        "ks",
        "brier",
    )


def with_auc_interval(evaluated: DataFrame, z: float = Z_95) -> DataFrame:
    """Add ``auc_low`` and ``auc_high``: ``z`` standard errors either way, within 0 to 1."""
    error = F.col("standard_error")
    return evaluated.withColumns(
        {
            name: F.when(
                error.isNotNull(), clamp(F.col("roc_auc") + reach * error, 0.0, 1.0)
            )
            for name, reach in (("auc_low", -z), ("auc_high", z))
        }
    )


def estimate_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``auc_estimate`` within 0.003, from one pass that shuffles only a sketch per class.

    Evenly spaced quantiles stand in for each class. Unlike bins of fixed width, they keep their
    resolution when the probabilities crowd together.
    """
    shares = double_array(
        (point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)
    )
    stand_ins = (
        predictions.filter(is_valid_prediction())
        .groupBy(*keys, "actual")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("probability", shares, _SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(*keys, "actual", "rows", F.explode("quantiles").alias("probability"))
    )
    positive = F.col("actual") == 1
    ascending = Window.partitionBy(*keys).orderBy("probability")
    tied = ascending.rangeBetween(Window.currentRow, Window.currentRow)
    beaten = F.count_if(~positive).over(ascending) - 0.5 * F.count_if(~positive).over(
        tied
    )
    area = F.try_divide(F.avg(F.when(positive, F.col("beaten"))), F.count_if(~positive))
    return (
        stand_ins.withColumn("beaten", beaten)
        .groupBy(*keys)
        .agg(
            null_to_zero(F.max(F.when(positive, F.col("rows")))).alias("positives"),
            null_to_zero(F.max(F.when(~positive, F.col("rows")))).alias("negatives"),
            area.alias("auc_estimate"),
        )
    )


def cutoff_table(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each credit score that occurs, what approving everyone at or above it would mean.

    The windows run over scores, of which a group has 551 at most.
    """
    by_score = (
        predictions.filter(F.col("actual").isin(0, 1))
        .groupBy(*keys, credit_score(F.col("probability")).alias("credit_score"))
        .agg(F.count("*").alias("customers"), F.sum("actual").alias("bads"))
        .filter(F.col("credit_score").isNotNull())
    )
    best_first = Window.partitionBy(*keys).orderBy(F.desc("credit_score"))
    everyone = best_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def share_declined(count: Column) -> Column:
        total = F.sum(count).over(everyone)
        return F.try_divide(total - F.sum(count).over(best_first), total)

    approved = F.sum("customers").over(best_first)
    return by_score.select(
        *keys,
        "credit_score",
        "customers",
        approved.alias("approved"),
        (F.sum("bads").over(best_first) / approved).alias("approved_bad_rate"),
        share_declined(F.col("bads")).alias("true_positive_rate"),
        share_declined(F.col("customers") - F.col("bads")).alias("false_positive_rate"),
    )
