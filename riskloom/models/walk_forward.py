"""Walk-forward backtesting with monthly retraining on point-in-time loan data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import TimestampLike, timestamp_ntz_literal, month_start
from riskloom.models.fitting import examples_of, fit_logistic, side_by_side
from riskloom.models.inference import customer_probability
from riskloom.operators.backtests import filter_closed_loans
from riskloom.operators.encoding import input_names


def predict_walk_forward(
    loans: DataFrame, cutoffs: Sequence[TimestampLike]
) -> DataFrame:
    """Train on loans closed before each month-start cutoff and score those opened that month.

    ``loans`` must include features as of opening. Each model's vocabulary comes from its own
    training set, and ``risk_probability`` is null unless that set contains both classes.
    """

    def predict_month(cutoff: TimestampLike) -> DataFrame:
        cutoff_ts = timestamp_ntz_literal(cutoff)
        train_loans = filter_closed_loans(loans).filter(
            (F.col("opened_at") < cutoff_ts) & (F.col("closed_at") < cutoff_ts)
        )
        with examples_of(
            train_loans, input_names(train_loans), label="defaulted", key="loan_id"
        ) as examples:
            if examples.has_both_classes:
                probability = customer_probability(fit_logistic(examples).model)
            else:
                probability = F.lit(None).cast("double")
        return loans.filter(
            month_start(F.col("opened_at")) == cutoff_ts.cast("date")
        ).select(
            "loan_id",
            cutoff_ts.cast("date").alias("cutoff"),
            F.lit(examples.positives + examples.negatives)
            .cast("bigint")
            .alias("train_loans"),
            "defaulted",
            probability.alias("risk_probability"),
        )

    return reduce(
        DataFrame.union, side_by_side(loans.sparkSession, predict_month, cutoffs)
    )
