"""Platt scaling: a logistic mapping from predicted probabilities to observed default rates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import log_odds, logistic
from riskloom.models.fitting import examples_of, fit_logistic
from riskloom.sources.workspace import materialize


@dataclass(frozen=True)
class Calibration:
    """Calibrates log-odds as ``intercept + slope * log-odds``. Defaults to the identity."""

    intercept: float = 0.0
    slope: float = 1.0
    is_fitted: bool = False

    @classmethod
    def fit(cls, outcomes: DataFrame) -> Calibration:
        """Fit by maximum likelihood to rows of ``risk_probability``, ``defaulted`` and ``loans``.

        Returns the identity calibration if a class is missing or the classes are separable,
        since there is then no unique finite optimum.
        """
        grouped = outcomes.groupBy(
            log_odds(F.col("risk_probability")).alias("x"), "defaulted"
        )
        loan_counts = materialize(grouped.agg(F.sum("loans").alias("loans")))
        ranges_df = loan_counts.groupBy("defaulted").agg(
            F.min("x").alias("low"), F.max("x").alias("high")
        )
        class_ranges = ranges_df.collect()
        if len(class_ranges) < 2 or not all(
            a.low < b.high for a, b in (class_ranges, class_ranges[::-1])
        ):
            return cls()
        with examples_of(
            loan_counts,
            ["log_odds"],
            inputs=F.array("x"),
            label="defaulted",
            weight="loans",
            key="x",
        ) as examples:
            model = fit_logistic(examples, C=math.inf).model
        return cls(model.intercept, model.weights[0], is_fitted=True)

    def apply(self, probability: Column) -> Column:
        """Return the calibrated probability."""
        if not self.is_fitted:
            return probability
        return logistic(self.intercept + self.slope * log_odds(probability))
