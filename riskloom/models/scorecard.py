"""Scorecards: logistic models on weight-of-evidence (WoE) features, readable as a table of bins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.constants import constant, sql_double
from riskloom.functions.numeric import logistic, weighted_sum
from riskloom.models.fitting import examples_of, fit_logistic
from riskloom.models.model import RiskModel
from riskloom.operators.woe import WOE_COLUMNS, WoeBins, bin_edge
from riskloom.sources.workspace import create_parameter_table


@dataclass(frozen=True)
class Scorecard:
    """WoE bins and a logistic model fitted to the WoE-encoded columns."""

    bins: WoeBins
    model: RiskModel

    @classmethod
    def fit(
        cls,
        bins: WoeBins,
        encoded_df: DataFrame,
        label: str = "is_high_risk",
        C: float = 1.0,
    ) -> Scorecard:
        """Fit a regularised logistic model to customer features encoded with ``bins``."""
        inputs = F.array(*WOE_COLUMNS.values())
        with examples_of(
            encoded_df, list(WOE_COLUMNS), inputs=inputs, label=label
        ) as examples:
            return cls(bins, fit_logistic(examples, C).model)

    @classmethod
    def imitate(cls, bins: WoeBins, encoded_df: DataFrame, target: str) -> Scorecard:
        """Distil another model's probabilities by minimising unregularised cross-entropy."""
        return cls.fit(bins, encoded_df, label=target, C=math.inf)

    def probability(self) -> Column:
        """Return the high-risk probability for a WoE-encoded customer."""
        linear_sum = weighted_sum(
            WOE_COLUMNS.values(), map(sql_double, self.model.weights)
        )
        return logistic(self.model.intercept + linear_sum)

    def to_table(self) -> DataFrame:
        """Return the scorecard as one row per bin, plus an intercept row.

        A customer's log-odds are the intercept plus the matching bin's log-odds for each feature.
        """
        weights = dict(zip(self.model.feature_names, self.model.weights))
        weight = constant(weights, "map<string,double>")[F.col("feature")]
        bins_df = self.bins.table.select(
            "feature",
            "bin",
            bin_edge(self.bins.edges, -1).alias("lower_edge"),
            "upper_edge",
            "woe",
            (weight * F.col("woe")).alias("log_odds"),
        )
        intercept_df = create_parameter_table(
            bins_df.sparkSession,
            [("intercept", self.model.intercept)],
            "feature string, log_odds double",
        )
        return bins_df.unionByName(intercept_df, allowMissingColumns=True)
