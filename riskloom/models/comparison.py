"""Champion/challenger comparison of model predictions across the customer base."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.constants import constant
from riskloom.functions.scores import credit_score, predicted_class, score_band
from riskloom.models.inference import score_with_models, customer_probability
from riskloom.models.model import RiskModel


def predictions_by_model(features: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Predict the probability and class per customer and model, in one pass over the features."""
    return score_with_models(features, models).select(
        _model_id(models),
        "customer_id",
        F.col("probability").alias("risk_probability"),
        predicted_class(F.col("probability")).alias("prediction"),
    )


def compute_band_migrations(
    features: DataFrame, champion: RiskModel, challengers: Sequence[RiskModel]
) -> DataFrame:
    """For each challenger, aggregate customers by their champion and challenger score bands."""
    champion_prob = F.col("served")
    challenger_prob = F.col("probability")
    class_changed = predicted_class(champion_prob) != predicted_class(challenger_prob)
    return (
        score_with_models(
            features.withColumn("served", customer_probability(champion)), challengers
        )
        .groupBy(
            _model_id(challengers),
            score_band(credit_score(champion_prob)).alias("champion_band"),
            score_band(credit_score(challenger_prob)).alias("challenger_band"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.count_if(class_changed).alias("class_changes"),
            F.avg(champion_prob).alias("champion_probability"),
            F.avg(challenger_prob).alias("challenger_probability"),
        )
    )


def _model_id(models: Sequence[RiskModel]) -> Column:
    ids = constant([model.model_id for model in models], "array<bigint>")
    return ids[F.col("place")].alias("model_id")
