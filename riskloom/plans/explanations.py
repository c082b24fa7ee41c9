"""Jobs that explain the served model's predictions to applicants and auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import explanations
from riskloom.models.inference import with_score
from riskloom.models.registry import load_served_model
from riskloom.operators.encoding import input_vector
from riskloom.operators.requests import distinct_inputs
from riskloom.plans.inputs import read_features
from riskloom.sources.tables import read_requests


def shapley_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each customer's predicted risk into exact, additive Shapley values per feature."""
    model = load_served_model(spark, data_dir, model_dir)
    encoded = read_features(spark, data_dir).withColumn(
        "inputs", input_vector(model.feature_names)
    )
    return explanations.list_contributions(encoded, model, "customer_id")


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by the magnitude of their Shapley values, for model documentation."""
    return explanations.rank_features(shapley_contributions(spark, data_dir, model_dir))


def reason_codes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top four risk-increasing features for each scored application."""
    model = load_served_model(spark, data_dir, model_dir)
    scored = with_score(
        distinct_inputs(read_requests(spark, data_dir), model.feature_names), model
    )
    return explanations.get_top_reasons(scored, model).select(
        "request_id",
        "reason_rank",
        "credit_score",
        "feature",
        "feature_value",
        "contribution",
    )


def local_surrogate_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Explain each scored request by fitting a linear model to predictions on perturbed inputs."""
    model = load_served_model(spark, data_dir, model_dir)
    accepted = distinct_inputs(read_requests(spark, data_dir), model.feature_names)
    return explanations.fit_local_surrogates(accepted, model, "request_id")
