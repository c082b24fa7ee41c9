"""Jobs that score requests and customers with registered models.

The served model defaults to the latest one in the data directory. Alternatively, ``model_dir``
can point to a training job's ``models`` directory or to a single saved model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import comparison
from riskloom.models.inference import score_features
from riskloom.models.model import RiskModel
from riskloom.models.registry import (
    SavedModel,
    list_models,
    load_models_in_batches,
    load_served_model,
    get_served_feature_names,
)
from riskloom.operators import requests
from riskloom.operators.encoding import has_unseen_mode, explode_inputs
from riskloom.operators.latest_scores import LatestScores
from riskloom.plans.inputs import read_features
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import TableFiles, read_requests
from riskloom.sources.workspace import cached, materialize


def parse_feature_records(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Parse each valid JSON request into one typed row per input feature of the served model."""
    feature_names = get_served_feature_names(spark, data_dir, model_dir)
    parsed = requests.distinct_inputs(read_requests(spark, data_dir), feature_names)
    return explode_inputs(parsed, "request_id", feature_names)


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish requests that fail validation for the served model, with rejection reasons."""
    feature_names = get_served_feature_names(spark, data_dir, model_dir)
    parsed = requests.parse_requests(read_requests(spark, data_dir), feature_names)
    return Outputs(spark, output_dir).publish(
        "rejected_requests", requests.rejected(parsed)
    )


def score_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a risk probability and a credit score from 300 to 850 for each valid request.

    Invalid requests are written to ``rejected_requests``. Each request body is parsed once for
    both outputs.
    """
    outputs = Outputs(spark, output_dir)
    model = load_served_model(spark, data_dir, model_dir)
    results = requests.score_requests(read_requests(spark, data_dir), model).select(
        "request_id",
        "customer_id",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "risk_probability",
        "credit_score",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )
    with cached(results):
        outputs.publish("rejected_requests", requests.rejected(results))
        return outputs.publish(
            "request_scores", requests.accepted(results).drop("reason", "body")
        )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all customers from raw payments and overwrite the published scores."""
    model = load_served_model(spark, data_dir, model_dir)
    scores = score_features(read_features(spark, data_dir), model).select(
        "customer_id",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "risk_probability",
        "credit_score",
        has_unseen_mode(model.feature_names).alias("has_unseen_mode"),
    )
    return Outputs(spark, output_dir).publish("customer_scores", scores)


def latest_customer_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score requests from new files and upsert the latest score for each customer."""
    latest_scores = LatestScores(Outputs(spark, output_dir))
    model = load_served_model(spark, data_dir, model_dir)
    latest_scores.catch_up(TableFiles(spark, data_dir, "score_requests"), model)
    return latest_scores.read()


def predict_all_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Apply every registered model, each with its own vocabulary, to all customers."""
    saved_models = list_models(spark, data_dir, model_dir)
    return _apply_by_model_group(
        read_features(spark, data_dir), saved_models, comparison.predictions_by_model
    )


def champion_challenger(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute customer score band and class migrations from the champion to each challenger."""
    champion = load_served_model(spark, data_dir, model_dir)
    return _apply_by_model_group(
        read_features(spark, data_dir),
        list_models(spark, data_dir, model_dir)[:-1],
        lambda features, challengers: comparison.compute_band_migrations(
            features, champion, challengers
        ),
    )


def _apply_by_model_group(
    features: DataFrame,
    saved_models: Sequence[SavedModel],
    transform: Callable[[DataFrame, list[RiskModel]], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the features for each batch of models and union the results.

    Runs in a single pass if all models fit in one task. Otherwise, each batch's result is
    materialized in turn.
    """
    results = []
    for models in load_models_in_batches(features.sparkSession, saved_models):
        result = transform(features, models)
        results.append(
            result if len(models) == len(saved_models) else materialize(result)
        )
    return reduce(DataFrame.union, results)
