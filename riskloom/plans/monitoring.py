"""Monitoring jobs for the proxy label and the served model: backtests, drift and recalibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import credit_score
from riskloom.functions.times import TimestampLike
from riskloom.models.calibration import Calibration
from riskloom.models.inference import score_features
from riskloom.models.registry import load_served_model, get_served_feature_names
from riskloom.models.walk_forward import predict_walk_forward
from riskloom.operators import backtests, drift
from riskloom.operators.audit import audit_requests
from riskloom.operators.features import customer_profiles
from riskloom.operators.loan_book import open_book_by_band
from riskloom.operators.metrics import evaluate
from riskloom.operators.point_in_time import features_at_opening
from riskloom.operators.requests import distinct_inputs, distinct_scores
from riskloom.operators.rfm import MEASURES, with_rfm
from riskloom.operators.segments import flag_riskiest
from riskloom.plans.inputs import read_features, read_rfm, read_segmentation
from riskloom.sources.schemas import FEATURE_INPUTS
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import read_requests, read_table
from riskloom.sources.workspace import create_parameter_table, materialize

# Default monthly retraining cutoffs for the walk-forward backtest.
CUTOFFS = ("2024-07-01", "2024-08-01", "2024-09-01", "2024-10-01")


def proxy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current proxy label against observed defaults by loan month."""
    flags = flag_riskiest(read_rfm(spark, data_dir), read_segmentation(spark, data_dir))
    return backtests.evaluate_proxy_label(_read_loans(spark, data_dir), flags)


def adverse_selection_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute false positive rates for the proxy label and the model by spending decile."""
    payments = read_table(spark, data_dir, "payments", FEATURE_INPUTS)
    profiles_with_rfm = with_rfm(customer_profiles(payments), payments)
    scored = score_features(
        profiles_with_rfm, load_served_model(spark, data_dir, model_dir)
    )
    customers = flag_riskiest(
        scored.select("customer_id", *MEASURES, "risk_probability"),
        read_segmentation(spark, data_dir),
    )
    return backtests.false_positives_by_spending(
        customers, _read_loans(spark, data_dir)
    )


def score_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed default rates by score band, including principal totals."""
    return backtests.defaults_by_band(_read_scored_outcomes(spark, data_dir, model_dir))


def monthly_model_performance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the served model's ROC AUC, KS statistic and Brier score by loan month."""
    return backtests.performance_by_month(
        _read_scored_outcomes(spark, data_dir, model_dir)
    )


def default_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default curves for each monthly loan vintage to show which backtests are mature."""
    return backtests.vintage_curves(_read_loans(spark, data_dir))


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[TimestampLike] = CUTOFFS,
) -> DataFrame:
    """Simulate monthly retraining on observed outcomes and publish each month's ROC AUC."""
    outputs = Outputs(spark, output_dir)
    loans = materialize(
        _with_point_in_time_features(spark, data_dir, _read_loans(spark, data_dir))
    )
    predictions = outputs.publish(
        "walk_forward_predictions", predict_walk_forward(loans, cutoffs)
    )
    eval_df = predictions.selectExpr(
        "*", "defaulted AS actual", "risk_probability AS probability"
    )
    metrics = evaluate(eval_df, ["cutoff"]).select(
        "cutoff", "positives", "negatives", "roc_auc"
    )
    outputs.publish("walk_forward_auc", metrics)
    return predictions


def score_stability(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure monthly drift (PSI) in request scores, using the first month as the baseline."""
    model = load_served_model(spark, data_dir, model_dir)
    return drift.monthly_score_stability(
        distinct_scores(read_requests(spark, data_dir), model)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure monthly drift (PSI) in each request feature relative to the customer base."""
    feature_names = get_served_feature_names(spark, data_dir, model_dir)
    accepted = distinct_inputs(read_requests(spark, data_dir), feature_names)
    return drift.monthly_feature_drift(
        materialize(read_features(spark, data_dir)), accepted, feature_names
    )


def request_feature_audit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recompute each request's features from payments as of request time and compare scores."""
    payments = read_table(spark, data_dir, "payments", [*FEATURE_INPUTS, "loaded_at"])
    model = load_served_model(spark, data_dir, model_dir)
    return audit_requests(read_requests(spark, data_dir), payments, model)


def loan_book_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report open loans and expected defaults by score band at each month end."""
    model = load_served_model(spark, data_dir, model_dir)
    scores = distinct_scores(read_requests(spark, data_dir), model)
    return open_book_by_band(_read_loans(spark, data_dir), scores)


def recalibrate_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate the served model to observed defaults, store the curve and rescore requests."""
    model = load_served_model(spark, data_dir, model_dir)
    scores = distinct_scores(read_requests(spark, data_dir), model)
    scores = materialize(scores.select("request_id", "risk_probability"))
    outcomes = backtests.count_outcomes(_read_loans(spark, data_dir), "request_id")
    curve = Calibration.fit(outcomes.join(scores, "request_id"))

    parameters = create_parameter_table(
        spark,
        [(model.model_id, curve.intercept, curve.slope, curve.is_fitted)],
        "model_id bigint, intercept double, slope double, is_fitted boolean",
    )
    Outputs(spark, output_dir).table("calibrations").upsert(
        parameters, key=["model_id"]
    )
    calibrated = scores.withColumn(
        "calibrated_probability", curve.apply(F.col("risk_probability"))
    )
    return calibrated.withColumn(
        "calibrated_score", credit_score(F.col("calibrated_probability"))
    )


def recalibrate_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recency threshold (days of inactivity) for classifying a borrower as disengaged."""
    loans = backtests.filter_closed_loans(_read_loans(spark, data_dir)).select(
        "customer_id", "opened_at", "defaulted"
    )
    return backtests.evaluate_recency_rules(
        _with_point_in_time_features(spark, data_dir, loans)
    )


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_outcomes")


def _with_point_in_time_features(
    spark: SparkSession, data_dir: str, loans: DataFrame
) -> DataFrame:
    payments = read_table(spark, data_dir, "payments", [*FEATURE_INPUTS, "loaded_at"])
    return features_at_opening(loans, payments)


def _read_scored_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = load_served_model(spark, data_dir, model_dir)
    return backtests.count_scored_outcomes(
        _read_loans(spark, data_dir), read_requests(spark, data_dir), model
    )
