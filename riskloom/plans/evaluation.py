"""Model evaluation and selection jobs based on the logged predictions of tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics, selection
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per run and hold-out."""
    return metrics.threshold_metrics(
        _read_predictions(spark, data_dir), ["run_id", "holdout"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per run and hold-out."""
    run_metrics = metrics.evaluate(
        _read_predictions(spark, data_dir), ["run_id", "holdout"]
    )
    return run_metrics.select("run_id", "holdout", "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC over all its hold-outs, without shuffling its predictions."""
    return metrics.estimate_auc(_read_predictions(spark, data_dir), ["run_id"])


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error and 95% confidence interval of each run's test AUC.

    These help distinguish real differences between runs from sampling noise.
    """
    run_metrics = metrics.evaluate(_read_test_predictions(spark, data_dir), ["run_id"])
    return metrics.with_auc_interval(
        run_metrics.select("run_id", "roc_auc", "standard_error")
    )


def score_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approvals, bad rate and true/false positive rates at each credit score cut-off."""
    return metrics.cutoff_table(_read_test_predictions(spark, data_dir), ["run_id"])


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the best run per experiment and model family by cross-validation, with test metrics.

    Upserts by experiment: a rerun replaces the rows of experiments in its input and keeps the rest.
    """
    table = Outputs(spark, output_dir).table("leaderboard")
    table.upsert(_build_leaderboard(spark, data_dir), key=["experiment_id"])
    return table.read()


def best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each experiment's best leaderboard run by test AUC and upsert it."""
    leaderboard = _build_leaderboard(spark, data_dir)
    best_runs = selection.mark_winner(leaderboard, ["experiment_id"]).filter("is_best")
    table = Outputs(spark, output_dir).table("experiment_winners")
    table.upsert(best_runs.drop("is_best", *metrics.RATES), key=["experiment_id"])
    return table.read()


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(F.col("holdout") == "test")


def _build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "training_runs")
    return selection.leaderboard(runs, _read_predictions(spark, data_dir))
