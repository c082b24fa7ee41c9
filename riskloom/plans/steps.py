"""Individual pipeline steps exposed as standalone jobs for tracing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import scores
from riskloom.functions.text import parse_clock_time
from riskloom.models.comparison import predictions_by_model
from riskloom.models.registry import load_served_model
from riskloom.operators import encoding, features
from riskloom.operators.deliveries import extract_raw_field
from riskloom.operators.features import MODES, STATISTICS
from riskloom.operators.rfm import get_latest_payment_time
from riskloom.plans.inputs import read_features, read_rfm
from riskloom.plans.segmentation import cluster_profile
from riskloom.sources.schemas import RFM_INPUTS
from riskloom.sources.tables import read_payment_lines, read_table
from riskloom.sources.workspace import materialize


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string and its parsed value, which is null if parsing fails."""
    raw_df = extract_raw_field(
        read_payment_lines(spark, data_dir), "transaction_start_time"
    )
    return raw_df.withColumn(
        "transaction_start_time", parse_clock_time(F.col("field_text"))
    )


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, day of month and month from each payment's timestamp."""
    payments_df = read_table(
        spark, data_dir, "payments", ["transaction_id", "transaction_start_time"]
    )
    return features.with_time_parts(payments_df).drop("transaction_start_time")


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five amount statistics, null where undefined."""
    amount_cols = [name for name in STATISTICS if name.startswith("amount")]
    return _read_raw_statistics(spark, data_dir).select("customer_id", *amount_cols)


def time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's four time statistics, null where undefined."""
    time_cols = [name for name in STATISTICS if not name.startswith("amount")]
    return _read_raw_statistics(spark, data_dir).select("customer_id", *time_cols)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the nine statistics with zero and count the imputed values in ``filled``."""
    null_count = sum(F.col(name).isNull().cast("int") for name in STATISTICS)
    raw_df = _read_raw_statistics(spark, data_dir)
    return features.fill_missing(
        raw_df.select("customer_id", *STATISTICS, null_count.alias("filled"))
    )


def modal_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent category and channel."""
    return read_features(spark, data_dir).select("customer_id", *MODES)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary and return each customer's two active one-hot features; the rest are 0."""
    modes_df = materialize(modal_categories(spark, data_dir))
    return encoding.explode_indicators(modes_df, encoding.fit_vocabulary(modes_df))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment timestamp, the default reference time for recency."""
    return get_latest_payment_time(
        read_table(spark, data_dir, "payments", ["transaction_start_time"])
    )


def rfm_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's signed sum of amounts."""
    return read_rfm(spark, data_dir).select("customer_id", "monetary")


def rfm_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of payment rows per customer."""
    return read_rfm(spark, data_dir).select("customer_id", "frequency")


def rfm_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole days between each customer's last payment and the latest payment overall."""
    return read_rfm(spark, data_dir).select("customer_id", "recency")


def cluster_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved cluster as mean recency minus mean monetary value minus mean frequency."""
    return cluster_profile(spark, data_dir).select("cluster_id", "risk_score")


def riskiest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved cluster with the highest risk score on the current data."""
    riskiest_df = cluster_profile(spark, data_dir).filter("is_riskiest")
    return riskiest_df.select("cluster_id", "customers", "risk_score")


def predict_proba(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the served model's probability and predicted class for each customer."""
    model = load_served_model(spark, data_dir, model_dir)
    return predictions_by_model(read_features(spark, data_dir), [model])


def credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a credit score, or null if the probability is missing."""
    predictions_df = read_table(spark, data_dir, "run_predictions")
    score = scores.credit_score(F.col("probability"))
    return predictions_df.select("run_id", "customer_id", score.alias("credit_score"))


def _read_raw_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.compute_raw_statistics(
        read_table(spark, data_dir, "payments", RFM_INPUTS)
    )
