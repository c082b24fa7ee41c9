"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.features import build_features, join_labels
from riskloom.operators.rfm import MEASURES, build_rfm
from riskloom.operators.segments import Segmentation
from riskloom.sources.schemas import FEATURE_INPUTS, RFM_INPUTS
from riskloom.sources.tables import read_table


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every customer in ``payments``."""
    return build_features(read_table(spark, data_dir, "payments", FEATURE_INPUTS))


def read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features and labels for customers with an approved label."""
    labels = read_table(spark, data_dir, "customer_labels")
    return join_labels(read_features(spark, data_dir), labels)


def read_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, as of the latest payment."""
    payments = read_table(spark, data_dir, "payments", RFM_INPUTS)
    return build_rfm(payments).select("customer_id", *MEASURES)


def read_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    """Load the active segmentation from ``segment_centers``."""
    return Segmentation.from_table(read_table(spark, data_dir, "segment_centers"))
