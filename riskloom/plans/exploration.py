"""Exploratory data analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiles
from riskloom.operators.features import STATISTICS, customer_statistics
from riskloom.operators.rfm import with_rfm
from riskloom.operators.segments import flag_riskiest
from riskloom.plans.inputs import read_segmentation
from riskloom.sources.schemas import RFM_INPUTS
from riskloom.sources.tables import read_table


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate features, the label and its RFM inputs to detect redundancy and target leakage."""
    payments = read_table(spark, data_dir, "payments", RFM_INPUTS)
    rfm = with_rfm(customer_statistics(payments), payments)
    variables = flag_riskiest(rfm, read_segmentation(spark, data_dir)).select(
        *[
            F.col(name).alias(name.capitalize())
            for name in (*STATISTICS, "frequency", "recency")
        ],
        "is_high_risk",
    )
    return profiles.correlations(variables, variables.columns)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every numeric feature, for bin edges and outlier checks."""
    payments = read_table(spark, data_dir, "payments", RFM_INPUTS)
    return profiles.feature_percentiles(customer_statistics(payments))


def approx_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month and channel: payment count, active customers, median and p99 amounts."""
    payments = read_table(spark, data_dir, "payments", [*RFM_INPUTS, "channel_id"])
    return profiles.monthly_channel_profile(payments)
