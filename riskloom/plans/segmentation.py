"""Jobs for RFM metrics, customer segmentation and the proxy label for loan defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import TimestampLike
from riskloom.operators import rfm, segments
from riskloom.operators.rfm import MEASURES
from riskloom.operators.segments import CENTER_COLUMNS, NUM_CLUSTERS, SEED, ProxyLabel
from riskloom.plans.inputs import read_rfm, read_segmentation
from riskloom.sources.schemas import RFM_INPUTS
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import create_parameter_table, materialize

# Default reporting timestamp and date range for month-end snapshots.
REPORTING_TIME = "2024-10-15 12:00:00"
FIRST_SNAPSHOT = "2023-12-01"
LAST_SNAPSHOT = "2024-11-01"


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of the latest payment."""
    return rfm.build_rfm(read_table(spark, data_dir, "payments", RFM_INPUTS)).drop(
        "last_time"
    )


def rfm_at_reference_date(
    spark: SparkSession, data_dir: str, reference_time: TimestampLike = REPORTING_TIME
) -> DataFrame:
    """Compute RFM metrics with recency relative to ``reference_time``; later payments still count."""
    payments_df = read_table(spark, data_dir, "payments", RFM_INPUTS)
    return rfm.build_rfm(payments_df, reference_time).drop("reference_time")


def rfm_scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the RFM metrics to [0, 1] for clustering and save the bounds for new data."""
    rfm_df = rfm.filter_known_recency(materialize(read_rfm(spark, data_dir)))
    bounds = rfm.fit_bounds(rfm_df)
    rows = [(measure, *bounds[measure]) for measure in MEASURES]
    Outputs(spark, output_dir).publish(
        "rfm_bounds",
        create_parameter_table(spark, rows, "measure string, low double, high double"),
    )
    return rfm.scale(rfm_df, bounds).select("customer_id", *rfm.SCALED_COLUMNS)


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: TimestampLike = FIRST_SNAPSHOT,
    last: TimestampLike = LAST_SNAPSHOT,
) -> DataFrame:
    """Rebuild and save month-end RFM snapshots of every customer for backtesting."""
    snapshots_df = _build_snapshots(spark, data_dir, first, last)
    return Outputs(spark, output_dir).publish("rfm_snapshots", snapshots_df)


def rfm_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reference_time: TimestampLike | None = None,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Derive the proxy label: cluster the customers and flag the least engaged cluster.

    Saves the labels along with the centroids, scaling bounds and flagged cluster that define them.
    """
    outputs = Outputs(spark, output_dir)
    rfm_df = rfm.build_rfm(
        read_table(spark, data_dir, "payments", RFM_INPUTS), reference_time
    )
    customers_df = materialize(rfm_df.select("customer_id", *MEASURES))
    proxy = ProxyLabel.fit(customers_df, clusters, seed)
    outputs.publish("proxy_definition", proxy.to_table(spark))
    return outputs.publish("proxy_labels", proxy.apply(customers_df))


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means, save the best of ten initializations and return each cluster's size and cost."""
    rfm_df = materialize(read_rfm(spark, data_dir))
    segmentations = segments.fit_segmentations(rfm_df, [clusters], seed)
    Outputs(spark, output_dir).publish(
        "segment_centers", segmentations[clusters].to_table(spark)
    )
    profile_df = segments.compare_segmentations(rfm_df, segmentations)
    return profile_df.select("cluster_id", *CENTER_COLUMNS, "customers", "cost")


def cluster_count_selection(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Sequence[int] = (2, 3, 4, 5, 6),
    seed: int = SEED,
) -> DataFrame:
    """Compare segmentations for several values of k and flag the highest-risk cluster in each.

    Values of k greater than the number of distinct customers are excluded.
    """
    rfm_df = materialize(read_rfm(spark, data_dir))
    segmentations = segments.fit_segmentations(rfm_df, cluster_counts, seed)
    valid_counts = [
        k for k, segmentation in segmentations.items() if len(segmentation.centres) == k
    ]
    return (
        segments.compare_segmentations(rfm_df, segmentations)
        .filter(F.col("k").isin(valid_counts))
        .select("k", "cluster_id", *CENTER_COLUMNS, "customers", "cost", "is_riskiest")
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest centroid of the saved segmentation."""
    assignments_df = read_segmentation(spark, data_dir).assign(
        read_rfm(spark, data_dir)
    )
    return assignments_df.select("customer_id", "cluster_id", "squared_distance")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the saved clusters using current assignments and flag the highest-risk cluster."""
    assignments_df = read_segmentation(spark, data_dir).assign(
        read_rfm(spark, data_dir)
    )
    return segments.profile_clusters(assignments_df).drop("cost")


def high_risk_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Relabel all customers using the saved segmentation and overwrite the existing flags."""
    flags_df = segments.flag_riskiest(
        read_rfm(spark, data_dir), read_segmentation(spark, data_dir)
    )
    return Outputs(spark, output_dir).publish(
        "high_risk_flags", flags_df.select("customer_id", "is_high_risk")
    )


def kmeans_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start k-means from the saved centroids and save both the previous and new centroids."""
    previous = read_segmentation(spark, data_dir)
    rfm_df = materialize(read_rfm(spark, data_dir))
    refreshed, report_df = segments.refresh_segmentation(rfm_df, previous)
    previous_df = previous.to_table(spark).withColumn("generation", F.lit("previous"))
    refreshed_df = refreshed.to_table(spark).withColumn(
        "generation", F.lit("refreshed")
    )
    Outputs(spark, output_dir).publish(
        "refreshed_centers", previous_df.union(refreshed_df)
    )
    return report_df


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    first: TimestampLike = FIRST_SNAPSHOT,
    last: TimestampLike = LAST_SNAPSHOT,
) -> DataFrame:
    """Count monthly migrations between the saved clusters to track behavioural drift."""
    snapshots_df = _build_snapshots(spark, data_dir, first, last)
    return segments.count_migrations(snapshots_df, read_segmentation(spark, data_dir))


def _build_snapshots(
    spark: SparkSession, data_dir: str, first: TimestampLike, last: TimestampLike
) -> DataFrame:
    return rfm.monthly_snapshots(
        read_table(spark, data_dir, "payments", RFM_INPUTS), first, last
    )
