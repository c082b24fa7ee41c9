"""Customer feature jobs: full batch, incremental and point-in-time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.constants import string_array
from riskloom.models.registry import get_served_feature_names
from riskloom.operators import encoding
from riskloom.operators.feature_store import FeatureStore
from riskloom.operators.features import FEATURES
from riskloom.operators.point_in_time import features_at_opening
from riskloom.plans.inputs import read_features, read_labelled_features
from riskloom.sources.schemas import FEATURE_INPUTS
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import TableFiles, read_table
from riskloom.sources.workspace import materialize


def customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    named: bool = False,
) -> DataFrame:
    """Aggregate payments into amount and time statistics and the modal category and channel.

    The published table also includes the one-hot indicators: as a sparse vector indexed by the
    accompanying vocabulary table, or as separate 0/1 columns if ``named`` is set.
    """
    outputs = Outputs(spark, output_dir)
    features = materialize(read_features(spark, data_dir))
    vocabulary = outputs.publish("vocabulary", encoding.fit_vocabulary(features))
    encoded = encoding.with_indicators(features, vocabulary, named)
    published = outputs.publish("customer_features", encoded)
    return published.select("customer_id", *FEATURES, *encoding.INDEX_COLUMNS.values())


def feature_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and publish the current one-hot vocabulary, and flag entries the served model uses."""
    fitted = encoding.fit_vocabulary(read_features(spark, data_dir))
    vocabulary = Outputs(spark, output_dir).publish("vocabulary", fitted)
    feature_names = get_served_feature_names(spark, data_dir, model_dir)
    known = F.array_contains(string_array(feature_names), F.col("feature"))
    return vocabulary.select(
        "feature", "feature_index", "customers", known.alias("known_to_model")
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode every customer as the served model's inputs, one row per customer and feature."""
    feature_names = get_served_feature_names(spark, data_dir, model_dir)
    encoded = read_features(spark, data_dir).withColumn(
        "inputs", encoding.input_vector(feature_names)
    )
    return encoding.explode_inputs(encoded, "customer_id", feature_names)


def feature_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join features to approved labels to build the training table for single models."""
    return read_labelled_features(spark, data_dir)


def incremental_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feature store from new files, one load month at a time."""
    store = FeatureStore(Outputs(spark, output_dir).table("feature_store"))
    store.catch_up(
        TableFiles(spark, data_dir, "payments", [*FEATURE_INPUTS, "loaded_at"])
    )
    return store.read()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's features as of loan opening, to avoid data leakage."""
    loans = read_table(
        spark, data_dir, "loan_outcomes", ["loan_id", "customer_id", "opened_at"]
    )
    payments = read_table(spark, data_dir, "payments", [*FEATURE_INPUTS, "loaded_at"])
    return features_at_opening(loans, payments).drop("opened_at")
