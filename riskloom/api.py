"""High-level API for building features, labels and training data from a payments DataFrame.

Inputs must use the column names of the declared schema. Use ``from_csv_headers`` to convert
headers such as ``CustomerId``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.times import TimestampLike
from riskloom.operators import encoding
from riskloom.operators.features import build_features
from riskloom.operators.rfm import build_rfm
from riskloom.operators.segments import NUM_CLUSTERS, SEED, ProxyLabel
from riskloom.operators.training_data import TrainingData
from riskloom.sources.workspace import materialize, materialize_by_size


def build_numeric_features(payments: DataFrame, named: bool = False) -> DataFrame:
    """Compute nine statistics per customer and one-hot encode their modal category and channel.

    The indicators form a single sparse vector in code point order, or separate columns if
    ``named`` is true.
    """
    features = materialize(build_features(payments))
    return _encode_features(features, features, named)


def proxy_labels(
    payments: DataFrame,
    reference_time: TimestampLike | None = None,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``customer_id`` and ``is_high_risk``, using only payment customer, amount and time."""
    rfm_df = materialize(build_rfm(payments, reference_time))
    labelled_df = ProxyLabel.fit(rfm_df, clusters, seed).apply(rfm_df)
    return labelled_df.select("customer_id", "is_high_risk")


def build_training_table(
    payments: DataFrame,
    reference_time: TimestampLike | None = None,
    seed: int = SEED,
    named: bool = False,
) -> DataFrame:
    """Build a training table of numeric features and the proxy label, without ``customer_id``."""
    data = TrainingData.derive(payments, reference_time, seed=seed)
    return _encode_features(data.labelled, data.features, named).drop("customer_id")


def _encode_features(
    features: DataFrame, population_df: DataFrame, named: bool
) -> DataFrame:
    vocabulary = materialize_by_size(encoding.fit_vocabulary(population_df))
    return encoding.drop_mode_columns(
        encoding.with_indicators(features, vocabulary, named)
    )
