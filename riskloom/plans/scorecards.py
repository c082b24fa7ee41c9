"""Jobs for weight-of-evidence (WoE) binning and auditable scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import credit_score
from riskloom.models.inference import customer_probability
from riskloom.models.registry import load_served_model
from riskloom.models.scorecard import Scorecard
from riskloom.operators import woe
from riskloom.operators.features import join_labels
from riskloom.operators.metrics import TEST_METRICS, evaluate
from riskloom.operators.sampling import held_out_rows, stratify, training_rows
from riskloom.operators.woe import WOE_COLUMNS, WoeBins
from riskloom.plans.inputs import read_features, read_labelled_features
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize


def woe_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit bins for every feature on labelled customers and publish each bin's WoE."""
    bins = _fit_woe_bins(spark, data_dir)
    return Outputs(spark, output_dir).publish("woe_bins", bins.to_table()).drop("edges")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by information value to select and document scorecard inputs."""
    return woe.rank_by_information_value(_fit_woe_bins(spark, data_dir).table)


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent bins until risk is monotonic in each numeric feature."""
    return woe.merge_monotonic_bins(_fit_woe_bins(spark, data_dir).table)


def woe_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """WoE-encode all customers' features using bins fitted on labelled customers."""
    features, bins = _read_features_and_fit_bins(spark, data_dir)
    encoded = bins.encode(features).select("customer_id", *WOE_COLUMNS.values())
    return Outputs(spark, output_dir).publish("woe_features", encoded)


def woe_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a scorecard, publish it with its test metrics, and score the labelled customers.

    Bins and coefficients are both fitted on the training split only.
    """
    outputs = Outputs(spark, output_dir)
    customers = materialize(
        stratify(materialize(read_labelled_features(spark, data_dir)))
    )
    bins = WoeBins.fit(training_rows(customers))
    encoded = bins.encode(customers)
    scorecard = Scorecard.fit(bins, training_rows(encoded))
    outputs.publish("scorecard", scorecard.to_table())

    probability = scorecard.probability().alias("risk_probability")
    scored = materialize(
        encoded.select("customer_id", "is_high_risk", "split", probability)
    )
    test_df = held_out_rows(scored).selectExpr(
        "split", "is_high_risk AS actual", "risk_probability AS probability"
    )
    outputs.publish(
        "scorecard_metrics", evaluate(test_df, ["split"]).select(*TEST_METRICS)
    )
    return scored.withColumn("credit_score", credit_score(F.col("risk_probability")))


def surrogate_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and publish a surrogate scorecard for the served model, and score customers with both."""
    model_probability = customer_probability(
        load_served_model(spark, data_dir, model_dir)
    )
    features, bins = _read_features_and_fit_bins(spark, data_dir)
    encoded = materialize(
        bins.encode(features).select(
            "customer_id",
            *WOE_COLUMNS.values(),
            model_probability.alias("model_probability"),
        )
    )
    scorecard = Scorecard.imitate(bins, encoded, "model_probability")
    Outputs(spark, output_dir).publish("surrogate_scorecard", scorecard.to_table())
    return encoded.withColumn("scorecard_probability", scorecard.probability()).select(
        "customer_id",
        "model_probability",
        credit_score(F.col("model_probability")).alias("model_score"),
        "scorecard_probability",
        credit_score(F.col("scorecard_probability")).alias("scorecard_score"),
    )


def _fit_woe_bins(spark: SparkSession, data_dir: str) -> WoeBins:
    return WoeBins.fit(materialize(read_labelled_features(spark, data_dir)))


def _read_features_and_fit_bins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WoeBins]:
    features = materialize(read_features(spark, data_dir))
    labelled = join_labels(features, read_table(spark, data_dir, "customer_labels"))
    return features, WoeBins.fit(materialize(labelled))
