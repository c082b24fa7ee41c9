"""Audit caller-supplied features against features recomputed from payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import credit_score
from riskloom.models.inference import customer_probability, input_probability
from riskloom.models.model import RiskModel
from riskloom.operators.encoding import input_vector
from riskloom.operators.features import filter_with_customer_id
from riskloom.operators.point_in_time import features_at_opening
from riskloom.operators.requests import accepted, parse_requests, deduplicate_requests
from riskloom.sources.workspace import materialize

# Callers round their feature values, so differences within this tolerance are ignored.
TOLERANCE = 0.0001


def audit_requests(
    requests: DataFrame, payments: DataFrame, model: RiskModel
) -> DataFrame:
    """Score deduplicated requests on both their submitted and their recomputed features.

    Only accepted requests with a customer ID are included. Features are recomputed from the
    payments known when the request was received.
    """
    parsed = accepted(
        parse_requests(filter_with_customer_id(requests), model.feature_names)
    )
    projected = parsed.selectExpr(
        "request_id", "customer_id", "received_at AS opened_at", "inputs"
    )
    with_features = features_at_opening(
        materialize(deduplicate_requests(projected)), payments
    )
    abs_diffs = F.zip_with(
        "inputs", input_vector(model.feature_names), lambda a, b: F.abs(a - b)
    )
    scored = with_features.withColumns(
        {"sent": input_probability(model), "rebuilt": customer_probability(model)}
    )
    return scored.select(
        "request_id",
        "customer_id",
        F.col("frequency").alias("known_payments"),
        F.size(F.filter(abs_diffs, lambda diff: diff > TOLERANCE)).alias(
            "differing_features"
        ),
        F.col("sent").alias("sent_probability"),
        credit_score(F.col("sent")).alias("sent_score"),
        F.col("rebuilt").alias("rebuilt_probability"),
        credit_score(F.col("rebuilt")).alias("rebuilt_score"),
    )
