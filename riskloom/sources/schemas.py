"""Input table schemas and DataFrame schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Payment transaction schema, in the column order of a typical source file.
TRANSACTION_SCHEMA = {
    "transaction_id": "bigint",
    "batch_id": "bigint",
    "account_id": "bigint",
    "subscription_id": "bigint",
    "customer_id": "bigint",
    "currency_code": "string",
    "country_code": "int",
    "provider_id": "string",
    "product_id": "string",
    "product_category": "string",
    "channel_id": "string",
    "amount": "double",
    "abs_value": "double",
    "transaction_start_time": "timestamp_ntz",
    "pricing_strategy": "string",
    "fraud_result": "int",
}

# CSV headers are the column names in CamelCase, except that abs_value maps to "Value".
CSV_HEADERS = {name: name.title().replace("_", "") for name in TRANSACTION_SCHEMA} | {
    "abs_value": "Value"
}

RFM_INPUTS = ("customer_id", "amount", "transaction_start_time")
FEATURE_INPUTS = (*RFM_INPUTS, "product_category", "channel_id")

TABLE_SCHEMAS = {
    "payments": TRANSACTION_SCHEMA | {"loaded_at": "timestamp_ntz"},
    "payment_lines": {"file_name": "string", "line_no": "int", "line_text": "string"},
    "score_requests": {
        "request_id": "bigint",
        "customer_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "customer_labels": {"customer_id": "bigint", "is_high_risk": "int"},
    "loan_outcomes": {
        "loan_id": "bigint",
        "customer_id": "bigint",
        "request_id": "bigint",
        "opened_at": "timestamp_ntz",
        "principal": "double",
        "closed_at": "timestamp_ntz",
        "defaulted": "int",
    },
    "run_predictions": {
        "run_id": "bigint",
        "customer_id": "bigint",
        "holdout": "string",
        "actual": "int",
        "probability": "double",
    },
    "training_runs": {
        "run_id": "bigint",
        "experiment_id": "bigint",
        "model_family": "string",
        "candidate_no": "int",
        "params": "string",
        "started_at": "timestamp_ntz",
    },
    "model_versions": {
        "model_id": "bigint",
        "model_family": "string",
        "registered_at": "timestamp_ntz",
        "feature_names": "array<string>",
        "baseline": "array<double>",
        "intercept": "double",
        "weights": "array<double>",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model_id": "bigint",
        "nodes": (
            "array<struct<feature:string,threshold:double,"
            "left_node:int,right_node:int,leaf_value:double>>"
        ),
    },
    "segment_centers": {
        "cluster_id": "bigint",
        **{
            f"{measure}_{suffix}": "double"
            for measure in ("monetary", "frequency", "recency")
            for suffix in ("center", "low", "high")
        },
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unexpected type."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with ``SchemaError`` if a required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def require_types(df: DataFrame, schema: Mapping[str, str]) -> None:
    """Fail fast with ``SchemaError`` if a required column is missing or has the wrong type."""
    require_columns(df, schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {data_type}"
        for name, data_type in schema.items()
        if actual_types[name] != data_type
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
