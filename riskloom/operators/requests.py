"""Scoring requests: JSON bodies of the form ``{"features": {"<name>": <value>, ...}}``.

Parsing and scoring are row-wise operations, so the same code works in batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.constants import string_array
from riskloom.functions.text import parse_numbers
from riskloom.models.inference import with_score
from riskloom.models.model import RiskModel
from riskloom.operators.projection import with_columns_evaluated_once

# In order of precedence: only the first matching reason is reported.
REJECTION_REASONS = (
    "malformed_record",
    "missing_feature",
    "unknown_feature",
    "invalid_value",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_WRAPPED_BODY_SCHEMA = "array<struct<features:map<string,string>,seal:bigint>>"


def parse_requests(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add the model ``inputs``, matched by feature name, or a rejection ``reason``.

    Numbers and booleans may be quoted. For duplicate feature names, the last value is used.
    """
    expected = string_array(feature_names)
    feature_map = F.col("_members")
    names = F.map_keys(feature_map)
    values = F.map_values(feature_map)
    in_model_order = names == expected

    def get_last_value(name: Column) -> Column:
        return F.get(
            values,
            (F.size(names) - F.array_position(F.reverse(names), name)).cast("int"),
        )

    malformed, missing, unknown, invalid = REJECTION_REASONS
    schema_error = (
        F.when(feature_map.isNull(), malformed)
        .when(in_model_order, None)
        .when(F.size(F.array_except(expected, names)) > 0, missing)
        .when(F.size(F.array_except(names, expected)) > 0, unknown)
    )
    aligned = _with_feature_map(requests).withColumn(
        "_texts",
        F.when(in_model_order, values).otherwise(F.transform(expected, get_last_value)),
    )
    numbers = parse_numbers(F.col("_texts"), len(feature_names))
    all_finite = F.expr(
        "greatest(array_max(_numbers), -array_min(_numbers)) < double('inf')"
    )
    return (
        with_columns_evaluated_once(aligned, _shape=schema_error, _numbers=numbers)
        .withColumn(
            "reason", F.coalesce("_shape", F.when(all_finite, None).otherwise(invalid))
        )
        .withColumn("inputs", F.when(F.col("reason").isNull(), F.col("_numbers")))
        .drop("_members", "_texts", "_shape", "_numbers")
    )


def score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_probability`` and ``credit_score``, or a rejection ``reason``, to each request."""
    return with_score(parse_requests(requests, model.feature_names), model)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the details needed to fix them."""
    invalid_requests = parsed.filter(F.col("reason").isNotNull())
    return invalid_requests.select("request_id", "customer_id", "reason", "body")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``.

    Duplicates are combined before the shuffle, so the result is safe to use in a join.
    """
    return requests.dropDuplicates(["request_id"])


def distinct_inputs(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return the accepted requests, deduplicated, as ``request_id, received_at, inputs``."""
    parsed = accepted(parse_requests(requests, feature_names))
    return deduplicate_requests(parsed.select("request_id", "received_at", "inputs"))


def distinct_scores(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score and deduplicate the accepted requests. Only the output columns are shuffled."""
    scored = with_score(accepted(parse_requests(requests, model.feature_names)), model)
    columns = (
        "request_id",
        "customer_id",
        "received_at",
        "risk_probability",
        "credit_score",
    )
    return deduplicate_requests(scored.select(*columns))


def _with_feature_map(requests: DataFrame) -> DataFrame:
    """Add the ``features`` object, if present, as a string map that retains duplicate keys.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array that ends with a sentinel holding the body's hash. The body is exactly one
    JSON value only if the sentinel is parsed as the second element.
    """
    wrapped_body = F.expr("""concat('[', body, ',{"seal":', xxhash64(body), '}]')""")
    items = F.from_json(wrapped_body, _WRAPPED_BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    is_single_value = F.expr(
        "size(_items) = 2 AND get(_items, 1).seal = xxhash64(body)"
    )

    feature_map = F.when(
        is_single_value & _has_valid_features(), F.expr("_items[0].features")
    )
    return with_columns_evaluated_once(
        requests.withColumn("_items", items), _members=feature_map
    ).drop("_items")


def _has_valid_features() -> Column:
    """Strictly revalidate the few bodies that the first parse may wrongly accept.

    If the "features" key is duplicated, possibly using Unicode escapes, the parser keeps an earlier
    object over a later value of another type. It also accepts non-standard infinity literals.
    Inserting an underscore invalidates those literals. One is also inserted before any brace that
    starts a string, so only an actual JSON object still begins with a brace.
    """
    body = F.col("body")
    has_no_duplicate_key = F.substring_index(body, '"features"', 2) == body
    is_unambiguous = has_no_duplicate_key & ~(
        body.contains("\\u") | body.contains("+I") | body.contains("INF")
    )
    marked_body = F.regexp_replace(body, r'"(?=\{|\\u007[bB])|\+(?=I)|I(?=NF)', "$0_")
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}
    parsed = F.from_json(marked_body, "features string, damage string", options)
    return is_unambiguous | (parsed.features.startswith("{") & parsed.damage.isNull())
