"""DuckDB reference queries for the scoring jobs."""

from riskloom.plans.features_sql import (
    FEATURES,
    LATEST_MODEL,
    customer_inputs_sql,
    input_names_sql,
)

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def credit_score_sql(probability: str) -> str:
    """Return a SQL expression that converts a finite probability to a credit score."""
    return f"CAST(floor(least(greatest(850 - {probability} * 550, 300), 850)) AS INT)"


def score_band_sql(score: str) -> str:
    """Return a SQL expression for the lower bound of a score's band."""
    return f"least({score} // 50 * 50, 800)"


def probabilities_sql(inputs_query: str, key: str) -> str:
    """Build a query that scores rows of ``model_id, key, feature_index, feature, feature_value``."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({inputs_query}),
    nodes AS MATERIALIZED (
        SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
        FROM model_trees),
    walk AS (
        SELECT model_id, {key}, tree_id, node
        FROM inputs JOIN nodes USING (model_id) WHERE feature_index = 0 AND place = 0
        UNION ALL
        SELECT s.model_id, s.{key}, s.tree_id, n.node
        FROM (SELECT w.*, if(i.feature_value <= w.node.threshold, w.node.left_node,
                             w.node.right_node) AS place
              FROM walk w JOIN inputs i
                  ON i.model_id = w.model_id AND i.{key} = w.{key} AND i.feature = w.node.feature) s
        JOIN nodes n USING (tree_id, place)),
    terms AS (
        SELECT model_id, {key}, node.leaf_value AS term FROM walk
        UNION ALL
        SELECT model_id, {key}, weights[feature_index + 1] * feature_value
        FROM inputs JOIN model_versions USING (model_id))
    SELECT model_id, {key},
           CASE WHEN model_family = 'random_forest' THEN avg(term)
                ELSE 1 / (1 + exp(least(-intercept - sum(term), 700))) END AS risk_probability
    FROM terms JOIN model_versions USING (model_id)
    GROUP BY model_id, {key}, model_family, intercept"""


_REQUEST_FEATURES = f"""
WITH objects AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.features') = 'OBJECT' THEN body -> '$.features' END
    END AS features
    FROM score_requests),
texts AS (
    SELECT request_id, unnest(json_keys(features)) AS feature,
           generate_subscripts(json_keys(features), 1) AS place, unnest(features ->> '$.*') AS text
    FROM objects),
members AS (
    SELECT request_id, feature,
           CASE WHEN text = 'true' THEN 1 WHEN text = 'false' THEN 0
                WHEN regexp_full_match(text, '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE) END AS feature_value
    FROM texts QUALIFY place = max(place) OVER (PARTITION BY request_id, feature)),
expected AS ({input_names_sql(LATEST_MODEL)})
SELECT model_id, request_id, feature_index, feature, feature_value,
       CASE WHEN features IS NULL THEN 'malformed_record'
            WHEN count(feature_index) OVER request < (SELECT count(*) FROM expected)
                THEN 'missing_feature'
            WHEN count(feature_index) OVER request < count(*) OVER request THEN 'unknown_feature'
            WHEN count(feature_value) OVER request < count(*) OVER request THEN 'invalid_value'
       END AS reason
FROM objects LEFT JOIN members USING (request_id) LEFT JOIN expected USING (feature)
WINDOW request AS (PARTITION BY request_id)
"""

_ACCEPTED_REQUEST_FEATURES = (
    f"SELECT * EXCLUDE (reason) FROM ({_REQUEST_FEATURES}) WHERE reason IS NULL"
)

REQUEST_INPUTS = f"SELECT * EXCLUDE (model_id) FROM ({_ACCEPTED_REQUEST_FEATURES})"

REJECTED_REQUESTS = f"""
SELECT request_id, customer_id, reason, body
FROM score_requests JOIN (SELECT DISTINCT request_id, reason FROM ({_REQUEST_FEATURES})) USING (request_id)
WHERE reason IS NOT NULL
"""

DISTINCT_SCORES = f"""
SELECT *, {credit_score_sql("risk_probability")} AS credit_score
FROM ({probabilities_sql(_ACCEPTED_REQUEST_FEATURES, "request_id")})
JOIN (SELECT DISTINCT request_id, customer_id, received_at FROM score_requests) USING (request_id)
"""

REQUEST_SCORES = f"""
SELECT request_id, r.customer_id, model_id, risk_probability, credit_score
FROM score_requests r JOIN ({DISTINCT_SCORES}) USING (request_id)
"""

LATEST_SCORES = f"""
SELECT customer_id, request_id, received_at, risk_probability, credit_score,
       lead(credit_score) OVER newest_first AS previous_score,
       count(*) OVER (PARTITION BY customer_id) AS requests
FROM ({DISTINCT_SCORES}) WHERE customer_id IS NOT NULL
WINDOW newest_first AS (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC)
QUALIFY row_number() OVER newest_first = 1
"""


def predictions_sql(models: str) -> str:
    """Build a query for the probability and predicted class per model and customer."""
    return f"""
    SELECT *, CAST(risk_probability > 0.5 AS INT) AS prediction
    FROM ({probabilities_sql(customer_inputs_sql(models), "customer_id")})"""


ALL_PREDICTIONS = predictions_sql("model_versions")

CUSTOMER_SCORES = f"""
SELECT customer_id, model_id, risk_probability, {credit_score_sql("risk_probability")} AS credit_score,
       NOT list_has_all(feature_names, ['Cat_' || modal_category, 'Channel_' || modal_channel])
           AS has_unseen_mode
FROM ({predictions_sql(LATEST_MODEL)})
JOIN ({FEATURES}) USING (customer_id) JOIN model_versions USING (model_id)
"""

BAND_MIGRATIONS = f"""
WITH banded AS MATERIALIZED (
    SELECT *, {score_band_sql(credit_score_sql("risk_probability"))} AS band FROM ({ALL_PREDICTIONS}))
SELECT other.model_id, served.band AS champion_band, other.band AS challenger_band,
       count(*) AS customers,
       count(*) FILTER (served.prediction <> other.prediction) AS class_changes,
       avg(served.risk_probability) AS champion_probability,
       avg(other.risk_probability) AS challenger_probability
FROM banded served JOIN banded other USING (customer_id)
WHERE served.model_id = (SELECT model_id FROM {LATEST_MODEL}) AND other.model_id <> served.model_id
GROUP BY ALL
"""
