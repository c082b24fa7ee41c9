"""DuckDB reference queries for the feature jobs."""

from riskloom.operators.encoding import STATISTIC_INPUTS

FINITE_AMOUNT = "CASE WHEN isfinite(amount) THEN amount END"


def days_between_sql(start: str, end: str) -> str:
    """Return SQL for the number of elapsed 24-hour days, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS BIGINT)"


def raw_statistics_sql(relation: str, key: str) -> str:
    """Return SQL for the nine payment statistics per key, null where undefined."""
    return f"""
    SELECT {key}, sum(a) AS amount_sum, avg(a) AS amount_mean, stddev_samp(a) AS amount_std,
           min(a) AS amount_min, max(a) AS amount_max, avg(hour(t)) AS hour_mean,
           stddev_samp(hour(t)) AS hour_std, avg(day(t)) AS day_mean, avg(month(t)) AS month_mean
    FROM (SELECT {key}, {FINITE_AMOUNT} AS a, transaction_start_time AS t FROM {relation})
    WHERE {key} IS NOT NULL GROUP BY {key}"""


FILLED_STATISTICS = ", ".join(
    f"coalesce({s}, 0) AS {s}" for s in STATISTIC_INPUTS.values()
)


def _mode_sql(relation: str, key: str, column: str) -> str:
    return f"""
    SELECT {key}, {column} FROM {relation} WHERE {column} IS NOT NULL GROUP BY {key}, {column}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1"""


def build_features_sql(relation: str, key: str) -> str:
    """Return SQL for the payment statistics and modes per key."""
    return f"""
    SELECT {key}, {FILLED_STATISTICS},
           coalesce(product_category, 'Unknown') AS modal_category,
           coalesce(channel_id, 'Unknown') AS modal_channel
    FROM ({raw_statistics_sql(relation, key)})
    LEFT JOIN ({_mode_sql(relation, key, "product_category")}) USING ({key})
    LEFT JOIN ({_mode_sql(relation, key, "channel_id")}) USING ({key})"""


FEATURES = build_features_sql("payments", "customer_id")

INDEXED_FEATURES = f"""
SELECT *, CAST(dense_rank() OVER (ORDER BY modal_category) - 1 AS INT) AS category_index,
       CAST(dense_rank() OVER (ORDER BY modal_channel) - 1 AS INT) AS channel_index
FROM ({FEATURES})
"""

LATEST_MODEL = (
    "(SELECT * FROM model_versions ORDER BY registered_at DESC, model_id DESC LIMIT 1)"
)

VOCABULARY = f"""
SELECT feature, CAST(8 + row_number() OVER (ORDER BY feature) AS INT) AS feature_index,
       count(*) AS customers,
       feature IN (SELECT unnest(feature_names) FROM {LATEST_MODEL}) AS known_to_model
FROM (SELECT unnest(['Cat_' || modal_category, 'Channel_' || modal_channel]) AS feature
      FROM ({FEATURES}))
GROUP BY feature
"""


def input_names_sql(models: str) -> str:
    """Return SQL that yields one row per model and input feature."""
    return f"""
    SELECT model_id, CAST(generate_subscripts(feature_names, 1) - 1 AS INT) AS feature_index,
           unnest(feature_names) AS feature
    FROM {models}"""


def customer_inputs_sql(
    models: str, features: str = FEATURES, key: str = "customer_id"
) -> str:
    """Return SQL for model inputs in long format: one row per model, key and input feature."""
    statistics = " ".join(
        f"WHEN '{name}' THEN {s}" for name, s in STATISTIC_INPUTS.items()
    )
    return f"""
    SELECT model_id, {key}, feature_index, feature,
           CASE feature {statistics} WHEN 'Cat_' || modal_category THEN 1
                WHEN 'Channel_' || modal_channel THEN 1 ELSE 0 END AS feature_value
    FROM ({features}), ({input_names_sql(models)})"""


FEATURE_MATRIX = (
    f"SELECT * EXCLUDE (model_id) FROM ({customer_inputs_sql(LATEST_MODEL)})"
)

LABELLED_FEATURES = f"""
SELECT * FROM ({FEATURES}) JOIN customer_labels USING (customer_id) WHERE is_high_risk IN (0, 1)
"""

FEATURES_WITH_LOADS = f"""
SELECT * FROM ({FEATURES}) JOIN (
    SELECT customer_id, count(*) AS frequency,
           count(DISTINCT date_trunc('month', loaded_at)) AS increments,
           max(loaded_at) AS last_loaded_at
    FROM payments GROUP BY customer_id) USING (customer_id)
"""

FEATURES_AT_OPENING = f"""
WITH known AS (
    SELECT l.loan_id, l.customer_id, l.opened_at, p.* EXCLUDE (customer_id)
    FROM loan_outcomes l LEFT JOIN payments p ON p.customer_id = l.customer_id
        AND p.transaction_start_time < l.opened_at AND p.loaded_at <= l.opened_at),
counted AS (
    SELECT loan_id, customer_id, count(transaction_id) AS frequency,
           {days_between_sql("max(transaction_start_time)", "opened_at")} AS recency
    FROM known GROUP BY loan_id, customer_id, opened_at)
SELECT loan_id, customer_id, f.* EXCLUDE (loan_id), frequency, recency
FROM ({build_features_sql("known", "loan_id")}) f JOIN counted USING (loan_id)
"""
