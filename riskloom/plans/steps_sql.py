"""DuckDB reference queries for the individual pipeline steps."""

from riskloom.operators.features import STATISTICS
from riskloom.plans import features_sql, ingestion_sql
from riskloom.plans.scoring_sql import predictions_sql, credit_score_sql
from riskloom.plans.segmentation_sql import CLUSTER_PROFILE, LATEST_TIME, RFM

_RAW_STATISTICS = features_sql.raw_statistics_sql("payments", "customer_id")

DELIVERED_TIMES = f"""
SELECT file_name, line_no,
       coalesce({ingestion_sql.field_text_sql("transaction_start_time")}, '') AS field_text,
       {ingestion_sql.typed_value_sql("transaction_start_time")} AS transaction_start_time
FROM ({ingestion_sql.DELIVERED_RECORDS})
WHERE {ingestion_sql.HAS_REQUIRED_HEADERS} AND len(fields) = len(header)
"""

TIME_PARTS = """
SELECT transaction_id, CAST(hour(transaction_start_time) AS INT) AS "hour",
       CAST(day(transaction_start_time) AS INT) AS "day",
       CAST(month(transaction_start_time) AS INT) AS "month"
FROM payments
"""

AMOUNT_STATISTICS = f"SELECT customer_id, COLUMNS('^amount_') FROM ({_RAW_STATISTICS})"

TIME_STATISTICS = (
    f"SELECT customer_id, COLUMNS('^(hour|day|month)_') FROM ({_RAW_STATISTICS})"
)

FILLED_STATISTICS = f"""
SELECT customer_id, {features_sql.FILLED_STATISTICS},
       {" + ".join(f"CAST(raw.{name} IS NULL AS INT)" for name in STATISTICS)} AS filled
FROM ({_RAW_STATISTICS}) raw
"""

MODES = (
    f"SELECT customer_id, modal_category, modal_channel FROM ({features_sql.FEATURES})"
)

INDICATORS = f"""
SELECT customer_id, feature, feature_index - {len(STATISTICS)} AS slot
FROM (SELECT customer_id, unnest(['Cat_' || modal_category, 'Channel_' || modal_channel]) AS feature
      FROM ({MODES}))
JOIN ({features_sql.VOCABULARY}) USING (feature)
"""

REFERENCE_TIME = f"SELECT {LATEST_TIME} AS reference_time"

MONETARY = f"SELECT customer_id, monetary FROM ({RFM})"

FREQUENCY = f"SELECT customer_id, frequency FROM ({RFM})"

RECENCY = f"SELECT customer_id, recency FROM ({RFM})"

CLUSTER_RISKS = f"SELECT cluster_id, risk_score FROM ({CLUSTER_PROFILE})"

RISKIEST_CLUSTER = f"""
SELECT cluster_id, customers, risk_score FROM ({CLUSTER_PROFILE}) WHERE is_riskiest
"""

SERVED_PREDICTIONS = predictions_sql(features_sql.LATEST_MODEL)

LOGGED_SCORES = f"""
SELECT run_id, customer_id,
       CASE WHEN isfinite(probability) THEN {credit_score_sql("probability")} END AS credit_score
FROM run_predictions
"""
