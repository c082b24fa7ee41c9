"""DuckDB reference queries for the final results of the streaming jobs."""

from riskloom.plans.features_sql import FEATURES_WITH_LOADS, days_between_sql
from riskloom.plans.scoring_sql import (
    CUSTOMER_SCORES,
    DISTINCT_SCORES,
    REJECTED_REQUESTS,
)
from riskloom.plans.segmentation_sql import LATEST_TIME, rfm_as_of_sql

DAILY_TOTALS = """
SELECT coalesce(strftime(transaction_start_time, '%Y-%m-%d'), 'unknown') AS payment_day,
       count(*) AS payments,
       count(*) FILTER (loaded_at > transaction_start_time + INTERVAL 24 HOUR) AS late_payments,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS debit_sum,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount < 0), 0) AS credit_sum
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_day
"""

LIVE_RFM = rfm_as_of_sql(LATEST_TIME)

LIVE_SCORES = f"""
SELECT customer_id, frequency, modal_category, modal_channel, risk_probability, credit_score
FROM ({FEATURES_WITH_LOADS}) JOIN ({CUSTOMER_SCORES}) USING (customer_id)
"""

ANSWERS = f"""
SELECT request_id, r.customer_id, r.received_at, risk_probability, credit_score, reason
FROM score_requests r
LEFT JOIN ({DISTINCT_SCORES}) USING (request_id)
LEFT JOIN (SELECT DISTINCT request_id, reason FROM ({REJECTED_REQUESTS})) USING (request_id)
"""

DAILY_REQUESTS = f"""
SELECT CAST(received_at AS DATE) AS request_day, count(*) AS requests,
       count(*) FILTER (reason IS NULL) AS scored,
       count(*) FILTER (reason = 'malformed_record') AS malformed_record,
       count(*) FILTER (reason = 'missing_feature') AS missing_feature,
       count(*) FILTER (reason = 'unknown_feature') AS unknown_feature,
       count(*) FILTER (reason = 'invalid_value') AS invalid_value,
       count(*) FILTER (risk_probability > 0.5) AS high_risk, avg(credit_score) AS mean_score
FROM ({ANSWERS}) GROUP BY request_day
"""

SILENCES = f"""
SELECT *, {days_between_sql("silent_from", f"coalesce(resumed_at, {LATEST_TIME})")} AS silent_days
FROM (SELECT customer_id, silent_from,
             lead(silent_from) OVER (PARTITION BY customer_id ORDER BY silent_from) AS resumed_at
      FROM (SELECT DISTINCT customer_id, transaction_start_time AS silent_from FROM payments)
      WHERE customer_id IS NOT NULL AND silent_from IS NOT NULL)
WHERE silent_days >= 30
"""

SCORED_LOANS = f"""
SELECT loan_id, request_id, l.customer_id, opened_at, risk_probability, credit_score, defaulted
FROM loan_outcomes l JOIN ({DISTINCT_SCORES}) USING (request_id)
WHERE opened_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR
"""
