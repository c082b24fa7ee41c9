"""DuckDB reference queries for the monitoring jobs that do not fit a model."""

from riskloom.plans import features_sql, scoring_sql
from riskloom.plans.evaluation_sql import placements_sql
from riskloom.plans.features_sql import FEATURE_MATRIX, FEATURES, FEATURES_AT_OPENING
from riskloom.plans.scorecards_sql import BIN_NUMBER, decile_edges_sql
from riskloom.plans.scoring_sql import (
    CUSTOMER_SCORES,
    DISTINCT_SCORES,
    REQUEST_INPUTS,
    score_band_sql,
)
from riskloom.plans.segmentation_sql import HIGH_RISK_FLAGS, RFM

_CLOSED_LOANS = """(
    SELECT *, CAST(date_trunc('month', opened_at) AS DATE) AS loan_month
    FROM loan_outcomes WHERE defaulted IN (0, 1))"""
_REQUEST_MONTH = "CAST(date_trunc('month', received_at) AS DATE) AS request_month"
_PSI = "sum((greatest(a, 1e-4) - greatest(e, 1e-4)) * ln(greatest(a, 1e-4) / greatest(e, 1e-4)))"

PROXY_LABEL_METRICS = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (SELECT loan_month, count(*) AS loans, count(*) FILTER (is_high_risk IS NULL) AS unlabelled,
             count(*) FILTER (is_high_risk = 1 AND defaulted = 1) AS tp,
             count(*) FILTER (is_high_risk = 1 AND defaulted = 0) AS fp,
             count(*) FILTER (is_high_risk = 0 AND defaulted = 1) AS fn,
             count(*) FILTER (is_high_risk = 0 AND defaulted = 0) AS tn
      FROM {_CLOSED_LOANS} LEFT JOIN ({HIGH_RISK_FLAGS}) USING (customer_id) GROUP BY loan_month)
"""

FALSE_POSITIVES_BY_SPENDING = f"""
WITH ranked AS (
    SELECT CAST(1 + 10 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT)
               AS spend_decile,
           customer_id IN (SELECT customer_id FROM {_CLOSED_LOANS}
                           GROUP BY customer_id HAVING max(defaulted) = 0) AS repays,
           is_high_risk, risk_probability
    FROM ({HIGH_RISK_FLAGS})
    JOIN ({RFM}) USING (customer_id) JOIN ({CUSTOMER_SCORES}) USING (customer_id))
SELECT spend_decile, count(*) AS customers, count(*) FILTER (repays) AS reliable,
       count(*) FILTER (repays AND is_high_risk = 1) AS proxy_flagged,
       count(*) FILTER (repays AND risk_probability > 0.5) AS model_flagged,
       avg(is_high_risk) FILTER (repays) AS proxy_share,
       avg(CAST(risk_probability > 0.5 AS INT)) FILTER (repays) AS model_share
FROM ranked GROUP BY spend_decile
"""

_SCORED_LOANS = f"{_CLOSED_LOANS} JOIN ({DISTINCT_SCORES}) USING (request_id)"

DEFAULTS_BY_BAND = f"""
SELECT {score_band_sql("credit_score")} AS score_band, count(*) AS loans,
       count(*) FILTER (defaulted = 1) AS defaults, avg(defaulted) AS default_rate,
       avg(risk_probability) AS mean_probability,
       coalesce(sum(principal) FILTER (isfinite(principal)), 0) AS principal_lent,
       coalesce(sum(principal) FILTER (isfinite(principal) AND defaulted = 1), 0)
           AS principal_defaulted
FROM {_SCORED_LOANS} GROUP BY score_band
"""

PERFORMANCE_BY_MONTH = f"""
WITH judged AS (
    SELECT loan_month, defaulted AS actual, round(risk_probability, 9) AS probability
    FROM {_SCORED_LOANS}),
gaps AS (
    SELECT *, sum(actual) OVER so_far / nullif(sum(actual) OVER whole, 0)
              - sum(1 - actual) OVER so_far / nullif(sum(1 - actual) OVER whole, 0) AS gap
    FROM ({placements_sql("judged", "loan_month")})
    WINDOW whole AS (PARTITION BY loan_month), so_far AS (whole ORDER BY probability))
SELECT loan_month, count(*) AS loans, count(*) FILTER (actual = 1) AS defaults,
       avg(placement) FILTER (actual = 1) AS roc_auc, max(abs(gap)) AS ks,
       avg(pow(probability - actual, 2)) AS brier
FROM gaps GROUP BY loan_month
"""

VINTAGE_CURVES = """
WITH aged AS (
    SELECT *, date_diff('month', opened_at, closed_at) AS months_to_close,
           CAST(unnest(generate_series(0, date_diff('month', opened_at, (
               SELECT max(greatest(opened_at, closed_at)) FROM loan_outcomes)))) AS INT)
               AS months_on_book
    FROM loan_outcomes)
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS loan_month, months_on_book,
       count(*) AS loans,
       count(*) FILTER (defaulted = 1 AND months_to_close <= months_on_book) AS defaults,
       count(*) FILTER (defaulted = 0 AND months_to_close <= months_on_book) AS repaid,
       defaults / loans AS default_rate
FROM aged GROUP BY loan_month, months_on_book
"""

SCORE_STABILITY = f"""
WITH scored AS MATERIALIZED (SELECT {_REQUEST_MONTH}, credit_score FROM ({DISTINCT_SCORES})),
shares AS (
    SELECT request_month, band, count(*) AS requests, avg(credit_score) AS mean_score,
           avg(CAST({score_band_sql("credit_score")} = band AS INT)) AS a
    FROM scored, range(300, 850, 50) bands(band) GROUP BY request_month, band)
SELECT request_month, max(requests) AS requests, max(mean_score) AS mean_score, {_PSI} AS psi
FROM (SELECT *, first(a) OVER (PARTITION BY band ORDER BY request_month) AS e FROM shares)
GROUP BY request_month
"""

_SHARE_IN_BIN = (
    f"avg(CAST(coalesce({BIN_NUMBER}, CAST(feature_value > 0.5 AS INT)) = bin AS INT))"
)

FEATURE_DRIFT = f"""
WITH deciles AS MATERIALIZED ({decile_edges_sql(FEATURES)}),
expected AS (
    SELECT feature, bin, {_SHARE_IN_BIN} AS e
    FROM ({FEATURE_MATRIX}) LEFT JOIN deciles USING (feature), range(10) bins(bin)
    GROUP BY feature, bin),
observed AS (
    SELECT request_month, feature, bin, count(*) AS requests, {_SHARE_IN_BIN} AS a
    FROM ({REQUEST_INPUTS})
    JOIN (SELECT DISTINCT request_id, {_REQUEST_MONTH} FROM score_requests) USING (request_id)
    LEFT JOIN deciles USING (feature), range(10) bins(bin)
    GROUP BY request_month, feature, bin)
SELECT request_month, feature, requests, {_PSI} AS psi
FROM observed JOIN expected USING (feature, bin) GROUP BY request_month, feature, requests
"""

RECENCY_RULES = f"""
WITH judged AS MATERIALIZED (
    SELECT recency, defaulted FROM {_CLOSED_LOANS} JOIN ({FEATURES_AT_OPENING}) USING (loan_id)
    WHERE recency IS NOT NULL),
rules AS (
    SELECT min_recency, count(*) FILTER (recency >= min_recency AND defaulted = 1) AS tp,
           count(*) FILTER (recency >= min_recency AND defaulted = 0) AS fp,
           count(*) FILTER (recency < min_recency AND defaulted = 1) AS fn,
           count(*) FILTER (recency < min_recency AND defaulted = 0) AS tn,
           tp / nullif(tp + fn, 0) - fp / nullif(fp + tn, 0) AS separation
    FROM judged, (SELECT DISTINCT recency AS min_recency FROM judged) GROUP BY min_recency)
SELECT *, min_recency = (
    SELECT min(min_recency) FROM rules
    WHERE coalesce(separation >= (SELECT max(separation) FROM rules) - 1e-12, true)) AS is_best
FROM rules
"""

OPEN_BOOK = f"""
WITH reports AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(opened_at)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(opened_at)) + INTERVAL 1 MONTH,
                                       INTERVAL 1 MONTH)) AS DATE) AS report_date
    FROM loan_outcomes),
scored AS (
    SELECT report_date, l.customer_id, if(isfinite(principal), principal, 0) AS lent,
           risk_probability, credit_score
    FROM reports JOIN loan_outcomes l
        ON opened_at < report_date AND coalesce(closed_at >= report_date, defaulted IS NULL)
    LEFT JOIN ({DISTINCT_SCORES}) s ON s.customer_id = l.customer_id AND received_at < report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, loan_id
                               ORDER BY received_at DESC, s.request_id DESC) = 1)
SELECT report_date, if(credit_score IS NULL, -1, {score_band_sql("credit_score")}) AS score_band,
       count(*) AS loans, count(DISTINCT customer_id) AS borrowers, sum(lent) AS exposure,
       sum(risk_probability) AS expected_defaults,
       sum(risk_probability * lent) AS expected_default_principal
FROM scored GROUP BY ALL
"""

_PAYMENTS_AS_OF_REQUEST = """(
    SELECT request_id, p.*
    FROM (SELECT DISTINCT request_id, customer_id, received_at FROM score_requests) r
    LEFT JOIN payments p ON p.customer_id = r.customer_id
        AND transaction_start_time < received_at AND loaded_at <= received_at)"""
_REBUILT_INPUTS = features_sql.customer_inputs_sql(
    features_sql.LATEST_MODEL,
    features_sql.build_features_sql(_PAYMENTS_AS_OF_REQUEST, "request_id"),
    "request_id",
)

AUDITED_REQUESTS = f"""
SELECT request_id, customer_id, known_payments, differing_features,
       sent.risk_probability AS sent_probability, credit_score AS sent_score,
       rebuilt.risk_probability AS rebuilt_probability,
       {scoring_sql.credit_score_sql("rebuilt.risk_probability")} AS rebuilt_score
FROM ({DISTINCT_SCORES}) sent
JOIN ({scoring_sql.probabilities_sql(_REBUILT_INPUTS, "request_id")}) rebuilt USING (request_id)
JOIN (SELECT request_id, count(transaction_id) AS known_payments
      FROM {_PAYMENTS_AS_OF_REQUEST} GROUP BY request_id) USING (request_id)
JOIN (SELECT request_id,
             CAST(count_if(abs(a.feature_value - b.feature_value) > 1e-4) AS INT) differing_features
      FROM ({REQUEST_INPUTS}) a JOIN ({_REBUILT_INPUTS}) b USING (request_id, feature)
      GROUP BY request_id) USING (request_id)
WHERE customer_id IS NOT NULL
"""
