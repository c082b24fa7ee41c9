"""DuckDB reference query for the exact exploration job."""

from riskloom.plans.features_sql import FEATURES
from riskloom.plans.scorecards_sql import statistic_values_sql
from riskloom.plans.segmentation_sql import HIGH_RISK_FLAGS, RFM

CORRELATIONS = f"""
WITH flags AS MATERIALIZED ({HIGH_RISK_FLAGS}),
variables AS MATERIALIZED (
    SELECT * FROM ({statistic_values_sql(FEATURES)}) SEMI JOIN flags USING (customer_id)
    UNION ALL
    SELECT customer_id, unnest(['Frequency', 'Recency', 'is_high_risk']),
           unnest([frequency, recency, is_high_risk])
    FROM flags JOIN ({RFM}) USING (customer_id))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS customers,
       nullif(corr(a.feature_value, b.feature_value), 'NaN') AS correlation
FROM variables a JOIN variables b ON a.customer_id = b.customer_id AND a.feature < b.feature
GROUP BY ALL
"""
