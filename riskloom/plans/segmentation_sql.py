"""DuckDB reference queries for the segmentation jobs that do not fit a model."""

from riskloom.operators.rfm import MEASURES
from riskloom.plans.features_sql import FINITE_AMOUNT, days_between_sql

LATEST_TIME = "(SELECT max(transaction_start_time) FROM payments)"


def rfm_as_of_sql(reference_time: str) -> str:
    """Build a query for each customer's RFM metrics and last payment timestamp."""
    return f"""
    SELECT customer_id, coalesce(sum({FINITE_AMOUNT}), 0) AS monetary, count(*) AS frequency,
           {days_between_sql("max(transaction_start_time)", reference_time)} AS recency,
           max(transaction_start_time) AS last_time
    FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id"""


RFM = f"""
SELECT * EXCLUDE (last_time), {LATEST_TIME} AS reference_time FROM ({rfm_as_of_sql(LATEST_TIME)})
"""

RFM_AT_REPORTING_TIME = rfm_as_of_sql("TIMESTAMP '2024-10-15 12:00:00'")

_SCALED = ", ".join(
    f"coalesce(({m} - min({m}) OVER ()) / nullif(max({m}) OVER () - min({m}) OVER (), 0), 0)"
    f" AS {m}_scaled"
    for m in MEASURES
)
SCALED_RFM = f"SELECT customer_id, {_SCALED} FROM ({RFM}) WHERE recency IS NOT NULL"

MONTHLY_SNAPSHOTS = f"""
SELECT CAST(midnight AS DATE) AS snapshot_date, customer_id,
       coalesce(sum({FINITE_AMOUNT}), 0) AS monetary, count(*) AS frequency,
       {days_between_sql("max(transaction_start_time)", "midnight")} AS recency
FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH) m(midnight)
JOIN payments ON transaction_start_time < midnight
WHERE customer_id IS NOT NULL GROUP BY midnight, customer_id
"""


def _nearest_centroids_sql(rfm_query: str, partition_by: str) -> str:
    distance = " + ".join(
        f"pow(({m} - {m}_low) / ({m}_high - {m}_low) - {m}_center, 2)" for m in MEASURES
    )
    return f"""
    SELECT r.*, cluster_id, {distance} AS squared_distance
    FROM ({rfm_query}) r, segment_centers WHERE recency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY squared_distance, cluster_id) = 1"""


_ASSIGNED = _nearest_centroids_sql(RFM, "customer_id")

ASSIGNMENTS = f"SELECT customer_id, cluster_id, squared_distance FROM ({_ASSIGNED})"

CLUSTER_PROFILE = f"""
SELECT *, row_number() OVER (ORDER BY risk_score DESC, cluster_id) = 1 AS is_riskiest
FROM (SELECT cluster_id, count(*) AS customers, avg(monetary) AS monetary_mean,
             avg(frequency) AS frequency_mean, avg(recency) AS recency_mean,
             avg(recency) - avg(monetary) - avg(frequency) AS risk_score
      FROM ({_ASSIGNED}) GROUP BY cluster_id)
"""

HIGH_RISK_FLAGS = f"""
WITH riskiest AS (SELECT cluster_id FROM ({CLUSTER_PROFILE}) WHERE is_riskiest)
SELECT customer_id, CAST(cluster_id = (SELECT cluster_id FROM riskiest) AS INT) AS is_high_risk
FROM ({ASSIGNMENTS})
"""

SEGMENT_MIGRATIONS = f"""
SELECT snapshot_date, from_cluster, to_cluster, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_cluster) AS share
FROM (SELECT snapshot_date, cluster_id AS to_cluster,
             lag(cluster_id, 1, -1) OVER (PARTITION BY customer_id ORDER BY snapshot_date)
                 AS from_cluster
      FROM ({_nearest_centroids_sql(MONTHLY_SNAPSHOTS, "snapshot_date, customer_id")}))
GROUP BY snapshot_date, from_cluster, to_cluster
"""
