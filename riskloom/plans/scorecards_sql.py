"""DuckDB reference queries for the binning jobs."""

from riskloom.operators.encoding import STATISTIC_INPUTS
from riskloom.operators.woe import WOE_COLUMNS
from riskloom.plans.features_sql import FEATURES, LABELLED_FEATURES


def statistic_values_sql(features: str) -> str:
    """Return SQL that unpivots features to one row per customer and statistic."""
    return f"""
    SELECT customer_id, unnest({list(STATISTIC_INPUTS)}) AS feature,
           unnest([{", ".join(STATISTIC_INPUTS.values())}]) AS feature_value
    FROM ({features})"""


def decile_edges_sql(features: str) -> str:
    """Return SQL for the list of nine decile edges of each statistic."""
    return f"""
    SELECT feature, [sorted[(i * len(sorted) + 9) // 10] FOR i IN range(1, 10)] AS edges
    FROM (SELECT feature, list_sort(list(feature_value)) AS sorted
          FROM ({statistic_values_sql(features)}) GROUP BY feature)"""


BIN_NUMBER = "len([edge FOR edge IN edges IF feature_value - edge > 1e-6])"

_WOE = """coalesce(ln(((goods + 0.5e0) / nullif(sum(goods) OVER (PARTITION BY feature), 0))
    / ((bads + 0.5e0) / nullif(sum(bads) OVER (PARTITION BY feature), 0))), 0)"""

_CUSTOMER_BINS = f"""
SELECT customer_id, feature, CAST({BIN_NUMBER} AS VARCHAR) AS bin,
       edges[{BIN_NUMBER} + 1] AS upper_edge
FROM ({statistic_values_sql(FEATURES)}) LEFT JOIN ({decile_edges_sql(LABELLED_FEATURES)}) USING (feature)
UNION ALL
SELECT customer_id, unnest(['Cat', 'Channel']), unnest([modal_category, modal_channel]), NULL
FROM ({FEATURES})
"""

WOE_BINS = f"""
SELECT *, {_WOE} AS woe
FROM (SELECT feature, bin, upper_edge, count(*) FILTER (is_high_risk = 0) AS goods,
             count(*) FILTER (is_high_risk = 1) AS bads
      FROM ({_CUSTOMER_BINS}) JOIN customer_labels USING (customer_id)
      WHERE is_high_risk IN (0, 1) GROUP BY ALL)
"""

INFORMATION_VALUES = f"""
SELECT *, CAST(row_number() OVER (ORDER BY round(information_value, 9) DESC, feature) AS INT)
              AS iv_rank
FROM (SELECT feature, count(*) AS bins, coalesce(sum(gap * woe), 0) AS information_value
      FROM (SELECT *, goods / nullif(sum(goods) OVER (PARTITION BY feature), 0)
                      - bads / nullif(sum(bads) OVER (PARTITION BY feature), 0) AS gap
            FROM ({WOE_BINS}))
      GROUP BY feature)
"""

_ENCODED = ", ".join(
    f"coalesce(max(woe) FILTER (feature = '{name}'), 0) AS {column}"
    for name, column in WOE_COLUMNS.items()
)
WOE_FEATURES = f"""
SELECT customer_id, {_ENCODED}
FROM ({_CUSTOMER_BINS}) LEFT JOIN ({WOE_BINS}) USING (feature, bin) GROUP BY customer_id
"""
