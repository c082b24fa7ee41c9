"""DuckDB reference queries for the exact evaluation jobs."""

from riskloom.plans.scoring_sql import credit_score_sql

# Parquet statistics ignore NaN, so DuckDB may skip the range check on a file that contains NaN.
_IS_VALID_PREDICTION = """coalesce(
    actual IN (0, 1) AND probability BETWEEN 0 AND 1 AND isfinite(probability), false)"""

THRESHOLD_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT run_id, holdout, count(*) FILTER (NOT usable) AS skipped,
             count(*) FILTER (usable AND probability > 0.5 AND actual = 1) AS tp,
             count(*) FILTER (usable AND probability > 0.5 AND actual = 0) AS fp,
             count(*) FILTER (usable AND probability <= 0.5 AND actual = 1) AS fn,
             count(*) FILTER (usable AND probability <= 0.5 AND actual = 0) AS tn
      FROM (SELECT *, {_IS_VALID_PREDICTION} AS usable FROM run_predictions)
      GROUP BY run_id, holdout HAVING bool_or(usable))
"""


def _midrank_sql(group_keys: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {group_keys}, probability)"
    return f"(rank() OVER (PARTITION BY {group_keys} ORDER BY probability) + ({tie_count} - 1) / 2)"


def placements_sql(source: str, group_keys: str) -> str:
    """Build a query that adds each prediction's placement value.

    This is the fraction of the opposite class with a lower probability, counting ties as half.
    """
    class_keys = f"{group_keys}, actual"
    other_class_count = f"count(*) OVER (PARTITION BY {group_keys}) - count(*) OVER (PARTITION BY {class_keys})"
    return f"""
    SELECT *, ({_midrank_sql(group_keys)} - {_midrank_sql(class_keys)}) / nullif({other_class_count}, 0) AS placement
    FROM {source}"""


_PLACEMENTS = placements_sql(
    f"run_predictions WHERE {_IS_VALID_PREDICTION}", "run_id, holdout"
)

ROC_AUC = f"""
SELECT run_id, holdout, count(*) FILTER (actual = 1) AS positives,
       count(*) FILTER (actual = 0) AS negatives, avg(placement) FILTER (actual = 1) AS roc_auc
FROM ({_PLACEMENTS}) GROUP BY run_id, holdout
"""

AUC_INTERVALS = f"""
SELECT *,
       CASE WHEN standard_error >= 0 THEN greatest(roc_auc - 1.96 * standard_error, 0) END
           AS auc_low,
       CASE WHEN standard_error >= 0 THEN least(roc_auc + 1.96 * standard_error, 1) END AS auc_high
FROM (SELECT run_id, avg(placement) FILTER (actual = 1) AS roc_auc,
             sqrt(var_samp(placement) FILTER (actual = 1) / count(*) FILTER (actual = 1)
                  + var_samp(placement) FILTER (actual = 0) / count(*) FILTER (actual = 0))
                 AS standard_error
      FROM ({_PLACEMENTS}) WHERE holdout = 'test' GROUP BY run_id)
"""

LEADERBOARD = f"""
WITH aucs AS ({ROC_AUC}),
competing AS (
    SELECT *, max(cv_roc_auc) OVER (PARTITION BY experiment_id, model_family) AS top
    FROM training_runs JOIN (
        SELECT run_id, avg(roc_auc) AS cv_roc_auc FROM aucs
        WHERE holdout IN ('fold_0', 'fold_1', 'fold_2')
        GROUP BY run_id HAVING count(roc_auc) = 3) USING (run_id)),
tested AS (
    SELECT * FROM ({THRESHOLD_METRICS}) JOIN aucs USING (run_id, holdout) WHERE holdout = 'test')
SELECT experiment_id, model_family, run_id, params, cv_roc_auc,
       accuracy, "precision", recall, f1, roc_auc
FROM competing LEFT JOIN tested USING (run_id) WHERE cv_roc_auc >= top - 1e-12
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, model_family ORDER BY candidate_no, run_id) = 1
"""

EXPERIMENT_WINNERS = f"""
SELECT experiment_id, model_family, run_id, params, cv_roc_auc, roc_auc
FROM (SELECT *, max(roc_auc) OVER (PARTITION BY experiment_id) AS top FROM ({LEADERBOARD}))
WHERE roc_auc > 0 AND roc_auc >= top - 1e-12
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY list_position(
    ['logistic_regression', 'random_forest', 'boosted_trees'], model_family)) = 1
"""

SCORE_CUTOFFS = f"""
WITH scored AS (
    SELECT run_id, actual, {credit_score_sql("probability")} AS score FROM run_predictions
    WHERE holdout = 'test' AND actual IN (0, 1) AND isfinite(probability))
SELECT run_id, credit_score, count(*) FILTER (score = credit_score) AS customers,
       count(*) FILTER (score >= credit_score) AS approved,
       avg(actual) FILTER (score >= credit_score) AS approved_bad_rate,
       avg(CAST(score < credit_score AS INT)) FILTER (actual = 1) AS true_positive_rate,
       avg(CAST(score < credit_score AS INT)) FILTER (actual = 0) AS false_positive_rate
FROM (SELECT DISTINCT run_id, score AS credit_score FROM scored) JOIN scored USING (run_id)
GROUP BY run_id, credit_score
"""
