import math

import numpy as np
import pytest

from riskloom.operators.metrics import evaluate
from riskloom.plans import evaluation, evaluation_sql
from tests import oracles
from tests.support import add_file, assert_matches_sql, at, collect_by_key


def make_predictions(run_id, pairs, holdout="test"):
    return [
        dict(
            run_id=run_id,
            customer_id=customer_id,
            holdout=holdout,
            actual=label,
            probability=p,
        )
        for customer_id, (label, p) in enumerate(pairs)
    ]


def test_metrics_match_hand_computed_values(spark):
    pairs = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.5), (0, 0.1), (0, 0.1)]
    row = evaluate(
        spark.createDataFrame(pairs, "actual int, probability double"), []
    ).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (2, 1, 1, 3)
    metrics = (
        row.accuracy,
        row.precision,
        row.recall,
        row.f1,
        row.roc_auc,
        row.ks,
        row.brier,
    )
    assert metrics == pytest.approx(
        (5 / 7, 2 / 3, 2 / 3, 2 / 3, 19 / 24, 0.5, 1.32 / 7)
    )
    variance = (
        np.var([1, 7 / 8, 1 / 2], ddof=1) / 3 + np.var([1 / 2, 2 / 3, 1, 1], ddof=1) / 4
    )
    assert row.standard_error == pytest.approx(math.sqrt(variance))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.classification_metrics, evaluation_sql.THRESHOLD_METRICS),
        (evaluation.roc_auc, evaluation_sql.ROC_AUC),
        (evaluation.auc_confidence_interval, evaluation_sql.AUC_INTERVALS),
        (evaluation.score_cutoff_table, evaluation_sql.SCORE_CUTOFFS),
    ],
    ids=["thresholds", "auc", "intervals", "cut-offs"],
)
def test_metrics_handle_invalid_rows_ties_and_missing_classes(
    spark, data_dir, job, sql
):
    invalid = [
        (None, 0.3),
        (2, 0.3),
        (1, None),
        (1, math.nan),
        (0, -1.0),
        (1, 1.5),
        (0, math.inf),
    ]
    runs = [
        invalid,
        [*invalid, (0, 0.2), (0, 0.5)],
        [(1, 0.5), (1, 0.5), (0, 0.5), (0, 0.5)],
        [(1, 1.0), (0, 0.0), (0, -0.0)],
        [(1, 0.0), (1, 0.9), (1, 0.9), (0, -0.0), (0, 0.1)],
    ]
    rows = [
        row
        for run_id, pairs in enumerate(runs)
        for row in make_predictions(run_id, pairs)
    ]
    add_file(data_dir, "run_predictions", rows)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_approx_auc_handles_narrow_score_range_ties_and_class_imbalance(
    spark, data_dir
):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6000)
    probabilities = oracles.sigmoid(labels + rng.normal(size=6000))
    runs = [
        (labels, probabilities),
        (labels, 0.5 + 1e-9 * probabilities),
        (labels, np.round(probabilities * 2) / 2),
        ((np.arange(6000) < 3).astype(int), probabilities),
        (np.array([0, 1, 1]), np.array([0.4, 0.4, 0.6])),
    ]
    for run_id, (y_true, p) in enumerate(runs):
        add_file(
            data_dir,
            "run_predictions",
            make_predictions(run_id, zip(y_true.tolist(), p.tolist())),
        )
    add_file(data_dir, "run_predictions", make_predictions(9, [(1, 0.5), (0, None)]))
    estimates = collect_by_key(evaluation.approx_roc_auc(spark, data_dir), "run_id")
    assert estimates[9][1:] == (1, 0, None)
    for run_id, (y_true, p) in enumerate(runs):
        assert estimates[run_id][1:3] == (y_true.sum(), (1 - y_true).sum())
        exact_auc = oracles.pairwise_auc(y_true, p)
        assert estimates[run_id].auc_estimate == pytest.approx(exact_auc, abs=0.003)


def test_ranks_runs_by_cv_auc_and_families_by_test_auc(spark, data_dir, output_dir):
    perfect = [(1, 0.9), (0, 0.1)]
    chance = [(1, 0.5), (0, 0.5)]
    inverted = [(1, 0.1), (0, 0.9)]
    runs = [
        (1, "boosted_trees", 1, [perfect, perfect, perfect, perfect]),
        (1, "random_forest", 2, [perfect, perfect, perfect, chance]),
        (1, "random_forest", 1, [perfect, perfect, perfect, perfect]),
        (1, "logistic_regression", 1, [perfect, perfect, chance, perfect]),
        (1, "logistic_regression", 2, [perfect, perfect, perfect, chance]),
        (2, "logistic_regression", 1, [perfect, perfect, perfect, []]),
        (2, "random_forest", 1, [perfect, perfect, perfect[:1], perfect]),
        (2, "boosted_trees", 1, [perfect, perfect, perfect, inverted]),
    ]
    for run_id, (experiment, family, candidate, predictions) in enumerate(runs):
        run = dict(
            experiment_id=experiment, model_family=family, candidate_no=candidate
        )
        run |= dict(run_id=run_id, params="{}", started_at=at("2024-01-01"))
        add_file(data_dir, "training_runs", [run])
        for holdout, pairs in zip(["fold_0", "fold_1", "fold_2", "test"], predictions):
            add_file(
                data_dir, "run_predictions", make_predictions(run_id, pairs, holdout)
            )

    for _ in range(2):
        leaderboard = collect_by_key(
            evaluation.model_leaderboard(spark, data_dir, output_dir), "run_id"
        )
        auc_by_run = {run: row.roc_auc for run, row in leaderboard.items()}
        assert auc_by_run == {0: 1, 2: 1, 4: 0.5, 5: None, 7: 0}
        best_models = evaluation.best_model(spark, data_dir, output_dir).collect()
        assert [(row.experiment_id, row.run_id) for row in best_models] == [(1, 2)]
