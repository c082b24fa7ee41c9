import math

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import features_sql, monitoring, monitoring_sql, scoring_sql
from riskloom.sources.stored_table import Outputs
from tests import oracles
from tests.support import (
    add_file,
    add_model,
    add_payments,
    assert_matches_sql,
    at,
    collect_by_key,
    loan,
    make_payment,
    make_request,
    run_sql,
    sample_dir,
    read_sample_table,
)


def add_scored_loans(data_dir, outcomes):
    """Write a model, plus one score request and loan per (log-odds, defaulted) pair.

    Pairs with equal log-odds produce duplicate requests, so their loans share a request ID.
    """
    add_model(data_dir, "logistic_regression", {"Amount_sum": 0.0}, [1.0])
    add_file(
        data_dir,
        "score_requests",
        [make_request(x, {"Amount_sum": x}) for x, _ in outcomes],
    )
    loans = [
        loan(n, defaulted=label, request_id=x) for n, (x, label) in enumerate(outcomes)
    ]
    add_file(data_dir, "loan_outcomes", loans)


def test_walk_forward_trains_on_loans_closed_before_cutoff(spark, output_dir):
    data_dir = sample_dir("sf0.01")
    result = monitoring.walk_forward_backtest(spark, data_dir, output_dir).toPandas()
    aucs = collect_by_key(
        Outputs(spark, output_dir).table("walk_forward_auc").read(), "cutoff"
    )
    features = run_sql(features_sql.FEATURES_AT_OPENING, data_dir).to_pandas()
    loans = (
        read_sample_table("loan_outcomes", "sf0.01")
        .to_pandas()
        .merge(features)
        .sort_values("loan_id")
    )
    for cutoff in pd.to_datetime(monitoring.CUTOFFS):
        before_cutoff = (loans.opened_at < cutoff) & (loans.closed_at < cutoff)
        train = loans[loans.defaulted.notna() & before_cutoff]
        test = loans[loans.opened_at.dt.to_period("M") == cutoff.to_period("M")]
        model = oracles.fit_reference_logistic(
            oracles.one_hot_inputs(train, train), train.defaulted
        )
        actual = result[result.cutoff == cutoff.date()].sort_values("loan_id")
        assert list(actual.loan_id) == list(test.loan_id) and set(
            actual.train_loans
        ) == {len(train)}
        expected = model(oracles.one_hot_inputs(test, train))
        assert actual.risk_probability.to_numpy() == pytest.approx(expected, abs=1e-5)
        labelled = actual.dropna()
        auc = oracles.pairwise_auc(labelled.defaulted, labelled.risk_probability)
        assert aucs[cutoff.date()].roc_auc == pytest.approx(auc)


def test_walk_forward_predicts_null_without_both_classes(spark, data_dir):
    add_payments(data_dir, [make_payment(1)])
    loans = [
        loan(1, opened="2024-06-01", defaulted=1, closed_at=at("2024-07-01")),
        loan(2, opened="2024-07-01", defaulted=0),
        loan(3, opened="2024-08-31", defaulted=None),
    ]
    add_file(data_dir, "loan_outcomes", loans)
    result = monitoring.walk_forward_backtest(spark, data_dir).drop("cutoff")
    assert sorted(result.collect()) == [(2, 0, 0, None), (3, 1, None, None)]


def test_recalibration_matches_maximum_likelihood_fit(spark, output_dir):
    data_dir = sample_dir("sf0.01")
    result = monitoring.recalibrate_probabilities(spark, data_dir, output_dir)
    scores_sql = (
        f"SELECT request_id, risk_probability FROM ({scoring_sql.DISTINCT_SCORES})"
    )
    assert_matches_sql(
        result.select("request_id", "risk_probability"), scores_sql, data_dir
    )

    result_pdf = result.toPandas()
    clipped = result_pdf.risk_probability.clip(1e-6, 1 - 1e-6)
    result_pdf["x"] = np.log(clipped / (1 - clipped))
    outcomes_sql = "SELECT request_id, defaulted FROM loan_outcomes WHERE request_id + defaulted NOT NULL"
    loans = run_sql(outcomes_sql, data_dir).to_pandas().merge(result_pdf)
    expected = oracles.fit_reference_logistic(
        loans[["x"]], loans.defaulted, C=math.inf
    )(result_pdf[["x"]])
    assert result_pdf.calibrated_probability.to_numpy() == pytest.approx(
        expected, abs=1e-6
    )
    calibration = Outputs(spark, output_dir).table("calibrations").read().first()
    recomputed = oracles.sigmoid(
        calibration.intercept + calibration.slope * result_pdf.x.to_numpy()
    )
    assert recomputed == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "outcomes",
    [
        [(1, None)],
        [(1, 1), (2, 1)],
        [(1, 1), (1, 0)],
        [(1, 1), (2, 0)],
        [(1, 0), (2, 0), (2, 1), (3, 1)],
    ],
    ids=["no outcome", "one class", "one probability", "separated", "touching"],
)
def test_recalibration_is_noop_without_unique_optimum(spark, data_dir, outcomes):
    add_scored_loans(data_dir, outcomes)
    rows = monitoring.recalibrate_probabilities(spark, data_dir).collect()
    assert rows and all(
        row.calibrated_probability == row.risk_probability for row in rows
    )


def test_loans_are_counted_once_with_shared_request_ids(spark, data_dir):
    add_scored_loans(data_dir, [(1, 0), (1, 0), (1, 1), (2, 1), (-900, 0), (3, None)])
    edge_case_loans = [
        loan(10, request_id=None),
        loan(11, request_id=77),
        loan(12, opened="2024-04-01", request_id=2, principal=math.nan),
        loan(13, opened="2024-04-01", request_id=2, principal=50.0),
    ]
    add_file(data_dir, "loan_outcomes", edge_case_loans)
    by_band = monitoring.score_backtest(spark, data_dir)
    assert_matches_sql(by_band, monitoring_sql.DEFAULTS_BY_BAND, data_dir)
    by_month = monitoring.monthly_model_performance(spark, data_dir)
    assert_matches_sql(by_month, monitoring_sql.PERFORMANCE_BY_MONTH, data_dir)
