"""Segmentation and monitoring tests on small datasets with hand-calculated expected results."""

import datetime as dt
import math

import pytest

from riskloom.plans import monitoring, segmentation
from tests.support import (
    add_file,
    add_model,
    add_payments,
    at,
    loan,
    make_payment,
    make_request,
)

MARCH, APRIL, MAY = (dt.date(2024, month, 1) for month in (3, 4, 5))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def add_centres(data_dir):
    """Write centroids 1-3 at spend 0, 100 and 1,000; frequency 1 and recency 0 both scale to 0."""
    common_fields = {
        **{"monetary_low": 0.0, "monetary_high": 100.0},
        **{"frequency_center": 0.0, "frequency_low": 1.0, "frequency_high": 11.0},
        **{"recency_center": 0.0, "recency_low": 0.0, "recency_high": 10.0},
    }
    centroids = {1: 0.0, 2: 1.0, 3: 10.0}
    rows = [
        {"cluster_id": n, "monetary_center": x, **common_fields}
        for n, x in centroids.items()
    ]
    add_file(data_dir, "segment_centers", rows)


def add_sum_model(data_dir, weight=1.0, intercept=0.0):
    add_model(
        data_dir,
        "logistic_regression",
        {"Amount_sum": 0.0},
        [weight],
        intercept=intercept,
    )


@pytest.fixture
def spenders(data_dir):
    """Customer 2 is midway between centroids, 3 exceeds the scaler bounds, 4 has no timestamp."""
    add_centres(data_dir)
    add_payments(
        data_dir,
        [
            make_payment(1, -25.0, "2024-01-06"),
            make_payment(2, 50.0, "2024-01-11"),
            *[make_payment(3, 100.0, "2024-01-11")] * 2,
            make_payment(4, 5.0, None),
        ],
    )
    return data_dir


def test_kmeans_breaks_ties_by_lowest_cluster_id_and_does_not_clip_features(
    spark, spenders
):
    assigned = collect_sorted_rows(segmentation.kmeans_assign(spark, spenders))
    assert assigned == [
        (1, 1, 0.25**2 + 0.5**2),
        (2, 1, 0.25),
        (3, 2, pytest.approx(1.01)),
    ]


def test_cluster_profile_reports_unscaled_means_for_non_empty_clusters(spark, spenders):
    assert collect_sorted_rows(segmentation.cluster_profile(spark, spenders)) == [
        (1, 2, 12.5, 1.0, 2.5, -11.0, True),
        (2, 1, 200.0, 2.0, 0.0, -202.0, False),
    ]
    assert collect_sorted_rows(segmentation.high_risk_flag(spark, spenders)) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_high_risk_flag_selects_only_cluster_or_lowest_id_on_tie(spark, data_dir):
    add_centres(data_dir)
    add_payments(data_dir, [make_payment(2, 100.0, "2024-01-01")])
    assert collect_sorted_rows(segmentation.high_risk_flag(spark, data_dir)) == [(2, 1)]
    # A recency of 100 days offsets a spend of 100, so the risk scores tie.
    add_payments(data_dir, [make_payment(1, 0.0, "2024-04-10")], 2)
    profile_df = segmentation.cluster_profile(spark, data_dir)
    assert collect_sorted_rows(profile_df.select("cluster_id", "risk_score")) == [
        (1, -1),
        (2, -1),
    ]
    assert collect_sorted_rows(segmentation.high_risk_flag(spark, data_dir)) == [
        (1, 1),
        (2, 0),
    ]


def test_segment_migration_counts_new_retained_and_migrated_customers(spark, data_dir):
    add_centres(data_dir)
    sep_rows = [make_payment(n, 10.0, "2024-09-15") for n in (1, 2, 3)]
    oct_rows = [
        make_payment(1, 90.0, "2024-10-01"),
        make_payment(4, 900.0, "2024-10-31 23:59"),
    ]
    add_payments(data_dir, [*sep_rows, *oct_rows, make_payment(5, 1.0, "2024-11-01")])
    assert collect_sorted_rows(segmentation.segment_migration(spark, data_dir)) == [
        (dt.date(2024, 10, 1), -1, 1, 3, 1.0),
        (dt.date(2024, 11, 1), -1, 3, 1, 1.0),
        (dt.date(2024, 11, 1), 1, 1, 2, 2 / 3),
        (dt.date(2024, 11, 1), 1, 2, 1, 1 / 3),
    ]


def test_proxy_backtest_counts_per_loan_and_returns_zero_for_missing_class(
    spark, spenders
):
    march_outcomes = [(1, 1), (1, 0), (2, 0), (3, 1), (3, 0), (4, 1), (2, None)]
    loans = [
        loan(n, customer, defaulted=flag)
        for n, (customer, flag) in enumerate(march_outcomes)
    ]
    add_file(spenders, "loan_outcomes", [*loans, loan(9, 3, "2024-04-30", 0)])
    assert collect_sorted_rows(monitoring.proxy_backtest(spark, spenders)) == [
        (MARCH, 6, 1, 1, 2, 1, 1, 1 / 3, 1 / 2),
        (APRIL, 1, 0, 0, 0, 0, 1, 0.0, 0.0),
    ]


def test_equal_spend_shares_decile_and_any_default_marks_customer_unreliable(
    spark, data_dir
):
    add_centres(data_dir)
    add_payments(
        data_dir,
        [make_payment(n, x) for n, x in enumerate([10.0, 10.0, 20.0, 90.0, 100.0])],
    )
    # The model flags customers with spend below 20 and predicts exactly 0.5 at 20.
    add_sum_model(data_dir, weight=-1.0, intercept=20.0)
    outcomes = [(0, 0), (0, 0), (1, 0), (1, 1), (2, 0), (3, 0), (3, None), (4, None)]
    loans = [
        loan(n, customer, defaulted=flag) for n, (customer, flag) in enumerate(outcomes)
    ]
    add_file(data_dir, "loan_outcomes", loans)
    assert collect_sorted_rows(
        monitoring.adverse_selection_report(spark, data_dir)
    ) == [
        (1, 2, 1, 1, 1, 1.0, 1.0),
        (5, 1, 1, 1, 0, 1.0, 0.0),
        (7, 1, 1, 0, 0, 0.0, 0.0),
        (9, 1, 0, 0, 0, None, None),
    ]


def test_default_vintages_accumulate_outcomes_from_closing_month(spark, data_dir):
    loans = [
        loan(1, defaulted=1, closed_at=at("2024-03-31")),
        loan(2, defaulted=1, closed_at=at("2024-05-01")),
        loan(3, defaulted=0, closed_at=at("2024-04-15")),
        loan(4, defaulted=1),
        loan(5, opened="2024-04-01", defaulted=None),
    ]
    add_file(data_dir, "loan_outcomes", loans)
    assert collect_sorted_rows(monitoring.default_vintages(spark, data_dir)) == [
        (MARCH, 0, 4, 1, 0, 0.25),
        (MARCH, 1, 4, 1, 1, 0.25),
        (MARCH, 2, 4, 2, 1, 0.5),
        (APRIL, 0, 1, 0, 0, 0.0),
        (APRIL, 1, 1, 0, 0, 0.0),
    ]


def test_score_stability_applies_psi_floor_to_empty_bands(spark, data_dir):
    add_sum_model(data_dir)
    # Amount_sum values of 0, -3 and -900 map to scores of 575, 823 and 850.
    calls = [
        (1, 0, "03"),
        (1, 0, "03"),
        (2, 0, "04"),
        (3, 0, "04"),
        (4, -3, "04"),
        (5, -900, "04"),
    ]
    rows = [
        make_request(n, {"Amount_sum": x}, time=f"2024-{month}-05")
        for n, x, month in calls
    ]
    add_file(
        data_dir, "score_requests", [*rows, make_request(6, "{", time="2024-02-01")]
    )
    psi = (0.5 - 1) * math.log(0.5) + (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert collect_sorted_rows(monitoring.score_stability(spark, data_dir)) == [
        (MARCH, 1, 575.0, 0.0),
        (APRIL, 4, 705.75, pytest.approx(psi)),
    ]


def test_feature_drift_uses_deciles_for_aggregates_and_two_bins_for_indicators(
    spark, data_dir
):
    add_model(
        data_dir,
        "logistic_regression",
        {"Amount_sum": 0.0, "Cat_rides": 0.0},
        [0.0, 0.0],
    )
    add_payments(data_dir, [make_payment(1, 10.0), make_payment(2, 20.0)])
    calls = [(10, 1, "03"), (20, 1, "03"), (10.0000001, 0.5, "04"), (21, 0.6, "04")]
    rows = [
        make_request(n, {"Amount_sum": x, "Cat_rides": flag}, time=f"2024-{month}-05")
        for n, (x, flag, month) in enumerate(calls)
    ]
    add_file(data_dir, "score_requests", rows)
    empty_bin_psi = (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert collect_sorted_rows(monitoring.feature_drift(spark, data_dir)) == [
        (MARCH, "Amount_sum", 2, 0.0),
        (MARCH, "Cat_rides", 2, 0.0),
        (APRIL, "Amount_sum", 2, pytest.approx(2 * empty_bin_psi)),
        (APRIL, "Cat_rides", 2, pytest.approx(empty_bin_psi + 0.5 * math.log(2))),
    ]


@pytest.mark.parametrize(
    ("defaults", "expected"),
    [
        (
            [0, 1, 0, 1],
            [
                (1, 2, 2, 0, 0, 0.0, False),
                (2, 2, 1, 0, 1, 0.5, True),
                (3, 1, 1, 1, 1, 0.0, False),
                (4, 1, 0, 1, 2, 0.5, False),
            ],
        ),
        ([1, 1], [(1, 2, 0, 0, 0, None, True), (2, 1, 0, 1, 0, None, False)]),
    ],
    ids=["tied rules", "one class"],
)
def test_recalibration_breaks_ties_by_lowest_recency_threshold(
    spark, data_dir, defaults, expected
):
    add_payments(data_dir, [make_payment(1, time="2024-03-01")])
    loans = [
        loan(n, 1, f"2024-03-0{n + 1} 23:00", flag)
        for n, flag in enumerate(defaults, 1)
    ]
    add_file(
        data_dir,
        "loan_outcomes",
        [*loans, loan(8, 2, defaulted=0), loan(9, defaulted=None)],
    )
    assert (
        collect_sorted_rows(monitoring.recalibrate_proxy(spark, data_dir)) == expected
    )


def test_loan_book_risk_uses_latest_score_strictly_before_report_date(spark, data_dir):
    add_sum_model(data_dir)
    calls = [(1, 900, "03-05"), (2, 0, "03-05"), (3, -900, "04-01")]
    rows = [
        make_request(n, {"Amount_sum": x}, time=f"2024-{day}") for n, x, day in calls
    ]
    add_file(data_dir, "score_requests", [*rows, *rows])
    loans = [
        loan(1, defaulted=None, principal=100.0),
        loan(2, defaulted=1, principal=math.inf, closed_at=at("2024-04-01")),
        loan(3, defaulted=1, principal=7.0),
        loan(4, 2, "2024-04-01", None, principal=40.0),
    ]
    add_file(data_dir, "loan_outcomes", loans)
    assert collect_sorted_rows(monitoring.loan_book_risk(spark, data_dir)) == [
        (APRIL, 550, 2, 1, 100.0, 1.0, 50.0),
        (MAY, -1, 1, 1, 40.0, None, None),
        (MAY, 800, 1, 1, 100.0, 0.0, 0.0),
    ]


def test_request_feature_audit_recomputes_point_in_time_features(spark, data_dir):
    add_model(
        data_dir,
        "logistic_regression",
        {"Amount_sum": 0.0, "Cat_Unknown": 0.0},
        [1.0, 0.0],
    )
    late_arriving_row = make_payment(1, 5.0, "2024-02-01", loaded_at="2024-03-02")
    add_payments(
        data_dir, [*[make_payment(1, 450.0, "2024-02-01")] * 2, late_arriving_row]
    )
    body = {"Amount_sum": 0, "Cat_Unknown": 1.00005}
    add_file(
        data_dir,
        "score_requests",
        [make_request(n, body, n or None) for n in (0, 1, 1, 2)],
    )
    assert collect_sorted_rows(monitoring.request_feature_audit(spark, data_dir)) == [
        (1, 1, 2, 2, 0.5, 575, 1.0, 300),
        (2, 2, 0, 0, 0.5, 575, 0.5, 575),
    ]
