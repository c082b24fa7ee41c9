import math

import numpy as np
import pytest

from riskloom.operators.profiles import correlations
from riskloom.plans import exploration, features_sql
from tests.support import (
    add_payments,
    collect_by_key,
    make_payment,
    run_sql,
    sample_dir,
)


def assert_within_rank_error(values, estimate, quantile, rank_error):
    sorted_vals = np.sort(values)
    ranks = np.flatnonzero(np.isclose(sorted_vals, estimate, rtol=1e-12)) + 1
    assert (
        np.abs(ranks - quantile * len(sorted_vals)).min()
        <= rank_error * len(sorted_vals) + 1
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_quantiles_are_within_rank_error(spark, scale):
    features = run_sql(features_sql.FEATURES, sample_dir(scale)).to_pandas()
    result_df = exploration.approx_feature_quantiles(spark, sample_dir(scale))
    rows = collect_by_key(result_df, "feature", "percentile")
    assert len(rows) == 9 * 99
    for (feature, percentile), row in rows.items():
        assert row.customers == len(features)
        assert_within_rank_error(
            features[feature.lower()], row.estimate, percentile / 100, 0.001
        )
        assert percentile == 1 or row.estimate >= rows[feature, percentile - 1].estimate


def test_payment_profile_is_within_error_bounds(spark):
    reference_sql = """
    SELECT CAST(date_trunc('month', transaction_start_time) AS DATE) AS payment_month,
           coalesce(channel_id, 'Unknown') AS channel, count(*) AS payments,
           count(DISTINCT customer_id) AS customers,
           list(amount) FILTER (isfinite(amount)) AS amounts
    FROM payments WHERE transaction_start_time IS NOT NULL GROUP BY ALL"""
    expected_groups = run_sql(reference_sql, sample_dir("sf0.1")).to_pylist()
    result_df = exploration.approx_payment_profile(spark, sample_dir("sf0.1"))
    rows = collect_by_key(result_df, "payment_month", "channel")
    assert len(rows) == len(expected_groups)
    for group in expected_groups:
        row = rows[group["payment_month"], group["channel"]]
        assert row.payments == group["payments"]
        assert row.active_customers == pytest.approx(
            group["customers"], rel=0.05, abs=2
        )
        assert_within_rank_error(group["amounts"], row.amount_median, 0.5, 0.005)
        assert_within_rank_error(group["amounts"], row.amount_p99, 0.99, 0.005)


def test_payment_profile_handles_group_without_customers_or_valid_amounts(
    spark, data_dir
):
    incomplete = [
        make_payment(None, math.nan, channel=None),
        make_payment(None, None, channel="Unknown"),
    ]
    add_payments(data_dir, [*incomplete, make_payment(1, time=None)])
    rows = exploration.approx_payment_profile(spark, data_dir).collect()
    assert [row[1:] for row in rows] == [("Unknown", 2, 0, None, None)]


def test_correlation_is_null_for_constant_column_but_not_for_tiny_values(spark):
    df = spark.range(5).selectExpr("id * 1e-12 AS a", "1e12 - id AS b", "0.1D AS c")
    actual = {row[:2]: row[2:] for row in correlations(df, df.columns).collect()}
    assert actual.pop(("a", "b")) == (5, pytest.approx(-1))
    assert actual == {("a", "c"): (5, None), ("b", "c"): (5, None)}
    assert {row[2:] for row in correlations(df.limit(0), df.columns).collect()} == {
        (0, None)
    }
