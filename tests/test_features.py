import datetime as dt
import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskloom.plans import features, features_sql, steps
from riskloom.sources.stored_table import Outputs
from tests.support import (
    add_file,
    add_model,
    add_payments,
    assert_matches_sql,
    at,
    collect_by_key,
    loan,
    make_payment,
    read_sample_table,
    stopping_before_commit,
)

EDGE_CASE_PAYMENTS = [
    make_payment(1, 10.0, category="B", channel="kiosk_2"),
    make_payment(1, None, category="A", channel="kiosk_10"),
    make_payment(1, math.nan, category=None, channel=None),
    make_payment(1, math.inf, time=None, category=None, channel=None),
    make_payment(2, None, time=None, category=None, channel=None),
    *[make_payment(3, 0.1, category="a", channel="")] * 7,
    make_payment(4, category="🎮", channel="kid`s.club"),
    make_payment(4, category="ｇ", channel="kid`s.club"),
    make_payment(None, 99.0, category="nobody's"),
]


def random_payments(count, seed):
    """Generate payments over four months, with late arrivals and a third skewed to one customer."""
    rng = random.Random(seed)
    for _ in range(count):
        event_time = at("2024-01-01") + dt.timedelta(hours=rng.randrange(24 * 100))
        yield make_payment(
            rng.choice([1, rng.randrange(2, 9), rng.choice([None, *range(9, 60)])]),
            rng.choice([None, math.nan, 0.1, rng.gauss(0, 1e4), rng.gauss(0, 1)]),
            rng.choice([None, *[event_time] * 20]),
            rng.choice([None, "a", "A", "", "b"]),
            rng.choice([None, "web", "ios"]),
            loaded_at=event_time + dt.timedelta(hours=rng.choice([-1, 0, 1, 400])),
        )


def test_features_handle_missing_values_ties_and_special_characters(
    spark, data_dir, output_dir
):
    add_payments(data_dir, EDGE_CASE_PAYMENTS)
    result_df = features.customer_features(spark, data_dir, output_dir, named=True)
    rows = collect_by_key(result_df, "customer_id")
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1].amount_sum, rows[1].amount_mean, rows[1].amount_std) == (10, 10, 0)
    assert (rows[1].modal_category, rows[1].modal_channel) == ("A", "kiosk_10")
    assert rows[2][1:12] == (*[0.0] * 9, "Unknown", "Unknown")
    assert (rows[3].amount_std, rows[3].modal_channel, rows[3].channel_index) == (
        0,
        "",
        0,
    )
    assert (rows[4].modal_category, rows[4].category_index) == ("ｇ", 3)

    stored = collect_by_key(
        Outputs(spark, output_dir).table("customer_features").read(), "customer_id"
    )
    assert (
        stored[3]["Cat_A"],
        stored[3]["Cat_a#"],
        stored[4]["Channel_kid`s.club"],
    ) == (0, 1, 1)
    assert all(sum(row[14:]) == 2 for row in stored.values())


def test_arbitrary_strings_get_distinct_one_hot_columns(spark, data_dir, output_dir):
    channels = ["index", "${x}", "two\nlines", "*", "a.*", "i", "İ", "ı", "I", "I#"]
    add_payments(
        data_dir,
        [make_payment(n, channel=channel) for n, channel in enumerate(channels)],
    )
    result_df = features.customer_features(spark, data_dir, output_dir, named=True)
    assert_matches_sql(result_df, features_sql.INDEXED_FEATURES, data_dir)
    for row in Outputs(spark, output_dir).table("customer_features").read().collect():
        assert row[15:] == tuple(
            int(row.modal_channel == channel) for channel in sorted(channels)
        )


def test_indexes_match_when_vocabulary_is_too_large_to_broadcast(
    spark, data_dir, nothing_is_small
):
    add_payments(
        data_dir,
        [
            *EDGE_CASE_PAYMENTS,
            *[make_payment(n, category=f"c{n}") for n in range(5, 300)],
        ],
    )
    result_df = features.customer_features(spark, data_dir)
    assert_matches_sql(result_df, features_sql.INDEXED_FEATURES, data_dir)


def test_one_hot_returns_active_indicators_and_breaks_ties_lexicographically(
    spark, data_dir
):
    tied = [
        make_payment(1, category="b", channel="web"),
        make_payment(1, category="B", channel="web"),
    ]
    add_payments(data_dir, [*tied, make_payment(2, category=None, channel="app")])
    assert sorted(steps.one_hot(spark, data_dir).collect()) == [
        (1, "Cat_B", 0),
        (1, "Channel_web", 3),
        (2, "Cat_Unknown", 1),
        (2, "Channel_app", 2),
    ]


def test_feature_matrix_uses_model_feature_order_and_vocabulary(spark, data_dir):
    add_payments(data_dir, EDGE_CASE_PAYMENTS)
    feature_names = [
        "Channel_",
        "Cat_a",
        "Amount_max",
        "Cat_Unknown",
        "Cat_A",
        "Channel_A",
    ]
    add_model(
        data_dir, "logistic_regression", dict.fromkeys(feature_names, 0.0), [0.0] * 6
    )
    cells = collect_by_key(
        features.feature_matrix(spark, data_dir), "customer_id", "feature_index"
    )
    assert [[cells[c, i].feature_value for i in range(6)] for c in (1, 2, 3, 4)] == [
        [0, 0, 10, 0, 1, 0],
        [0, 0, 0, 1, 0, 0],
        [1, 1, 0.1, 0, 0, 0],
        [0, 0, 1, 0, 0, 0],
    ]


def test_incremental_features_handle_crash_and_partial_month_loads(
    spark, data_dir, output_dir
):
    rows = list(random_payments(600, seed=1))
    add_payments(data_dir, [row for row in rows if row["loaded_at"] < at("2024-02-15")])
    with stopping_before_commit(2):
        features.incremental_customer_features(spark, data_dir, output_dir)
    features.incremental_customer_features(spark, data_dir, output_dir)

    add_payments(
        data_dir, [row for row in rows if row["loaded_at"] >= at("2024-02-15")], 1000
    )
    for _ in range(2):
        result_df = features.incremental_customer_features(spark, data_dir, output_dir)
        assert_matches_sql(result_df, features_sql.FEATURES_WITH_LOADS, data_dir)
    assert len(Outputs(spark, output_dir).table("feature_store").tags) == 5


def test_new_files_are_processed_regardless_of_load_time(spark, data_dir, output_dir):
    old = make_payment(1, 10.0, "2024-01-05", transaction_id=1)
    last_load = "2024-03-01"
    add_payments(data_dir, [old, make_payment(2, time=last_load)])
    with stopping_before_commit(2):
        features.incremental_customer_features(spark, data_dir, output_dir)
    add_payments(
        data_dir,
        [old, make_payment(3, time=last_load), make_payment(2, time="2024-02-01")],
        10,
    )
    for _ in range(2):
        result_df = features.incremental_customer_features(spark, data_dir, output_dir)
        assert_matches_sql(result_df, features_sql.FEATURES_WITH_LOADS, data_dir)
        add_payments(data_dir, [make_payment(None)], 20)
    summary_df = result_df.select(
        "customer_id", "frequency", "amount_sum", "increments"
    )
    assert sorted(summary_df.collect()) == [(1, 2, 20, 1), (2, 2, 2, 2), (3, 1, 1, 1)]


def test_incremental_features_raise_if_processed_file_is_modified(
    spark, data_dir, output_dir
):
    add_payments(data_dir, [make_payment(1)])
    features.incremental_customer_features(spark, data_dir, output_dir)
    (processed_file,) = Path(data_dir, "payments.parquet").iterdir()
    pq.write_table(read_sample_table("payments"), processed_file)
    with pytest.raises(ValueError, match="has changed since it was applied"):
        features.incremental_customer_features(spark, data_dir, output_dir)


def test_point_in_time_features_handle_long_histories_and_timestamp_ties(
    spark, data_dir
):
    rng = random.Random(2)
    rows = list(random_payments(2000, seed=3))
    add_payments(data_dir, rows)
    timestamps = [row["transaction_start_time"] or row["loaded_at"] for row in rows]
    loans = [
        loan(n, rows[n]["customer_id"] or 99, rng.choice(timestamps[n : n + 2]))
        for n in range(400)
    ]
    add_file(data_dir, "loan_outcomes", loans)
    result_df = features.point_in_time_features(spark, data_dir)
    assert_matches_sql(result_df, features_sql.FEATURES_AT_OPENING, data_dir)


def test_point_in_time_uses_payments_started_before_and_loaded_by_loan_opening(
    spark, data_dir
):
    opened_at = "2024-03-01 12:00"
    add_payments(
        data_dir,
        [
            make_payment(1, 1.0, "2024-02-27 13:00", loaded_at=opened_at),
            make_payment(1, 10.0, opened_at, loaded_at=opened_at),
            make_payment(
                1, 100.0, "2024-02-01", loaded_at="2024-03-01 12:00:00.000001"
            ),
            make_payment(1, 1000.0, None),
        ],
    )
    add_file(data_dir, "loan_outcomes", [loan(1, 1, opened_at), loan(2, 5, opened_at)])
    rows = collect_by_key(features.point_in_time_features(spark, data_dir), "loan_id")
    assert (rows[1].amount_sum, rows[1].frequency, rows[1].recency) == (1.0, 1, 2)
    assert (rows[2].modal_category, rows[2].frequency, rows[2].recency) == (
        "Unknown",
        0,
        None,
    )
