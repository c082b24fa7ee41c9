import json
import math
import random
import re

import pytest

from riskloom.models.registry import load_latest_model, save_model
from riskloom.operators.requests import parse_requests
from riskloom.plans import scoring, scoring_sql
from riskloom.sources.stored_table import Outputs
from tests.support import (
    add_file,
    add_model,
    add_payments,
    assert_matches_sql,
    collect_by_key,
    make_leaf,
    make_payment,
    make_request,
    split,
    stopping_before_commit,
)

# All request bodies are synthetic, and many are intentionally invalid.
INVALID_NUMBERS = (
    "null",
    "NaN",
    "-Infinity",
    "1e999",
    "[1]",
    "{}",
    '""',
    '" 1"',
    '"True"',
    '"1d"',
)
PARSE_CASES = {
    '{"features": {"a": 1, "é": 2}}': [1.0, 2.0],
    '{"features": {"\\u00e9": true, "a": "-1.5e1"},\n "context": [{"features": 1}]} ': [
        -15.0,
        1.0,
    ],
    '{"features": {"a": "x", "é": "false", "a": 3}}': [3.0, 0.0],
    '{"features": 1, "features": {"a": 1, "é": 2}}': [1.0, 2.0],
    None: "malformed_record",
    "": "malformed_record",
    "{oops": "malformed_record",
    "{'features': {'a': 1, 'é': 2}}": "malformed_record",
    '{"features": {"a": 1, "é": 2}} x': "malformed_record",
    '{"features": {"a": 1, "é": 2}}]': "malformed_record",
    '{"features": {"a": 1, "é": 2}}, {}': "malformed_record",
    '[{"features": {"a": 1, "é": 2}}]': "malformed_record",
    '{"features": "{\\"a\\": 1, \\"é\\": 2}"}': "malformed_record",
    '{"features": {"a": 1, "é": 2}, "features": 1}': "malformed_record",
    '{"features": {"a": 1, "é": 2}, "features": "{x"}': "malformed_record",
    '{"features": {"a": 1, "é": 2}, "features": "\\u007b}"}': "malformed_record",
    '{"features": {"a": 1, "é": 2}, "\\u0066eatures": 3}': "malformed_record",
    '{"features": {"a": 1, "é": 2}, "features": null}': "malformed_record",
    '{"features": "{", "\\u0066eatures": {"a": 1, "é": 2}}': [1.0, 2.0],
    '{"Features": {"a": 1, "é": 2}}': "malformed_record",
    '{"features": {}}': "missing_feature",
    '{"features": {"A": 1, "é": "x"}}': "missing_feature",
    '{"features": {"a": 1, "a": 2}}': "missing_feature",
    '{"features": {"a": 1, "é": "x", "z": 3}}': "unknown_feature",
    **{
        f'{{"features": {{"a": 1, "é": {value}}}}}': "invalid_value"
        for value in INVALID_NUMBERS
    },
}


def parse_request_bodies(spark, bodies):
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    return {
        r.body: r.reason or r.inputs for r in parse_requests(df, ["a", "é"]).collect()
    }


def reference_parse_request(body):
    try:
        record = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return "malformed_record"
    features = record.get("features") if isinstance(record, dict) else None
    if not isinstance(features, dict):
        return "malformed_record"
    if set(features) != {"a", "é"}:
        return "unknown_feature" if set(features) > {"a", "é"} else "missing_feature"
    raw_values = [
        v if isinstance(v, str) else json.dumps(v)
        for v in (features["a"], features["é"])
    ]
    raw_values = [{"true": "1", "false": "0"}.get(text, text) for text in raw_values]
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    if all(
        decimal_pattern.fullmatch(text) and math.isfinite(float(text))
        for text in raw_values
    ):
        return [float(text) for text in raw_values]
    return "invalid_value"


def add_linear_model(data_dir, **model_kwargs):
    baseline = {"Amount_sum": 0.0, "Amount_min": 0.0}
    add_model(data_dir, "logistic_regression", baseline, [2.0, -2.0], **model_kwargs)


def test_parser_returns_expected_inputs_or_rejection_reason(spark):
    assert parse_request_bodies(spark, PARSE_CASES) == PARSE_CASES


def test_parser_matches_strict_json_reference_on_fuzzed_bodies(spark):
    rng = random.Random(0)
    bodies = set()
    for body in rng.choices([body for body in PARSE_CASES if body], k=6000):
        start = rng.randrange(len(body))
        token = rng.choice(["", *'{}[]",:.-+e01 \\\n', "true", '"a":1,'])
        bodies.add(body[:start] + token + body[start + rng.randrange(3) :])
    assert parse_request_bodies(spark, bodies) == {
        body: reference_parse_request(body) for body in bodies
    }


def test_batch_scores_extreme_values_and_rejects_malformed_rows(
    spark, data_dir, output_dir
):
    add_linear_model(data_dir)
    extreme_high = make_request(
        1, {"Amount_sum": 1e308, "Amount_min": 1e308}, customer=None
    )
    extreme_low = make_request(2, {"Amount_sum": -1e308, "Amount_min": 0})
    add_file(
        data_dir,
        "score_requests",
        [extreme_high, extreme_high, extreme_low, make_request(3, "{")],
    )
    scores = scoring.score_batch(spark, data_dir, output_dir)
    assert sorted(scores.collect()) == [
        *[(1, None, 1, 0.5, 575)] * 2,
        (2, 1, 1, 0.0, 850),
    ]
    rejects = Outputs(spark, output_dir).table("rejected_requests").read()
    assert rejects.collect() == [(3, 1, "malformed_record", "{")]


def test_each_model_family_matches_sql_and_latest_model_is_served(
    spark, data_dir, output_dir
):
    add_payments(
        data_dir,
        [
            make_payment(1, 5.0),
            make_payment(2, 5.5),
            make_payment(3, 9.0, category="new"),
        ],
    )
    baseline = {"Amount_sum": 0.0, "Cat_rides": 0.0, "Channel_web": 0.0}
    trees = [
        split("Amount_sum", 5.0, 0.0, split("Cat_rides", 0.5, 1.0, 0.5)),
        make_leaf(0.25),
    ]
    add_model(
        data_dir,
        "random_forest",
        baseline,
        trees=trees,
        intercept=7.0,
        model_id=1,
        day=3,
    )
    add_model(
        data_dir, "boosted_trees", baseline, trees=trees, intercept=-1.0, model_id=2
    )
    add_linear_model(data_dir, model_id=3)
    predictions = scoring.predict_all_models(spark, data_dir)
    assert_matches_sql(predictions, scoring_sql.ALL_PREDICTIONS, data_dir)

    expected = [
        (1, 1, 0.125, 781, False),
        (2, 1, 0.375, 643, False),
        (3, 1, 0.625, 506, True),
    ]
    assert sorted(scoring.score_customers(spark, data_dir).collect()) == expected
    save_model(spark, load_latest_model(spark, data_dir), output_dir)
    saved_model_scores = scoring.score_customers(spark, data_dir, model_dir=output_dir)
    assert sorted(saved_model_scores.collect()) == expected


def test_models_are_batched_when_total_nodes_exceed_limit(spark, data_dir, monkeypatch):
    add_payments(data_dir, [make_payment(1, 5.0), make_payment(2, 9.0)])
    for model_id in (1, 2, 3):
        trees = [split("Amount_sum", 6.0, model_id / 10, 0.9)]
        add_model(
            data_dir,
            "random_forest",
            {"Amount_sum": 0.0},
            trees=trees,
            model_id=model_id,
        )
    for module in ("model", "registry"):
        monkeypatch.setattr(f"riskloom.models.{module}.MAX_NODES", 4)
    predictions = scoring.predict_all_models(spark, data_dir)
    assert_matches_sql(predictions, scoring_sql.ALL_PREDICTIONS, data_dir)
    band_migrations = scoring.champion_challenger(spark, data_dir)
    assert_matches_sql(band_migrations, scoring_sql.BAND_MIGRATIONS, data_dir)

    monkeypatch.setattr("riskloom.models.model.MAX_NODES", 2)
    monkeypatch.delattr("riskloom.models.registry._with_trees")
    with pytest.raises(ValueError, match="3 nodes exceeds"):
        load_latest_model(spark, data_dir)


def test_champion_challenger_is_empty_with_single_model(spark, data_dir):
    add_payments(data_dir, [make_payment(1)])
    add_linear_model(data_dir)
    assert scoring.champion_challenger(spark, data_dir).collect() == []


@pytest.mark.parametrize("stop_at_write", [1, 2])
def test_latest_scores_handle_late_data_duplicates_and_crashes(
    spark, data_dir, output_dir, stop_at_write
):
    def make_requests(*ids):
        days = {1: 9, 2: 9, 3: 1, 4: 5, 5: 20, 6: 2}
        features = {n: {"Amount_sum": n / 10, "Amount_min": 0} for n in ids}
        return [
            make_request(n, features[n], 2 if n == 6 else 1, f"2024-03-{days[n]:02d}")
            for n in ids
        ]

    add_linear_model(data_dir)
    add_file(
        data_dir,
        "score_requests",
        [*make_requests(2, 3, 3), make_request(7, "{", time="2024-04-01")],
    )
    scoring.latest_customer_scores(spark, data_dir, output_dir)
    add_file(data_dir, "score_requests", make_requests(1, 2, 6))
    with stopping_before_commit(stop_at_write):
        scoring.latest_customer_scores(spark, data_dir, output_dir)
    add_file(
        data_dir,
        "score_requests",
        [*make_requests(4), make_requests(5)[0] | {"customer_id": None}],
    )
    for _ in range(2):
        latest_scores = scoring.latest_customer_scores(spark, data_dir, output_dir)
        assert_matches_sql(latest_scores, scoring_sql.LATEST_SCORES, data_dir)
    customer_row = collect_by_key(latest_scores, "customer_id")[1]
    assert (customer_row.request_id, customer_row.requests) == (2, 4)
