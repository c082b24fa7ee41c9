import math
import random
from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators.encoding import STATISTIC_INPUTS
from riskloom.operators.woe import WOE_COLUMNS, WoeBins, merge_monotonic_bins
from riskloom.plans import scorecards, scorecards_sql, scoring_sql
from riskloom.plans.inputs import read_features
from riskloom.sources.stored_table import Outputs
from tests import oracles
from tests.support import (
    add_file,
    add_payments,
    assert_matches_sql,
    make_payment,
    run_sql,
    sample_dir,
    read_sample_table,
)


def pool_adjacent_violators(bins, sign):
    """Merge adjacent (bin, goods, bads) tuples until bad rates are strictly monotonic.

    Return the groups and their weighted squared error.
    """

    def bad_rate(group):
        return Fraction(sum(b for _, _, b in group), sum(g + b for _, g, b in group))

    groups = []
    for bin_counts in bins:
        groups.append([bin_counts])
        while len(groups) > 1 and sign * bad_rate(groups[-2]) >= sign * bad_rate(
            groups[-1]
        ):
            groups[-2:] = [groups[-2] + groups[-1]]
    errors = [
        sum(b[1:]) * (bad_rate([b]) - bad_rate(group)) ** 2
        for group in groups
        for b in group
    ]
    return groups, sum(errors)


def encoded_inputs(data_dir, customer_ids):
    encoded = (
        run_sql(scorecards_sql.WOE_FEATURES, data_dir)
        .to_pandas()
        .set_index("customer_id")
    )
    return encoded.loc[customer_ids].to_numpy()


@pytest.mark.parametrize(
    "labels", [[0, 1, 1, 0, 0, None], [1, 1], []], ids=["both", "one", "none"]
)
def test_woe_bins_handle_small_samples_ties_and_missing_labels(
    spark, data_dir, output_dir, labels
):
    amounts = [5.0, 5.0 + 1e-7, 5.0, 9.0, None, 1e9, -1e9, 7.0]
    categories = ["a", "A", "3", "", None, "unseen", "a", "a"]
    add_payments(
        data_dir,
        [make_payment(n, amounts[n], category=categories[n]) for n in range(8)],
    )
    rows = [{"customer_id": n, "is_high_risk": label} for n, label in enumerate(labels)]
    add_file(data_dir, "customer_labels", rows)
    bins = scorecards.woe_bins(spark, data_dir, output_dir)
    assert_matches_sql(bins, scorecards_sql.WOE_BINS, data_dir)
    ranking = scorecards.information_value(spark, data_dir)
    assert_matches_sql(ranking, scorecards_sql.INFORMATION_VALUES, data_dir)

    stored_bins = WoeBins.from_table(
        Outputs(spark, output_dir).table("woe_bins").read()
    )
    encoded = stored_bins.encode(read_features(spark, data_dir))
    encoded = encoded.select("customer_id", *WOE_COLUMNS.values())
    assert_matches_sql(encoded, scorecards_sql.WOE_FEATURES, data_dir)


def test_woe_encoding_works_without_broadcast(spark, nothing_is_small):
    data_dir = sample_dir("sf0.001")
    encoded = scorecards.woe_encode(spark, data_dir)
    assert_matches_sql(encoded, scorecards_sql.WOE_FEATURES, data_dir)


@pytest.mark.parametrize("most_per_bin", [2, 4, 10**9])
def test_monotonic_bins_match_pool_adjacent_violators(spark, most_per_bin):
    rng = random.Random(most_per_bin)
    bins = {
        feature: [
            (bin_id, rng.randrange(most_per_bin), 1 + rng.randrange(most_per_bin))
            for bin_id in sorted(rng.sample(range(10), num_bins))
        ]
        for feature, num_bins in zip(STATISTIC_INPUTS, [1, 2, 3, 5, 7, 9, 10, 10])
    } | {"Month_mean": [(0, 1, 2), (1, 3, 0), (2, 1, 2)]}
    rows = [
        (feature, str(n), goods, bads)
        for feature in bins
        for n, goods, bads in bins[feature]
    ]
    bins_df = spark.createDataFrame(
        [*rows, ("Cat", "x", 1, 1)], ["feature", "bin", "goods", "bads"]
    )

    expected = []
    for feature in sorted(bins):
        (rising, rising_error), (falling, falling_error) = (
            pool_adjacent_violators(bins[feature], sign) for sign in (1, -1)
        )
        direction, groups = (
            ("rising", rising)
            if rising_error <= falling_error
            else ("falling", falling)
        )
        total_goods, total_bads = (sum(b[i] for b in bins[feature]) for i in (1, 2))
        for group in groups:
            goods, bads = (sum(b[i] for b in group) for i in (1, 2))
            woe = (
                math.log((goods + 0.5) / total_goods * total_bads / (bads + 0.5))
                if total_goods
                else 0
            )
            metrics = [
                pytest.approx(bads / (goods + bads)),
                pytest.approx(woe, abs=1e-9),
            ]
            expected.append(
                (feature, group[0][0], group[-1][0], direction, goods, bads, *metrics)
            )
    assert sorted(map(tuple, merge_monotonic_bins(bins_df).collect())) == expected


def test_monotonic_bins_cover_all_labelled_customers(spark):
    groups = scorecards.monotonic_bins(spark, sample_dir("sf0.001")).toPandas()
    assert (groups.goods + groups.bads).groupby(groups.feature).sum().nunique() == 1
    sorted_groups = groups.sort_values("first_bin")
    for (_, direction), feature_bins in sorted_groups.groupby(["feature", "direction"]):
        assert (
            np.diff(feature_bins.bad_rate) * (1 if direction == "rising" else -1) > 0
        ).all()


def test_scorecard_matches_reference_fit_on_training_set_bins(
    spark, data_dir, output_dir
):
    result = scorecards.woe_scorecard(
        spark, sample_dir("sf0.01"), output_dir
    ).toPandas()
    is_train = result.split == "train"
    add_file(data_dir, "payments", read_sample_table("payments", "sf0.01"))
    add_file(data_dir, "customer_labels", result[is_train].to_dict("records"))
    inputs = encoded_inputs(data_dir, result.customer_id)
    expected = oracles.fit_reference_logistic(
        inputs[is_train], result.is_high_risk[is_train]
    )(inputs)
    assert result.risk_probability.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert (result.credit_score == np.floor(850 - result.risk_probability * 550)).all()

    outputs = Outputs(spark, output_dir)
    auc = oracles.pairwise_auc(
        result.is_high_risk[~is_train], result.risk_probability[~is_train]
    )
    assert outputs.table("scorecard_metrics").read().first().roc_auc == pytest.approx(
        auc
    )
    scorecard = outputs.table("scorecard").read().toPandas()
    log_odds = scorecard.log_odds[scorecard.feature == "intercept"].item()
    for feature, woe in zip(WOE_COLUMNS, inputs[is_train][0]):
        log_odds += scorecard.log_odds[
            (scorecard.feature == feature) & np.isclose(scorecard.woe, woe)
        ].iloc[0]
    assert oracles.sigmoid(log_odds) == pytest.approx(
        result.risk_probability[is_train].iloc[0]
    )


def test_surrogate_matches_reference_fit_on_served_probabilities(spark):
    data_dir = sample_dir("sf0.01")
    result = scorecards.surrogate_scorecard(spark, data_dir)
    scores_sql = f"""SELECT customer_id, risk_probability AS model_probability,
        credit_score AS model_score FROM ({scoring_sql.CUSTOMER_SCORES})"""
    assert_matches_sql(result.select(result.columns[:3]), scores_sql, data_dir)
    result_pdf = result.toPandas()
    inputs = encoded_inputs(data_dir, result_pdf.customer_id)
    expected = oracles.fit_reference_logistic(
        inputs, result_pdf.model_probability, C=math.inf
    )(inputs)
    assert result_pdf.scorecard_probability.to_numpy() == pytest.approx(
        expected, abs=1e-6
    )
