from unittest import mock

import numpy as np
import pytest

from riskloom.operators import kmeans
from riskloom.operators.rfm import MEASURES, SCALED_COLUMNS
from riskloom.operators.segments import CENTER_COLUMNS, Segmentation
from riskloom.plans import segmentation, segmentation_sql
from riskloom.sources.stored_table import Outputs
from tests import oracles
from tests.support import (
    add_file,
    add_payments,
    assert_matches_sql,
    collect_by_key,
    make_payment,
    run_sql,
    sample_dir,
    read_sample_table,
)

SEGMENTATION_PAYMENTS = [
    make_payment(customer, amount, f"2025-01-0{day}")
    for day, (customer, amount) in enumerate(
        [(1, 100.0), (1, 200.0), (2, 50.0), (2, 50.0), (3, 10.0), (3, 10.0)], start=1
    )
]


def scaled_points(data_dir):
    scaled = run_sql(f"{segmentation_sql.SCALED_RFM} ORDER BY customer_id", data_dir)
    return scaled.select(SCALED_COLUMNS).to_pandas().to_numpy()


def assert_good_clusters(points, clusters, slack):
    clusters = clusters.sort_values("cluster_id")
    centroids = clusters[list(CENTER_COLUMNS)].to_numpy()
    assignment, distances = oracles.nearest_centres(points, centroids)
    assert list(clusters.cluster_id) == list(range(len(clusters)))
    assert list(clusters.customers) == list(np.bincount(assignment))
    assert list(clusters.cost) == pytest.approx(np.bincount(assignment, distances))
    means = [
        points[assignment == cluster].mean(axis=0) for cluster in range(len(centroids))
    ]
    assert np.abs(means - centroids).max() < 0.001
    assert distances.sum() <= (1 + slack) * oracles.min_kmeans_cost(
        points, len(centroids)
    )
    return assignment


@pytest.mark.parametrize(
    ("rows", "flags"),
    [
        (SEGMENTATION_PAYMENTS, [0, 0, 1]),
        (SEGMENTATION_PAYMENTS[:4], [0, 1]),
        ([make_payment(1), make_payment(2)], [1, 1]),
        ([], []),
    ],
    ids=["three points", "two points", "one point", "no point"],
)
def test_lowest_spender_is_flagged_with_few_distinct_points(
    spark, data_dir, rows, flags
):
    add_payments(data_dir, [*rows, make_payment(9, time=None), make_payment(None)])
    labels = segmentation.rfm_target(spark, data_dir, reference_time="2025-01-10")
    assert [row.is_high_risk for row in sorted(labels.collect())] == flags


def test_proxy_label_flags_riskiest_cluster_regardless_of_file_layout(
    spark, data_dir, output_dir
):
    labels = segmentation.rfm_target(spark, sample_dir("sf0.01"), output_dir).toPandas()
    labels = labels.sort_values("customer_id", ignore_index=True)
    points = scaled_points(sample_dir("sf0.01"))
    means = [points[labels.cluster_id == cluster].mean(axis=0) for cluster in range(3)]
    assert (
        oracles.nearest_centres(points, means)[0] == labels.cluster_id
    ).mean() >= 0.99
    profile = labels.groupby("cluster_id").mean()
    riskiest = (profile.recency - profile.monetary - profile.frequency).idxmax()
    assert (labels.is_high_risk == (labels.cluster_id == riskiest)).all()
    definition = Outputs(spark, output_dir).table("proxy_definition").read()
    assert [
        row.cluster_id for row in definition.where("is_high_risk = 1").collect()
    ] == [riskiest]

    payments = read_sample_table("payments", "sf0.01")
    for indices in np.array_split(
        np.random.default_rng(0).permutation(len(payments)), 3
    ):
        add_file(data_dir, "payments", payments.take(indices))
    rerun_labels = segmentation.rfm_target(spark, data_dir).toPandas()
    assert rerun_labels.sort_values("customer_id", ignore_index=True).equals(labels)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fitted_centroids_converge_near_optimum(spark, output_dir, scale):
    clusters = segmentation.kmeans_fit(spark, sample_dir(scale), output_dir).toPandas()
    assert_good_clusters(scaled_points(sample_dir(scale)), clusters, slack=0.1)
    stored_df = Outputs(spark, output_dir).table("segment_centers").read()
    assert stored_df.columns == read_sample_table("segment_centers").column_names
    centroids = sorted(Segmentation.from_table(stored_df).centres.values())
    assert centroids == sorted(map(tuple, clusters[list(CENTER_COLUMNS)].to_numpy()))


def test_cluster_count_selection_is_near_optimal_for_each_k(spark):
    data_dir = sample_dir("sf0.01")
    result = segmentation.cluster_count_selection(spark, data_dir).toPandas()
    rfm = (
        run_sql(segmentation_sql.RFM, data_dir)
        .to_pandas()
        .dropna()
        .sort_values("customer_id")
    )
    assert result.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    for _, clusters in result.groupby("k"):
        assignment = assert_good_clusters(scaled_points(data_dir), clusters, slack=0.35)
        risk = (rfm.recency - rfm.monetary - rfm.frequency).groupby(assignment).mean()
        assert list(clusters[clusters.is_riskiest].cluster_id) == [risk.idxmax()]


def test_cluster_count_selection_skips_k_above_distinct_point_count(spark, data_dir):
    add_payments(
        data_dir,
        [
            *SEGMENTATION_PAYMENTS,
            *[row | {"customer_id": 4} for row in SEGMENTATION_PAYMENTS[:2]],
        ],
    )
    result = segmentation.cluster_count_selection(spark, data_dir).collect()
    assert sorted(row.k for row in result) == [2, 2, 3, 3, 3]


def test_refresh_matches_lloyd_kmeans_and_keeps_empty_cluster(spark, data_dir):
    stored_rows = read_sample_table("segment_centers").sort_by("cluster_id").to_pylist()
    stored_rows.append(stored_rows[0] | {"cluster_id": 40, "recency_center": -9.0})
    add_file(data_dir, "segment_centers", stored_rows)
    add_file(data_dir, "payments", read_sample_table("payments", "sf0.01"))
    rfm = run_sql(segmentation_sql.RFM, data_dir).to_pandas().dropna()
    low, high = (
        np.array([stored_rows[0][f"{m}_{bound}"] for m in MEASURES])
        for bound in ("low", "high")
    )
    points = (rfm[list(MEASURES)].to_numpy() - low) / (high - low)
    initial_centroids = [
        [row[column] for column in CENTER_COLUMNS] for row in stored_rows
    ]
    initial_assignment = oracles.nearest_centres(points, initial_centroids)[0]
    centroids, final_assignment = oracles.run_lloyd_kmeans(points, initial_centroids)

    result = sorted(segmentation.kmeans_refresh(spark, data_dir).collect())
    assert [row.cluster_id for row in result] == [0, 1, 2, 40]
    for i, row in enumerate(result):
        in_cluster = final_assignment == i
        cost = ((points[in_cluster] - centroids[i]) ** 2).sum()
        expected = (
            *centroids[i],
            in_cluster.sum(),
            (initial_assignment[in_cluster] != i).sum(),
            cost,
        )
        assert row[1:] == pytest.approx(expected)


def test_kmeans_recovers_well_separated_clusters(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 3 * 10 + rand(1) AS x", "rand(2) AS y"
    )
    centroids = kmeans.fit_best_centroids(df, "id", ["x", "y"], [3], starts=4, seed=7)[
        3
    ]
    assert (
        np.abs(np.array(centroids) - [[0.5, 0.5], [10.5, 0.5], [20.5, 0.5]]).max()
        < 0.05
    )


def test_constant_measure_scales_to_zero(spark, data_dir):
    add_payments(data_dir, [*SEGMENTATION_PAYMENTS, make_payment(4, 1e9, time=None)])
    rows = collect_by_key(segmentation.rfm_scaled(spark, data_dir), "customer_id")
    assert set(rows) == {1, 2, 3}
    assert rows[2][1:] == pytest.approx((80 / 280, 0.0, 0.5))


def test_snapshots_include_only_payments_before_snapshot_date(
    spark, data_dir, output_dir
):
    times = [
        "2020-05-05",
        "2024-02-01",
        "2024-10-31 23:59:59.999999",
        "2024-11-01",
        None,
    ]
    add_payments(
        data_dir,
        [make_payment(n % 2, None if n % 2 else 5.0, t) for n, t in enumerate(times)],
    )
    for _ in range(2):
        result = segmentation.rfm_monthly_snapshots(spark, data_dir, output_dir)
        assert_matches_sql(result, segmentation_sql.MONTHLY_SNAPSHOTS, data_dir)


def test_best_initialization_respects_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 2)
    points = spark.range(200).selectExpr("id", "pow(id / 200, 2) AS x")
    with mock.patch.object(kmeans, "_moved", wraps=kmeans._moved) as iteration_spy:
        kmeans.fit_best_centroids(points, "id", ["x"], [3], starts=1, seed=1)
    assert iteration_spy.call_count == 2
