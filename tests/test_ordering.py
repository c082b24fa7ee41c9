import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.lookups import salted_join
from riskloom.operators.ordering import (
    SLICE_COLUMN,
    RangeSlices,
    exact_quantiles,
    running_totals_by_value,
)


def test_running_totals_match_naive_sums(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aab"),
            rng.choice([0.5, -0.0, 0.0, rng.gauss(0, 1)]),
            rng.randrange(3),
        )
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, value double, n int")
    actual = running_totals_by_value(df, ["key"], "value", ["n"]).collect()
    assert len(actual) == len({row[:2] for row in rows})
    for totals in actual:
        group = [(value, n) for key, value, n in rows if key == totals.key]
        assert totals.n == sum(n for value, n in group if value == totals.value)
        assert totals.n_before == sum(n for value, n in group if value < totals.value)
        assert totals.n_total == sum(n for _, n in group)


def test_range_slices_stay_balanced_on_tightly_clustered_values(spark):
    df = spark.range(50_000).selectExpr("if(id = 0, 1e9, 0.5 + id * 1e-15) AS value")
    sizes = RangeSlices.of(df, "value").number(df).groupBy(SLICE_COLUMN).count()
    assert sizes.agg(F.max("count")).first()[0] < 5_000


@pytest.mark.parametrize("count", [0, 1, 7, 10, 120_001])
def test_quantiles_are_exact(spark, count):
    df = spark.range(0, count, numPartitions=5).selectExpr(
        "exp(9 * randn(1)) AS spread", "if(id % 3 = 0, 1D, floor(50 * rand(2))) AS tied"
    )
    values = df.toPandas()
    ranks = [-(-decile * count // 10) for decile in range(1, 10) if count]
    sorted_values = {name: sorted(values[name]) for name in df.columns}
    expected = {
        name: [sorted_values[name][rank - 1] for rank in ranks]
        for name in sorted_values
    }
    assert exact_quantiles(df, df.columns, 10) == expected


def test_salted_join_preserves_rows_and_distributes_skewed_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    lookup_df = session.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = joined_df.collect()
    assert sorted(row.id for row in actual) == list(range(30_000))
    assert all(
        r.value == (-r.key if r.key is not None and r.key < 400 else None)
        for r in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 30_000 / 4
