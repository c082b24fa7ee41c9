import math
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.kernels.pruned_graph import GraphConfig, robust_prune
from riskloom.llm.nearest_neighbours import build_index, search_index
from tests.llm.support import create_df, sorted_rows, with_conflicting_columns
from tests.support import sample_dir, read_sample_table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result, vectors):
    """Validate ranks and scores, and return recall@20 with every 20th vector as a query."""
    rows_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranking = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [row.score for row in rows] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=ranking.index)
        hits += len(set(ids) & set(ranking[:20]))
    return hits / (20 * len(rows_by_query))


def test_recall_on_sample_data(spark):
    table = read_sample_table("embeddings", "sf0.1").sort_by("vec_id")
    result = queries.nearest_embeddings(spark, sample_dir("sf0.1"))
    assert recall(result, np.array(table["embedding"].to_pylist())) > 0.97


def test_recall_with_duplicates_tight_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 24))[rng.integers(12, size=1000)]
    vector_groups = [
        rng.normal(size=(1000, 24)) * rng.lognormal(0, 0.4, (1000, 1)),
        centroids + 0.02 * rng.normal(size=(1000, 24)),
        np.tile(rng.normal(size=24), (1000, 1)),
    ]
    vectors = rng.permutation(np.vstack(vector_groups)).astype(np.float32).astype(float)
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_vectors=800)
    assert index.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result = search_index(
        index, queries_df, 20, beam=48, skip_own_id=True, block_queries=64
    )
    assert recall(result, vectors) > 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [9.0, 9.0]),
        *[(1, [1.0, 0.0])] * 2,
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [1.0, 1.0]),
        (4, [-(2.0**100), 0.0]),
        (5, [2.0**-140, 0.0]),
        (6, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    queries_df = create_df(spark, [*rows[:9], rows[-1], (7, [1.0])], VECTORS_SCHEMA)
    actual = search_index(
        build_index(vectors_df), queries_df, 20, skip_own_id=True
    ).collect()
    expected = [(2, 2.0), (3, 2.0), (5, 2.0**-140), (4, -(2.0**100))]
    assert sorted_rows(actual) == [
        (1, rank, *hit) for rank, hit in enumerate(expected, 1)
    ]


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 4]), (1.2, [1, 4, 3])])
def test_robust_prune_keeps_diverse_edges_and_higher_alpha_allows_long_edges(
    alpha, kept
):
    points = np.array([[0], [1], [2], [9], [-3]], np.float32)
    edges = robust_prune(
        points, np.tile(np.arange(5), (5, 1)), GraphConfig(degree=4, alpha=alpha)
    )
    assert edges[0][edges[0] < 5].tolist() == kept


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df, 5).collect() == []
    assert search_index(build_index(single_row_df), empty_df, 5).collect() == []
