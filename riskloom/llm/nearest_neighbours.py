"""Approximate maximum inner product search (MIPS) over sharded robust-pruned graphs.

Vectors are hash-partitioned into shards, so duplicates and clusters are spread evenly, and one
graph is built per shard. Each query block runs a beam search in every shard and rescores the
candidates exactly, then the per-shard top results are merged. A task holds one shard and one block.

Vectors share a shard only if they have the same dimension and their norms differ by less than 50%.
With similar norms, a graph of the normalised vectors guides a search to the largest inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.kernels.pruned_graph import (
    Graph,
    GraphConfig,
    normalise_queries,
    augment_to_unit_sphere,
)
from riskloom.llm.kernels.ragged import Ragged, lengths_to_offsets, ragged_ranges
from riskloom.llm.staging import staged
from riskloom.operators.lookups import join_lookup
from riskloom.session import shuffle_partitions

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
SEARCH_BEAM = 128

_NODE_SCHEMA = (
    "dimension int, shard bigint, node bigint, vec_ids array<bigint>, vector array<double>,"
    " neighbours array<int>, is_entry boolean"
)


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    config: GraphConfig = GraphConfig(),
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Build a graph index from ``vec_id`` and ``embedding`` and write it as a table of nodes.

    ``path`` defaults to a shared scratch path. Vectors that are null, empty or zero, have a null
    or non-finite component, or have no id are dropped. Rows are deduplicated, and identical vectors
    within a shard share a node. Empty input produces an empty index. Other columns are ignored.
    """
    band = "concat(dimension, '/', int(round(2 * log2(norm)))) AS band"
    valid_vectors = staged(
        _filter_valid_vectors(vectors)
        .selectExpr("vec_id", "vector", "dimension", band)
        .distinct()
    )
    shard_counts = valid_vectors.groupBy("band").agg(
        F.ceil(F.count("*") / shard_vectors).alias("shards")
    )
    shard = F.xxhash64("band", F.pmod(F.xxhash64("vec_id", "vector"), "shards"))

    def build(shard_rows: pa.Table) -> pa.Table:
        return _build_shard(shard_rows, config)

    sharded = join_lookup(valid_vectors, shard_counts, "band", ["vec_id"]).withColumn(
        "shard", shard
    )
    return staged(
        _repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(build, _NODE_SCHEMA),
        path,
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    skip_own_id: bool = False,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query (``vec_id``, ``embedding``).

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner
    product in double precision. Ties are broken by the smaller id. A query only matches vectors of
    the same dimension, and invalid queries return no rows. If an id has several vectors, its
    highest score is used.
    """
    valid_queries = staged(
        _filter_valid_vectors(queries)
        .select("vec_id", "vector", "dimension")
        .distinct()
    )
    block_counts = valid_queries.groupBy("dimension").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    nodes = join_lookup(index, block_counts, "dimension", ["shard", "node"])
    nodes = nodes.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    query_blocks = (
        join_lookup(valid_queries, block_counts, "dimension", ["vec_id"])
        .groupBy(
            "dimension",
            F.pmod(F.xxhash64("vec_id", "vector"), "blocks").alias("in_block"),
        )
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .join(
            index.selectExpr("dimension", "shard AS at_shard").distinct(), "dimension"
        )
        .drop("dimension")
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, max(beam, k + 1), skip_own_id)

    candidates = (
        _repartition_by_keys(nodes, "shard", "block")
        .groupBy("shard", "block")
        .cogroup(
            _repartition_by_keys(query_blocks, "at_shard", "in_block").groupBy(
                "at_shard", "in_block"
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep vectors with a non-null id and a positive, finite norm.

    This also drops vectors with null or NaN components: a null component makes the norm null, and
    Spark orders NaN above infinity.
    """
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
        )
        .withColumn("dimension", F.size("vector"))
        .withColumn(
            "norm", F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        )
        .filter("vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')")
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    Shards are compute-heavy for their size, so AQE must not coalesce small partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(lists).values.reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _build_shard(shard_rows: pa.Table, config: GraphConfig) -> pa.Table:
    vec_ids = shard_rows["vec_id"].to_numpy()
    vectors, node_indices = np.unique(
        _lists_to_matrix(shard_rows["vector"]), axis=0, return_inverse=True
    )
    graph = Graph.build(normalise_queries(vectors), config)
    nodes = np.arange(len(vectors))
    ids_by_node = Ragged(
        vec_ids[np.lexsort((vec_ids, node_indices))],
        lengths_to_offsets(np.bincount(node_indices)),
    )
    return pa.table(
        {
            "dimension": pa.repeat(shard_rows["dimension"][0], len(nodes)),
            "shard": pa.repeat(shard_rows["shard"][0], len(nodes)),
            "node": nodes,
            "vec_ids": ids_by_node.to_lists(),
            "vector": _matrix_to_lists(vectors),
            "neighbours": _matrix_to_lists(graph.neighbours.astype(np.int32)),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, skip_own_id: bool
) -> pa.Table:
    if not len(block):
        return pa.schema(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        ).empty_table()
    shard = shard.sort_by("node")
    block = pa.Table.from_struct_array(block["queries"][0].values)
    vectors = _lists_to_matrix(shard["vector"])
    queries = _lists_to_matrix(block["vector"])
    entry_points = np.flatnonzero(shard["is_entry"].to_numpy())
    graph = Graph(
        augment_to_unit_sphere(vectors),
        _lists_to_matrix(shard["neighbours"]),
        entry_points,
    )
    nodes = graph.search(normalise_queries(queries), beam)

    # Sum in component order so that a pair gets the same floating-point score in every shard.
    scores = np.zeros(nodes.shape)
    for vector_component, query_component in zip(
        np.ascontiguousarray(vectors.T), queries.T
    ):
        scores += vector_component[nodes] * query_component[:, None]

    # Only a node's smallest ids can reach the top k. Keep k + 1, as one may be the query's own id.
    cutoffs = np.sort(scores, axis=1)[:, -(k + 1) :][:, :1]
    rows, columns = np.nonzero(scores >= cutoffs)
    nodes = nodes[rows, columns]
    scores = scores[rows, columns]
    ids_by_node = Ragged.from_arrow(shard["vec_ids"])
    id_positions = ragged_ranges(
        ids_by_node.offsets[nodes], np.minimum(ids_by_node.lengths[nodes], k + 1)
    )
    query_ids = block["vec_id"].to_numpy()[rows[id_positions.owners]]
    vec_ids = ids_by_node.values[id_positions.values]
    candidates = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores[id_positions.owners]}
    )
    return candidates.filter(query_ids != vec_ids) if skip_own_id else candidates
