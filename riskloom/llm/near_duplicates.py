"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed under every (coordinate, value) pair of its signature. Two nodes with enough
   matches must share one of their shortest posting lists, their prefix, so the longer lists are
   dropped. This prefix filtering removes common passages, and nearly all documents, from the join.
3. Each node is assigned to the tile of its anchor, the node with the most collisions on its posting
   lists. A tile counts collisions, verifies edges on the full shingle sets and returns only a
   spanning forest. A large group is split across many tiles, with its anchor replicated to each.
4. Posting lists that still span multiple components and tiles are split into blocks, and only the
   block pairs that could contain another edge are joined in a second pass.

Posting list lengths and matches per node are not capped, and no task reads more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.frames import map_texts, build_row_key, select_rows_by_key
from riskloom.llm.kernels.minhash import Similarity, merge_tile_components, sketch
from riskloom.llm.staging import staged, staged_briefly
from riskloom.operators.lookups import salted_join

BLOCK_SHINGLES = 1 << 18

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the near-duplicate group for each input row of ``doc_id`` and ``text``.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id), ``kept``
    (whether the row has that id) and ``first``, the ``build_row_key`` of the group's first row.
    Words are compared after ASCII lowercasing. ``block_shingles`` affects task size, not results.

    A null or blank text has no shingles and matches nothing. Each row is matched on its own text,
    so duplicate rows get the same result. Null ids sort last. Empty input gives empty output, and
    other columns are ignored.
    """
    texts = docs.select(
        build_row_key("text").alias("identity"), F.col("text").cast("string")
    )
    sketch_col = map_texts(partial(sketch, similarity), _SKETCH_SCHEMA, F.col("text"))
    digest = F.when(F.col("n_shingles") > 0, F.hex("digest"))
    sketches = texts.select("identity", sketch_col.alias("sketch")).select(
        "identity", "sketch.*"
    )
    with (
        staged_briefly(sketches.withColumn("digest", digest)) as row_sketches,
        staged_briefly(_deduplicate_shingle_sets(row_sketches)) as node_sketches,
    ):
        prefixes = staged(_build_prefixes(node_sketches, similarity))
        rows, nodes = (
            staged(df.drop("signature")) for df in (row_sketches, node_sketches)
        )

    components = _cluster_candidates(
        _find_candidates(prefixes, nodes, texts, similarity), similarity, block_shingles
    )
    members = _with_component(nodes.select("node", "digest", "identity"), components)
    representatives = members.groupBy("component").agg(F.min("identity").alias("first"))
    representative_by_digest = members.join(representatives, "component").select(
        "digest", "first"
    )
    return (
        salted_join(rows, representative_by_digest, "digest", ["identity"])
        .withColumn("first", F.coalesce("first", "identity"))
        .selectExpr(
            "identity.doc_id AS doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "identity.doc_id <=> first.doc_id AS kept",
            "first",
        )
    )


def deduplicate_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one unmodified copy of the first row of each near-duplicate group."""
    representatives = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select("first")
        .distinct()
    )
    copy_counts = representatives.selectExpr("first AS identity", "1 AS copies")
    return select_rows_by_key(docs, build_row_key("text"), copy_counts)


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set. Ids are stable only once materialised."""
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    return (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("identity").alias("identity"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_prefixes(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the nodes with enough collisions to match, with their shortest shared posting lists."""
    postings = nodes.select("node", F.explode("signature").alias("key"))
    shared_keys = (
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    # Singleton posting lists always sort first and yield no match, so they only use up the prefix.
    suffix_length = similarity.least_matches - 1
    return (
        postings.join(shared_keys, "key")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"),
            F.sum("length").alias("collisions"),
        )
        .filter(F.size("lists") > suffix_length)
        .withColumn("prefix", F.slice("lists.key", 1, F.size("lists") - suffix_length))
        .drop("lists")
    )


def _find_candidates(
    prefixes: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes whose prefixes overlap, each with its anchor and the columns a tile needs."""
    postings = prefixes.selectExpr("node", "collisions", "explode(prefix) AS key")
    anchor_by_key = postings.groupBy("key").agg(
        F.max(F.struct("collisions", "node")).alias("leader"),
        F.count("*").alias("length"),
    )
    node_anchors = (
        postings.join(anchor_by_key.filter("length > 1"), "key")
        .groupBy("node", "collisions")
        .agg(
            F.max("leader")["node"].alias("anchor"),
            F.collect_list("key").alias("prefix"),
        )
    )
    return staged(
        node_anchors.join(nodes, "node")
        .join(texts.dropDuplicates(["identity"]), "identity")
        .withColumn("weight", F.col("n_shingles") + similarity.coordinates)
        .select("node", "anchor", "collisions", "weight", "prefix", "text")
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: Similarity, capacity: int
) -> DataFrame:
    """Return the connected components of the candidates' similarity graph."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        return merge_tile_components(tile, similarity)

    def build_spanning_forest(assignments: DataFrame) -> DataFrame:
        content = candidates.select("node", "prefix", "text")
        tiles = assignments.join(content, "node").groupBy("tile")
        return tiles.applyInArrow(merge_tile, "node bigint, parent bigint")

    node_blocks = staged(
        _assign_blocks(
            candidates.select("node", "anchor", "weight"), ["anchor"], capacity
        )
    )
    with_anchors = node_blocks.selectExpr(
        "block AS tile", "explode(array(node, anchor)) AS node"
    )
    initial_assignments = with_anchors.distinct().withColumn("component", F.col("node"))
    components = connected_components(build_spanning_forest(initial_assignments))

    assigned_nodes = candidates.select("node", "collisions", "prefix").join(
        node_blocks, "node"
    )
    unresolved = staged(
        _find_unresolved_entries(staged(_with_component(assigned_nodes, components)))
    )
    if not unresolved.count():
        return components
    return connected_components(
        components.unionByName(
            build_spanning_forest(_assign_remaining_tiles(unresolved, capacity))
        )
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("parent", "node")).drop("parent")


def _assign_blocks(nodes: DataFrame, family: Sequence[str], capacity: int) -> DataFrame:
    """Assign each node to a ``block`` with a total weight of about ``capacity``.

    Nodes are grouped by the ``family`` columns. Small groups share a block; large ones are split.
    """
    n_blocks = (nodes.agg(F.sum("weight")).first()[0] or 0) // capacity + 1
    split_counts = nodes.groupBy(*family).agg(
        F.ceil(F.sum("weight") / capacity).alias("parts")
    )
    salt = F.pmod(F.xxhash64("node"), "parts")
    block = (F.pmod(F.xxhash64(*family), F.lit(n_blocks)) + salt) % n_blocks
    return nodes.join(split_counts, list(family)).select(
        *nodes.columns, block.alias("block")
    )


def _find_unresolved_entries(assigned_nodes: DataFrame) -> DataFrame:
    """Return the entries of posting lists that span both multiple components and multiple blocks.

    ``main`` is the component of the node with the most collisions in the list.
    """
    postings = assigned_nodes.withColumn("key", F.explode("prefix")).drop("prefix")
    unresolved_keys = (
        postings.groupBy("key")
        .agg(
            F.expr(
                "min(component) < max(component) AND min(block) < max(block) AS is_unsettled"
            ),
            F.max_by("component", "collisions").alias("main"),
        )
        .filter("is_unsettled")
    )
    return postings.join(unresolved_keys, "key").drop(
        "is_unsettled", "collisions", "block"
    )


def _assign_remaining_tiles(postings: DataFrame, capacity: int) -> DataFrame:
    """Assign tiles that co-locate any two nodes sharing a posting list but not a component.

    At least one of the two is an outlier, outside the list's main component. Outliers get their own
    blocks, so the many blocks of a large component are paired only with those, not with each other.
    """
    has_outliers = F.expr("any(component != main) AS strays")
    nodes = postings.groupBy("node", "anchor", "weight").agg(has_outliers)
    node_blocks = _assign_blocks(staged(nodes), ["anchor", "strays"], capacity).select(
        "node", "block"
    )
    postings = staged(postings.join(node_blocks, "node"))
    sole_component = F.expr(
        "if(min(component) = max(component), min(component), NULL) AS only"
    )
    key_blocks = postings.groupBy("key", "block").agg(sole_component, has_outliers)
    other_blocks = key_blocks.selectExpr("key", "block AS other", "only AS other_only")
    block_pairs = staged(
        key_blocks.filter("strays")
        .join(other_blocks, "key")
        .filter("(only = other_only) IS NOT TRUE")
        .selectExpr(
            "key",
            "xxhash64(least(block, other), greatest(block, other)) AS pair",
            "explode(array(block, other)) AS block",
        )
        .distinct()
    )
    # Most of a node's posting lists map to the same set of block pairs (a route), so deduplicate by route.
    routes = block_pairs.groupBy("key", "block").agg(F.bit_xor("pair").alias("route"))
    route_pairs = (
        block_pairs.join(routes, ["key", "block"]).select("route", "pair").distinct()
    )
    node_routes = postings.join(routes, ["key", "block"]).select(
        "route", "node", "component", "weight"
    )
    assignments = staged(
        node_routes.distinct().join(route_pairs, "route").drop("route").distinct()
    )
    n_tiles = assignments.agg(F.sum("weight")).first()[0] // capacity + 1
    return assignments.selectExpr(
        f"pmod(pair, {n_tiles}) AS tile", "node", "component"
    ).distinct()
