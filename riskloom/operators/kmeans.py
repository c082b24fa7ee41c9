"""K-means as iterative grouped aggregation, with all restarts sharing each pass over the data.

MLlib's estimator runs one initialization per fit, can't warm-start from stored centroids, and
samples its initial centroids per partition. Here ten restarts take as many passes as one, and
sampling depends on a point's key rather than its partition. Only centroids and per-cluster
aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.arrays import index_of
from riskloom.functions.constants import constant
from riskloom.sources.workspace import cached, repartition_deterministically

MAX_ITERATIONS = 300
# A run stops once no centroid moves more than this fraction of the RMS point-to-centroid distance.
# All restarts are compared at the looser tolerance; the best one then runs to convergence.
COMPARISON_TOLERANCE = 3e-2
CONVERGENCE_TOLERANCE = 2e-3

Centroid = tuple[float, ...]


@dataclass(frozen=True)
class KMeansState:
    """State after ``rounds`` iterations, the last of which assigned the points to ``previous``."""

    centres: list[Centroid]
    previous: list[Centroid]
    sizes: list[int]
    members: list[int]
    cost: float
    rounds: int = 0

    @classmethod
    def starting_at(cls, centroids: Sequence[Centroid]) -> KMeansState:
        """Create the initial state from the given centroids."""
        return cls(list(centroids), list(centroids), [], [], math.inf)


def squared_distances(
    feature_cols: Sequence[str], centroids: Iterable[Iterable[str]]
) -> Column:
    """Return a row's squared Euclidean distances to centroids given as SQL expressions."""
    distance_exprs = [
        " + ".join(f"({x} - {c}) * ({x} - {c})" for x, c in zip(feature_cols, centroid))
        for centroid in centroids
    ]
    return F.expr(f"cast(array({', '.join(distance_exprs)}) AS array<double>)")


def nearest_centroid_index(distances: Column) -> Column:
    """Return the zero-based index of the smallest distance, taking the first on ties."""
    return index_of(distances, F.array_min(distances))


def fit_best_centroids(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    cluster_counts: Sequence[int],
    starts: int,
    seed: int,
) -> dict[int, list[Centroid]]:
    """Return the sorted centroids of the lowest-cost restart for each cluster count.

    No cluster is empty, so fewer centroids are returned if there are too few distinct points.
    """
    with cached(_prepare_points(df, key, feature_cols, seed)) as points:
        initial_centroids = _seed_centroids(
            points, feature_cols, [[]] * starts, max(cluster_counts)
        )
        if not initial_centroids[0]:
            return {k: [] for k in cluster_counts}
        initial_states = [
            KMeansState.starting_at(centroids[:k])
            for k in cluster_counts
            for centroids in initial_centroids
        ]
        candidates = _run_lloyd_iterations(
            points, feature_cols, initial_states, COMPARISON_TOLERANCE
        )
        best_states = [
            min(candidates[i : i + starts], key=_rounded_cost)
            for i in range(0, len(candidates), starts)
        ]
        final_states = _run_lloyd_iterations(
            points, feature_cols, best_states, CONVERGENCE_TOLERANCE
        )
        return {
            k: sorted(_reseed_empty_clusters(points, feature_cols, clustering).centres)
            for k, clustering in zip(cluster_counts, final_states)
        }


def fit_from_centroids(
    df: DataFrame, key: str, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> KMeansState:
    """Iterate from ``centroids`` until assignments are stable. Empty clusters do not move."""
    with cached(_prepare_points(df, key, feature_cols, seed=0)) as points:
        return _run_lloyd_iterations(
            points, feature_cols, [KMeansState.starting_at(centroids)], tolerance=0.0
        )[0]


def _prepare_points(
    df: DataFrame, key: str, feature_cols: Sequence[str], seed: int
) -> DataFrame:
    key_hash = F.xxhash64(F.lit(seed), key).alias("token")
    return repartition_deterministically(df.select(key_hash, *feature_cols), "token")


def _explode_by_start(
    points: DataFrame, starts: Sequence[list[Centroid]], distances: Column
) -> DataFrame:
    """Return one row per point and restart, with ``distances`` to that restart's centroids."""
    flattened = [
        [value for centroid in centroids for value in centroid] for centroids in starts
    ]
    exploded = F.posexplode(constant(flattened, "array<array<double>>")).alias(
        "start", "centres"
    )
    return points.select("*", exploded).withColumn("distances", distances)


def _distances(feature_cols: Sequence[str], clusters: int) -> Column:
    """Return squared distances to the flattened ``centres``, null-padded to length ``clusters``."""
    coordinate_exprs = [
        f"get(centres, {i})" for i in range(clusters * len(feature_cols))
    ]
    return squared_distances(feature_cols, batched(coordinate_exprs, len(feature_cols)))


def _seed_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    starts: Sequence[list[Centroid]],
    clusters: int,
) -> list[list[Centroid]]:
    """Extend equal-length starts to ``clusters`` centroids by k-means++ (Arthur and Vassilvitskii).

    Each point draws an exponential waiting time whose rate is its squared distance to the nearest
    existing centroid. Taking the minimum samples a point in proportion to that squared distance.
    """
    starts = [list(centroids) for centroids in starts]
    distances = _distances(feature_cols, clusters)
    rate = F.coalesce(F.array_min("distances"), F.lit(1.0))
    sample_aggs = [F.min_by(name, "wait") for name in feature_cols]
    for centroid_index in range(len(starts[0]), clusters):
        random_bits = F.shiftrightunsigned(
            F.xxhash64("token", "start", F.lit(centroid_index)), 12
        )
        waiting_time = F.try_divide(-F.log((random_bits + 0.5) / 2.0**52), rate)
        candidates = _explode_by_start(points, starts, distances).withColumn(
            "wait", waiting_time
        )
        for start, *centroid in candidates.groupBy("start").agg(*sample_aggs).collect():
            if None not in centroid:
                starts[start].append(tuple(centroid))
    return starts


def _run_lloyd_iterations(
    points: DataFrame,
    feature_cols: Sequence[str],
    starts: Sequence[KMeansState],
    tolerance: float,
) -> list[KMeansState]:
    """Run Lloyd's algorithm, updating all active restarts in one aggregation per iteration."""
    distances = _distances(feature_cols, max(len(start.centres) for start in starts))
    cluster = nearest_centroid_index(F.col("distances")).alias("cluster")
    cluster_aggs = [
        F.count("*").alias("size"),
        F.bit_xor("token").alias("members"),
        F.sum(F.array_min("distances")).alias("cost"),
        F.array(*[F.avg(name) for name in feature_cols]).alias("mean"),
    ]
    states, active = list(starts), range(len(starts))
    while active := [i for i in active if states[i].rounds < MAX_ITERATIONS]:
        exploded = _explode_by_start(
            points, [states[i].centres for i in active], distances
        )
        cluster_stats = exploded.groupBy("start", cluster).agg(*cluster_aggs).collect()
        previous_states = list(states)
        for start, i in enumerate(active):
            states[i] = _moved(
                states[i], [row for row in cluster_stats if row.start == start]
            )
        active = [
            i
            for i in active
            if not _should_stop(previous_states[i], states[i], tolerance)
        ]
    return states


def _moved(before: KMeansState, clusters: Sequence[Row]) -> KMeansState:
    previous = before.centres
    centroids = list(previous)
    sizes = [0] * len(previous)
    member_hashes = [0] * len(previous)
    for row in clusters:
        centroids[row.cluster] = tuple(row.mean)
        sizes[row.cluster], member_hashes[row.cluster] = row.size, row.members
    cost = math.fsum(row.cost for row in clusters)
    return KMeansState(
        centroids, previous, sizes, member_hashes, cost, before.rounds + 1
    )


def _should_stop(before: KMeansState, after: KMeansState, tolerance: float) -> bool:
    if (before.sizes, before.members) == (after.sizes, after.members):
        return True
    rms_distance = math.sqrt(after.cost / max(sum(after.sizes), 1))
    return (
        max(map(math.dist, after.centres, after.previous)) <= tolerance * rms_distance
    )


def _rounded_cost(clustering: KMeansState) -> float:
    """Round off the cost's last digits, which depend on the order of summation."""
    return float(f"{clustering.cost:.9e}")


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], clustering: KMeansState
) -> KMeansState:
    """Reseed empty clusters and refit until none remain. Each attempt lowers the k-means cost."""
    while not all(clustering.sizes):
        non_empty = [
            centroid
            for centroid, size in zip(clustering.centres, clustering.sizes)
            if size
        ]
        (reseeded,) = _seed_centroids(
            points, feature_cols, [non_empty], len(clustering.centres)
        )
        clustering = _run_lloyd_iterations(
            points,
            feature_cols,
            [KMeansState.starting_at(reseeded)],
            CONVERGENCE_TOLERANCE,
        )[0]
    return clustering
