"""Customer segmentation and the proxy label derived from it.

The payment data has no loan defaults, so the least engaged cluster is used as a proxy. Customers
are clustered on scaled measures, but clusters are ranked on unscaled means, where monetary value
dominates: in practice the lowest-spending cluster is flagged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import constant, sql_double
from riskloom.operators import kmeans
from riskloom.operators.rfm import (
    MEASURES,
    SCALED_COLUMNS,
    Bounds,
    fit_bounds,
    scale,
    filter_known_recency,
)
from riskloom.sources.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.sources.workspace import create_parameter_table, materialize

# Default segmentation: three clusters, best of ten initializations with a fixed seed.
NUM_CLUSTERS = 3
NUM_STARTS = 10
SEED = 42

CENTER_COLUMNS = tuple(f"{measure}_center" for measure in MEASURES)
MEAN_COLUMNS = tuple(f"{measure}_mean" for measure in MEASURES)


@dataclass(frozen=True)
class Segmentation:
    """Scaled centroids keyed by cluster id, with the bounds used for scaling."""

    bounds: Bounds
    centres: Mapping[int, kmeans.Centroid]

    @classmethod
    def from_table(cls, segment_centers: DataFrame) -> Segmentation:
        """Load a stored segmentation, which has one row per cluster."""
        rows = segment_centers.collect()
        if not rows:
            raise ValueError("the stored segmentation has no clusters")
        bounds = {m: (rows[0][f"{m}_low"], rows[0][f"{m}_high"]) for m in MEASURES}
        return cls(
            bounds,
            {row.cluster_id: tuple(row[c] for c in CENTER_COLUMNS) for row in rows},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the segmentation to a DataFrame with the ``segment_centers`` schema."""
        rows = [
            [
                cluster_id,
                *[
                    x
                    for m, coord in zip(MEASURES, centroid)
                    for x in (coord, *self.bounds[m])
                ],
            ]
            for cluster_id, centroid in sorted(self.centres.items())
        ]
        return create_parameter_table(
            spark, rows, to_ddl(TABLE_SCHEMAS["segment_centers"])
        )

    def with_centres(self, centroids: Sequence[kmeans.Centroid]) -> Segmentation:
        """Return a copy with new centroids, given in cluster id order."""
        return Segmentation(self.bounds, dict(zip(sorted(self.centres), centroids)))

    def distances(self) -> Column:
        """Return squared distances from the scaled measures to each centroid, ordered by id."""
        centroids = [
            map(sql_double, self.centres[cluster_id])
            for cluster_id in sorted(self.centres)
        ]
        return kmeans.squared_distances(SCALED_COLUMNS, centroids)

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add the nearest ``cluster_id``, the lowest on ties, and the ``squared_distance`` to it.

        Customers with a null recency are dropped.
        """
        cluster_ids = constant(sorted(self.centres), "array<bigint>")
        return (
            scale(filter_known_recency(rfm), self.bounds)
            .withColumn("_distances", self.distances())
            .withColumns(
                {
                    "cluster_id": F.get(
                        cluster_ids, kmeans.nearest_centroid_index(F.col("_distances"))
                    ),
                    "squared_distance": F.array_min("_distances"),
                }
            )
            .drop("_distances", *SCALED_COLUMNS)
        )


@dataclass(frozen=True)
class ProxyLabel:
    """A segmentation and the id of its high-risk cluster."""

    segmentation: Segmentation
    high_risk_cluster: int | None

    @classmethod
    def fit(
        cls, rfm: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
    ) -> ProxyLabel:
        """Fit a new segmentation and label. ``rfm`` is read repeatedly, so materialize it first."""
        return cls.under(
            fit_segmentations(rfm, [num_clusters], seed)[num_clusters], rfm
        )

    @classmethod
    def under(cls, segmentation: Segmentation, rfm: DataFrame) -> ProxyLabel:
        """Build the label from an existing segmentation's riskiest cluster for these customers."""
        profile = profile_clusters(segmentation.assign(rfm)).collect()
        return cls(
            segmentation,
            next((row.cluster_id for row in profile if row.is_riskiest), None),
        )

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``is_high_risk``, dropping customers with a null recency."""
        assigned = self.segmentation.assign(rfm).drop("squared_distance")
        return assigned.withColumn("is_high_risk", self._flag())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids and bounds, with ``is_high_risk`` marking the flagged cluster."""
        return self.segmentation.to_table(spark).withColumn(
            "is_high_risk", self._flag()
        )

    def _flag(self) -> Column:
        return F.col("cluster_id").eqNullSafe(self.high_risk_cluster).cast("int")


def fit_segmentations(
    rfm: DataFrame,
    cluster_counts: Sequence[int],
    seed: int = SEED,
    num_starts: int = NUM_STARTS,
) -> dict[int, Segmentation]:
    """Fit one segmentation per cluster count, assigning cluster ids in sorted centroid order."""
    customers = filter_known_recency(rfm)
    bounds = fit_bounds(customers)
    centroids_by_k = kmeans.fit_best_centroids(
        scale(customers, bounds),
        "customer_id",
        SCALED_COLUMNS,
        cluster_counts,
        num_starts,
        seed,
    )
    return {
        k: Segmentation(bounds, dict(enumerate(centroids)))
        for k, centroids in centroids_by_k.items()
    }


def flag_riskiest(rfm: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Add ``cluster_id`` and an ``is_high_risk`` flag for the riskiest cluster in ``rfm``."""
    customers = materialize(rfm)
    return ProxyLabel.under(segmentation, customers).apply(customers)


def profile_clusters(assigned: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute size, cost, unscaled means, ``risk_score`` and ``is_riskiest`` per non-empty cluster.

    ``group_keys`` distinguish multiple segmentations. Ties in risk resolve to the lowest
    ``cluster_id``. The window processes only one row per cluster.
    """
    profile = assigned.groupBy(*group_keys, "cluster_id").agg(
        F.count("*").alias("customers"),
        F.sum("squared_distance").alias("cost"),
        *[
            F.avg(measure).alias(mean_col)
            for measure, mean_col in zip(MEASURES, MEAN_COLUMNS)
        ],
    )
    risk_score = (
        F.col("recency_mean") - F.col("monetary_mean") - F.col("frequency_mean")
    )
    risk_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("risk_score"), "cluster_id"
    )
    return (
        profile.coalesce(1)
        .withColumn("risk_score", risk_score)
        .withColumn("is_riskiest", F.row_number().over(risk_window) == 1)
    )


def compare_segmentations(
    rfm: DataFrame, segmentations: Mapping[int, Segmentation]
) -> DataFrame:
    """Profile the results of ``fit_segmentations`` by ``k`` in one pass, including centroids."""
    bounds = next(iter(segmentations.values())).bounds
    distance_structs = [
        F.struct(F.lit(k).alias("k"), segmentation.distances().alias("distances"))
        for k, segmentation in segmentations.items()
    ]
    assigned = (
        scale(filter_known_recency(rfm), bounds)
        .select(*MEASURES, F.inline(F.array(*distance_structs)))
        .withColumn(
            "cluster_id",
            kmeans.nearest_centroid_index(F.col("distances")).cast("bigint"),
        )
        .withColumn("squared_distance", F.array_min("distances"))
    )
    centroids_by_k = constant(
        {
            k: list(segmentation.centres.values())
            for k, segmentation in segmentations.items()
        },
        "map<string,array<array<double>>>",
    )
    centroid = centroids_by_k[F.col("k").cast("string")][F.col("cluster_id")]
    return profile_clusters(assigned, ["k"]).withColumns(
        {name: centroid[i] for i, name in enumerate(CENTER_COLUMNS)}
    )


def refresh_segmentation(
    rfm: DataFrame, stored: Segmentation
) -> tuple[Segmentation, DataFrame]:
    """Warm-start k-means from the stored centroids and bounds, so cluster ids stay stable.

    Also returns each cluster's new centroid, ``customers``, ``cost`` and ``newcomers``: the number
    of members that the stored centroids would have assigned to another cluster.
    """
    points = scale(filter_known_recency(rfm), stored.bounds)
    cluster_ids = sorted(stored.centres)
    result = kmeans.fit_from_centroids(
        points, "customer_id", SCALED_COLUMNS, [stored.centres[i] for i in cluster_ids]
    )
    refreshed = stored.with_centres(result.centres)

    assigned = points.select(
        kmeans.nearest_centroid_index(stored.distances()).alias("first"),
        kmeans.nearest_centroid_index(
            stored.with_centres(result.previous).distances()
        ).alias("last"),
        refreshed.distances().alias("distances"),
    )
    cluster_stats = assigned.groupBy(
        constant(cluster_ids, "array<bigint>")[F.col("last")].alias("cluster_id")
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("first") != F.col("last")).alias("newcomers"),
        F.sum(F.col("distances")[F.col("last")]).alias("cost"),
    )
    centroids = refreshed.to_table(rfm.sparkSession).select(
        "cluster_id", *CENTER_COLUMNS
    )
    return refreshed, centroids.join(cluster_stats, "cluster_id", "left").fillna(0)


def count_migrations(snapshots: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Count month-over-month cluster transitions; ``from_cluster`` is -1 for new customers."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    from_cluster_window = Window.partitionBy("snapshot_date", "from_cluster")
    return (
        segmentation.assign(snapshots)
        .withColumn(
            "from_cluster", F.lag("cluster_id", default=-1).over(customer_window)
        )
        .groupBy(
            "snapshot_date", "from_cluster", F.col("cluster_id").alias("to_cluster")
        )
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "share", F.col("customers") / F.sum("customers").over(from_cluster_window)
        )
    )
