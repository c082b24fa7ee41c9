"""Weight of evidence (WoE) encoding: bin each feature and map each bin to its log odds ratio.

Label 0 is a good customer and 1 a bad one, so a positive WoE indicates lower risk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import constant, double_array, sql_doubles
from riskloom.functions.numeric import null_to_zero
from riskloom.operators.encoding import PREFIXES, STATISTIC_INPUTS
from riskloom.operators.features import STATISTICS
from riskloom.operators.lookups import join_lookup
from riskloom.operators.ordering import exact_quantiles
from riskloom.sources.workspace import materialize_by_size

NUM_BINS = 10
# A value must exceed an edge by more than this, so rounding never splits equal values across bins.
EDGE_TOLERANCE = 1e-6
# Information values and squared errors within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-9

# Maps each binned feature to its WoE-encoded column.
WOE_COLUMNS = {name: f"{column}_woe" for name, column in STATISTIC_INPUTS.items()} | {
    "Cat": "category_woe",
    "Channel": "channel_woe",
}

Edges = Mapping[str, Sequence[float]]


def decile_edges(features: DataFrame) -> Edges:
    """Return the nine exact deciles of each statistic by input name, keeping duplicate edges."""
    deciles = exact_quantiles(features, STATISTICS, NUM_BINS)
    return {name: deciles[column] for name, column in STATISTIC_INPUTS.items()}


def bin_number(value_sql: str, edges_sql: str) -> Column:
    """Return the number of ascending edges a value exceeds. Both arguments are SQL expressions."""
    when_clauses = " ".join(
        f"WHEN {value_sql} <= get({edges_sql}, {i}) + {EDGE_TOLERANCE} THEN {i}"
        for i in range(NUM_BINS - 1)
    )
    return F.expr(f"CASE {when_clauses} ELSE {NUM_BINS - 1} END")


@dataclass(frozen=True)
class WoeBins:
    """Fitted bins. ``table`` has ``feature, bin, upper_edge, goods, bads, woe`` per non-empty bin."""

    edges: Edges
    table: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> WoeBins:
        """Bin numeric features by decile and categoricals by value. Reads the input three times."""
        edges = decile_edges(labelled)
        bin_exprs = {
            name: bin_number(column, sql_doubles(edges[name])).cast("string")
            for name, column in STATISTIC_INPUTS.items()
        } | {name: F.col(mode_col) for mode_col, name in PREFIXES.items()}
        label = F.col("is_high_risk")
        counts = materialize_by_size(
            labelled.select(
                "is_high_risk", *[expr.alias(name) for name, expr in bin_exprs.items()]
            )
            .unpivot("is_high_risk", list(bin_exprs), "feature", "bin")
            .groupBy("feature", "bin")
            .agg(
                F.count_if(label == 0).alias("goods"),
                F.count_if(label == 1).alias("bads"),
            )
        )
        # The bin counts of any single feature sum to the class totals.
        first_feature_counts = counts.filter(F.col("feature") == next(iter(bin_exprs)))
        total_goods, total_bads = first_feature_counts.agg(
            F.sum("goods"), F.sum("bads")
        ).first()
        table = counts.select(
            "feature",
            "bin",
            bin_edge(edges, 0).alias("upper_edge"),
            "goods",
            "bads",
            weight_of_evidence(F.lit(total_goods), F.lit(total_bads)).alias("woe"),
        )
        return cls(edges, table)

    @classmethod
    def from_table(cls, table: DataFrame) -> WoeBins:
        """Load fitted bins from the output of ``to_table``."""
        edges = (
            _filter_numeric_bins(table).select("feature", "edges").distinct().collect()
        )
        return cls(
            dict.fromkeys(STATISTIC_INPUTS, ()) | dict(edges), table.drop("edges")
        )

    def to_table(self) -> DataFrame:
        """Return each bin with all ``edges`` of its feature, including those of empty bins."""
        return self.table.withColumn("edges", _feature_edges(self.edges))

    def encode(self, features: DataFrame) -> DataFrame:
        """Add the ``WOE_COLUMNS``. Bins unseen during fitting are encoded as 0."""
        numeric_bins = (
            _filter_numeric_bins(self.table).select("feature", "bin", "woe").collect()
        )
        woe_by_bin = {(name, int(index)): woe for name, index, woe in numeric_bins}
        encoded = features.withColumns(
            {
                WOE_COLUMNS[name]: F.get(
                    double_array(
                        woe_by_bin.get((name, index), 0.0) for index in range(NUM_BINS)
                    ),
                    bin_number(column, sql_doubles(self.edges[name])),
                )
                for name, column in STATISTIC_INPUTS.items()
            }
        )
        for mode_col, name in PREFIXES.items():
            woe_lookup = self.table.filter(F.col("feature") == name).select(
                F.col("bin").alias(mode_col), F.col("woe").alias(WOE_COLUMNS[name])
            )
            encoded = join_lookup(encoded, woe_lookup, mode_col, ["customer_id"])
        return encoded.fillna(0.0, [WOE_COLUMNS[name] for name in PREFIXES.values()])


def weight_of_evidence(total_goods: Column, total_bads: Column) -> Column:
    """Compute a bin's WoE with additive smoothing of 0.5 per class; 0 if a class total is zero."""
    good_share = F.try_divide(F.col("goods") + 0.5, total_goods)
    bad_share = F.try_divide(F.col("bads") + 0.5, total_bads)
    return null_to_zero(F.log(good_share / bad_share))


def bin_edge(edges: Edges, offset: int) -> Column:
    """Return a numeric bin's upper (offset 0) or lower (offset -1) edge; null if unbounded."""
    return F.get(_feature_edges(edges), F.col("bin").try_cast("tinyint") + offset)


def rank_by_information_value(bins: DataFrame) -> DataFrame:
    """Compute ``bins``, ``information_value`` and ``iv_rank`` for each of the eleven features.

    Ties are broken by feature name.
    """
    information_value = F.try_divide(
        F.sum(F.col("goods") * F.col("woe")), F.sum("goods")
    )
    information_value -= F.try_divide(
        F.sum(F.col("bads") * F.col("woe")), F.sum("bads")
    )
    feature_stats = bins.groupBy("feature").agg(
        F.count("*").alias("bins"),
        null_to_zero(F.when(F.count("*") > 1, information_value)).alias(
            "information_value"
        ),
    )
    iv_window = Window.orderBy(F.desc("information_value"), "feature")
    gap = F.lag("information_value").over(iv_window) - F.col("information_value")
    return (
        feature_stats.coalesce(1)
        .withColumn("gap", gap)
        .withColumn("tier", F.count_if(F.col("gap") > TIE_TOLERANCE).over(iv_window))
        .withColumn("iv_rank", F.row_number().over(Window.orderBy("tier", "feature")))
        .drop("gap", "tier")
    )


def merge_monotonic_bins(bins: DataFrame) -> DataFrame:
    """Merge adjacent bins of each numeric feature so that the bad rate is monotonic.

    Uses the min-max formula for isotonic regression. In an increasing fit, bin ``i`` gets the
    maximum over ``start <= i`` of the minimum over ``end >= i`` of the pooled bad rate from
    ``start`` to ``end``. A decreasing fit is an increasing fit of the negated rates. Each feature
    has at most ten bins.
    """
    numeric_bins = _filter_numeric_bins(bins).select(
        "feature", F.col("bin").cast("int"), "goods", "bads"
    )
    signed_bins = numeric_bins.withColumn(
        "sign", F.explode(F.array(F.lit(1), F.lit(-1)))
    )
    bin_size = F.col("goods") + F.col("bads")

    prefix_window = Window.partitionBy("feature", "sign", "start").orderBy("bin")
    suffix_window = prefix_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    pooled_rate = (
        F.col("sign")
        * F.sum("bads").over(prefix_window)
        / F.sum(bin_size).over(prefix_window)
    )
    fitted = (
        signed_bins.repartition("feature")
        .withColumn("start", F.explode(F.sequence(F.lit(0), "bin")))
        .withColumn("pooled", pooled_rate)
        .withColumn("least", F.min("pooled").over(suffix_window))
        .groupBy("feature", "sign", "bin", "goods", "bads")
        .agg(F.abs(F.max("least")).alias("bad_rate"))
    )

    squared_error = bin_size * (F.col("bads") / bin_size - F.col("bad_rate")) ** 2
    feature_window = Window.partitionBy("feature")
    is_increasing = (
        F.sum(F.col("sign") * squared_error).over(feature_window) <= TIE_TOLERANCE
    )
    return (
        fitted.withColumn("rising", is_increasing)
        .filter(F.col("rising") == (F.col("sign") == 1))
        .groupBy("feature", "rising", "bad_rate")
        .agg(
            F.min("bin").alias("first_bin"),
            F.max("bin").alias("last_bin"),
            F.sum("goods").alias("goods"),
            F.sum("bads").alias("bads"),
        )
        .select(
            "feature",
            "first_bin",
            "last_bin",
            F.when(F.col("rising"), "rising").otherwise("falling").alias("direction"),
            "goods",
            "bads",
            "bad_rate",
            weight_of_evidence(
                *[F.sum(c).over(feature_window) for c in ("goods", "bads")]
            ).alias("woe"),
        )
    )


def _filter_numeric_bins(bins: DataFrame) -> DataFrame:
    return bins.filter(F.col("feature").isin(list(STATISTIC_INPUTS)))


def _feature_edges(edges: Edges) -> Column:
    return constant(edges, "map<string,array<double>>")[F.col("feature")]
