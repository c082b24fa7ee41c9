"""Model inference on batch or streaming DataFrames. No operation here requires a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.constants import constant, sql_double
from riskloom.functions.numeric import logistic, null_to_zero, weighted_sum
from riskloom.functions.scores import credit_score
from riskloom.models.model import FOREST, LOGISTIC, RiskModel
from riskloom.models.trees import (
    Tree,
    arrow_to_matrix,
    sum_of_leaves,
    sum_of_sparse_leaves,
)
from riskloom.operators.encoding import PREFIXES, STATISTIC_INPUTS, indicator_name

_LINEAR_TERMS_SCHEMA = (
    "struct<intercept:double,statistics:array<double>,indicators:map<string,double>>"
)
_MAX_CLOSURE_NODES = 30_000


def input_probability(model: RiskModel) -> Column:
    """Return the high-risk probability for the ``inputs`` array, or null if the array is null."""
    if model.family != LOGISTIC:
        return _tree_probability(model, _sum_leaves_for_inputs(model))
    input_exprs = [f"get(inputs, {i})" for i in range(len(model.weights))]
    linear_sum = weighted_sum(input_exprs, map(sql_double, model.weights))
    return F.when(F.col("inputs").isNotNull(), logistic(model.intercept + linear_sum))


def customer_probability(model: RiskModel) -> Column:
    """Return the probability for customer features, encoding them with the model's vocabulary."""
    if model.family != LOGISTIC:
        return _tree_probability(model, _sum_leaves_for_customer(model))
    terms = _linear_terms(model)
    indicator_weights = constant(terms["indicators"], "map<string,double>")
    return _linear_probability(
        model.intercept, map(sql_double, terms["statistics"]), indicator_weights
    )


def with_score(df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_probability`` and ``credit_score`` to a DataFrame with an ``inputs`` column."""
    predictions = df.withColumn("risk_probability", input_probability(model))
    return predictions.withColumn(
        "credit_score", credit_score(F.col("risk_probability"))
    )


def score_features(features: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_probability`` and ``credit_score`` to customer features."""
    predictions = features.withColumn("risk_probability", customer_probability(model))
    return predictions.withColumn(
        "credit_score", credit_score(F.col("risk_probability"))
    )


def score_with_models(features: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Return each row once per model, with the model's list index (``place``) and ``probability``.

    Logistic models share one expression, so the generated code doesn't grow with their number.
    """
    tree_probabilities = [
        F.lit(None) if m.family == LOGISTIC else customer_probability(m) for m in models
    ]
    terms = constant(
        [_linear_terms(model) for model in models], f"array<{_LINEAR_TERMS_SCHEMA}>"
    )
    linear_probability = _linear_probability(
        F.col("_terms.intercept"),
        [f"get(_terms.statistics, {i})" for i in range(len(STATISTIC_INPUTS))],
        F.col("_terms.indicators"),
    )
    return (
        features.withColumn(
            "_of_trees", F.array(*tree_probabilities).cast("array<double>")
        )
        .select("*", F.posexplode("_of_trees").alias("place", "probability"))
        .withColumn("_terms", terms[F.col("place")])
        .withColumn("probability", F.coalesce("probability", linear_probability))
        .drop("_of_trees", "_terms")
    )


def _linear_terms(model: RiskModel) -> dict:
    weights = dict(zip(model.feature_names, model.weights))
    statistic_weights = [weights.pop(name, 0.0) for name in STATISTIC_INPUTS]
    return {
        "intercept": model.intercept,
        "statistics": statistic_weights,
        "indicators": weights,
    }


def _linear_probability(
    intercept: Column | float,
    statistic_weights: Iterable[str],
    indicator_weights: Column,
) -> Column:
    """Return the logistic probability. Modes are one-hot encoded, so each needs just one lookup."""
    indicator_sum = sum(
        null_to_zero(indicator_weights[indicator_name(mode)]) for mode in PREFIXES
    )
    return logistic(
        intercept
        + weighted_sum(STATISTIC_INPUTS.values(), statistic_weights)
        + indicator_sum
    )


def _tree_probability(model: RiskModel, leaf_sum: Column) -> Column:
    if model.family == FOREST:
        return leaf_sum / model.leaf_divisor
    return logistic(model.intercept + leaf_sum)


def _distribute_trees(trees: tuple[Tree, ...]) -> Callable[[], tuple[Tree, ...]]:
    """Return a tree accessor for tasks. Large ensembles are broadcast to avoid closure copies."""
    if sum(len(tree.value) for tree in trees) <= _MAX_CLOSURE_NODES:
        return lambda: trees
    # Broadcast plain tuples so that executors can unpickle them without this package installed.
    broadcast_trees = SparkSession.active().sparkContext.broadcast(
        [tuple(tree) for tree in trees]
    )
    return lambda: tuple(Tree(*fields) for fields in broadcast_trees.value)


def _sum_leaves_for_inputs(model: RiskModel) -> Column:
    get_trees = _distribute_trees(model.trees)
    num_features = len(model.feature_names)

    @F.arrow_udf("double")
    def sum_leaf_values(batch: pa.Array) -> pa.Array:
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            sum_of_leaves(get_trees(), arrow_to_matrix(batch, num_features)),
            mask=is_null,
        )

    return sum_leaf_values("inputs")


def _sum_leaves_for_customer(model: RiskModel) -> Column:
    """Sum leaf values, sending only the statistics and the two active indicator names to Python."""
    get_trees = _distribute_trees(model.trees)
    names = model.feature_names
    statistic_indices = [
        names.index(name) if name in names else len(names) for name in STATISTIC_INPUTS
    ]

    @F.arrow_udf("double")
    def sum_leaf_values(
        statistics: pa.Array, category: pa.Array, channel: pa.Array
    ) -> pa.Array:
        vocabulary = pa.array(names, category.type)
        mode_indices = [
            pc.index_in(mode, vocabulary).fill_null(len(names))
            for mode in (category, channel)
        ]
        indices = np.column_stack(
            [np.tile(statistic_indices, (len(statistics), 1)), *mode_indices]
        )
        values = np.c_[
            arrow_to_matrix(statistics, len(statistic_indices)),
            np.ones((len(statistics), len(mode_indices))),
        ]
        return pa.array(sum_of_sparse_leaves(get_trees(), len(names), indices, values))

    return sum_leaf_values(
        F.array(*STATISTIC_INPUTS.values()), *map(indicator_name, PREFIXES)
    )
