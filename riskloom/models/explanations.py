"""Model explanations: exact Shapley values, reason codes and local linear surrogates.

All three are relative to the model's baseline and are computed row by row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import double_array, string_array
from riskloom.models.model import FOREST, LOGISTIC, RiskModel
from riskloom.models.neighbourhood import Neighbourhood
from riskloom.models.trees import (
    MAX_BATCH_CELLS,
    matrix_to_arrow,
    arrow_to_matrix,
    build_leaf_games,
    shapley_values,
)

MAX_REASONS = 4
# Contributions below the minimum are rounding noise; those within the tolerance count as tied.
MIN_CONTRIBUTION = 1e-9
CONTRIBUTION_TIE_TOLERANCE = 1e-12


def contributions(model: RiskModel, inputs: Column) -> Column:
    """Return each feature's exact Shapley value. They sum to the margin minus the baseline's."""
    if model.family == LOGISTIC:
        baseline = double_array(model.baseline)
        weights = double_array(model.weights)
        return F.transform(inputs, lambda value, i: weights[i] * (value - baseline[i]))

    trees = model.trees
    baseline_values = np.array(model.baseline)
    divisor = model.leaf_divisor

    @F.arrow_udf("array<double>")
    def compute_tree_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        leaf_games = build_leaf_games(trees, baseline_values)
        for batch in batches:
            yield matrix_to_arrow(
                shapley_values(leaf_games, arrow_to_matrix(batch, len(baseline_values)))
                / divisor
            )

    return compute_tree_contributions(inputs)


def list_contributions(df: DataFrame, model: RiskModel, key: str) -> DataFrame:
    """Return ``feature``, ``feature_value`` and ``contribution`` per ``key`` and feature."""
    explained = df.withColumn("contribution", contributions(model, F.col("inputs")))
    return explained.select(key, F.inline(_zip_with_features(model, "contribution")))


def rank_features(contributions_df: DataFrame) -> DataFrame:
    """Rank features by ``importance``, their mean absolute contribution.

    Expects the output of ``list_contributions``. The unpartitioned window processes only one row
    per feature.
    """
    per_feature = contributions_df.groupBy("feature").agg(
        F.expr("avg(abs(contribution)) AS importance"),
        F.expr("avg(contribution) AS mean_contribution"),
        F.expr(f"avg(int(contribution > {MIN_CONTRIBUTION})) AS share_raised"),
    )
    importance_window = Window.orderBy(F.desc(F.round("importance", 12)), "feature")
    return per_feature.coalesce(1).withColumn(
        "importance_rank", F.row_number().over(importance_window)
    )


def get_top_reasons(
    df: DataFrame, model: RiskModel, max_reasons: int = MAX_REASONS
) -> DataFrame:
    """Explode each row into its top ``max_reasons`` risk-increasing features.

    Adds a 1-based ``reason_rank``, ``feature``, ``feature_value`` and ``contribution``. Ties are
    broken by feature name. Rows with no risk-increasing feature are dropped.
    """
    name_order = np.array(
        sorted(range(len(model.feature_names)), key=model.feature_names.__getitem__)
    )

    @F.arrow_udf("array<int>")
    def select_top_features(batch: pa.Array) -> pa.Array:
        remaining = arrow_to_matrix(batch, len(name_order))[:, name_order]
        remaining[~(remaining > MIN_CONTRIBUTION)] = -np.inf
        top_indices = np.empty((len(remaining), max_reasons), dtype=np.int32)
        for rank in range(max_reasons):
            row_max = remaining.max(axis=1)
            best_index = (
                remaining >= row_max[:, None] - CONTRIBUTION_TIE_TOLERANCE
            ).argmax(axis=1)
            top_indices[:, rank] = np.where(
                row_max > -np.inf, name_order[best_index], -1
            )
            remaining[np.arange(len(remaining)), best_index] = -np.inf
        return matrix_to_arrow(top_indices)

    feature_index = F.col("place")
    return (
        df.withColumn("contributions", contributions(model, F.col("inputs")))
        .withColumn("places", select_top_features("contributions"))
        .select("*", F.posexplode("places").alias("rank", "place"))
        .filter(feature_index >= 0)
        .select(
            *df.columns,
            (F.col("rank") + 1).alias("reason_rank"),
            string_array(model.feature_names)[feature_index].alias("feature"),
            F.col("inputs")[feature_index].alias("feature_value"),
            F.col("contributions")[feature_index].alias("contribution"),
        )
    )


def fit_local_surrogates(
    df: DataFrame, model: RiskModel, key: str, seed: int = 42
) -> DataFrame:
    """Fit a local linear surrogate for each row, following LIME (Ribeiro et al., 2016).

    The model scores perturbed samples of the row in which random features are set to the baseline.
    Its probabilities are regressed on the mask of retained features, weighted by proximity.

    Returns one row per ``key`` and feature. Its ``weight`` is the probability added by the
    feature's value relative to the baseline. Each row also has the ``risk_probability`` and the
    surrogate's ``intercept``, ``surrogate_probability`` and ``fidelity`` (weighted R-squared).
    """
    num_features = len(model.feature_names)
    neighbourhood = Neighbourhood.around(np.array(model.baseline), seed)
    family, trees = model.family, model.trees
    intercept = model.intercept
    weights = np.array(model.weights)

    def predict_samples(inputs: np.ndarray) -> np.ndarray:
        if family == LOGISTIC:
            sums = np.nan_to_num(neighbourhood.linear_sums(inputs, weights))
        else:
            sums = neighbourhood.leaf_sums(inputs, trees)
        return (
            sums / len(trees)
            if family == FOREST
            else (1 + np.tanh((intercept + sums) / 2)) / 2
        )

    def fit_chunk(inputs: np.ndarray) -> pa.Array:
        predictions = predict_samples(inputs)
        coefficients, fidelity = neighbourhood.fit(inputs, predictions)
        fields = [
            pa.array(predictions[:, 0]),
            pa.array(fidelity),
            matrix_to_arrow(coefficients),
        ]
        return pa.StructArray.from_arrays(
            fields, names=["risk_probability", "fidelity", "terms"]
        )

    cells_per_row = max([len(neighbourhood.kept), *(len(tree.value) for tree in trees)])
    chunk_size = max(MAX_BATCH_CELLS // cells_per_row, 1)

    @F.arrow_udf("struct<risk_probability:double,fidelity:double,terms:array<double>>")
    def fit_surrogates(batch: pa.Array) -> pa.Array:
        chunks = np.split(
            arrow_to_matrix(batch, num_features),
            range(chunk_size, len(batch), chunk_size),
        )
        return pa.concat_arrays(list(map(fit_chunk, chunks)))

    terms = F.col("fit.terms")
    fitted = df.withColumn("fit", fit_surrogates("inputs")).select(
        key,
        "inputs",
        F.slice(terms, 2, num_features).alias("weight"),
        terms[0].alias("intercept"),
        "fit.risk_probability",
        F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x).alias(
            "surrogate_probability"
        ),
        "fit.fidelity",
    )
    summary_columns = (
        "intercept",
        "risk_probability",
        "surrogate_probability",
        "fidelity",
    )
    return fitted.select(
        key, F.inline(_zip_with_features(model, "weight")), *summary_columns
    )


def _zip_with_features(model: RiskModel, values_column: str) -> Column:
    names = string_array(model.feature_names).alias("feature")
    return F.arrays_zip(names, F.col("inputs").alias("feature_value"), values_column)
