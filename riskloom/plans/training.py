"""Jobs for train/test splitting and training individual models on the approved labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import predicted_class
from riskloom.models import tuning
from riskloom.models.fitting import FITTERS, MLLIB, NEWTON, examples_of, side_by_side
from riskloom.models.inference import customer_probability
from riskloom.models.model import BOOSTED, FAMILIES, FOREST, LOGISTIC, RiskModel
from riskloom.models.registry import ModelRegistry
from riskloom.operators.encoding import input_names
from riskloom.operators.features import filter_valid_labels, join_labels
from riskloom.operators.sampling import FOLDS, SEED, stratify, training_rows
from riskloom.plans.inputs import read_features
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import create_parameter_table, materialize

# A small model of each family is enough to exercise saving and loading.
ROUNDTRIP_PARAMS = {
    LOGISTIC: {"C": 1},
    FOREST: {"n_estimators": 50, "max_depth": 5, "grower": MLLIB},
    BOOSTED: {
        "n_estimators": 50,
        "max_depth": 3,
        "learning_rate": 0.1,
        "grower": MLLIB,
    },
}


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create an exact 80/20 train/test split of the labelled customers, stratified by class."""
    return stratified_folds(spark, data_dir, seed).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the labelled customers and assign the training set to three stratified folds."""
    return stratify(
        filter_valid_labels(read_table(spark, data_dir, "customer_labels")), seed
    )


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    C: float = 1.0,
    solver: str = NEWTON,
) -> DataFrame:
    """Train a logistic regression, save it and its coefficients, and score each labelled customer."""
    outputs = Outputs(spark, output_dir)
    model, predictions_df = _train_and_predict(
        outputs, data_dir, LOGISTIC, C=C, solver=solver
    )
    terms = [("intercept", model.intercept), *zip(model.feature_names, model.weights)]
    coefficients_df = create_parameter_table(
        spark, terms, "feature string, coefficient double"
    )
    outputs.publish("coefficients", coefficients_df)
    return predictions_df


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_estimators: int = 100,
    max_depth: int | None = 10,
    max_examples: int | None = None,
) -> DataFrame:
    """Train and save a random forest, and score each labelled customer.

    Uses the full training set, or a sample of about ``max_examples`` rows if specified.
    """
    params = {
        "n_estimators": n_estimators,
        "max_depth": max_depth,
        "max_examples": max_examples,
    }
    outputs = Outputs(spark, output_dir)
    return _train_and_predict(outputs, data_dir, FOREST, grower=MLLIB, **params)[1]


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_estimators: int = 50,
    max_depth: int = 3,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Train and save gradient-boosted trees, and score each labelled customer."""
    params = {
        "n_estimators": n_estimators,
        "max_depth": max_depth,
        "learning_rate": learning_rate,
    }
    outputs = Outputs(spark, output_dir)
    return _train_and_predict(outputs, data_dir, BOOSTED, grower=MLLIB, **params)[1]


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = LOGISTIC,
    grid: tuning.Grid | None = None,
    max_examples: int | None = None,
) -> DataFrame:
    """Tune one model family by cross-validation, saving all candidate results and the best model.

    The result has one column per hyperparameter. Only the best candidate is evaluated on the test
    set. Uses the full training set, or a sample of about ``max_examples`` rows if specified.
    """
    outputs = Outputs(spark, output_dir)
    grid = grid or tuning.GRIDS[family]
    customers_df, feature_names = _stratified_customers(spark, data_dir)
    (search,) = tuning.search_grids(
        customers_df, feature_names, {family: grid}, max_examples=max_examples
    )
    ModelRegistry(spark, outputs.path("models")).register(
        f"tuned_{family}", search.model
    )
    test_auc = (
        tuning.held_out_metrics(customers_df, [search.model]).select("roc_auc").scalar()
    )

    params = F.from_json("params", "map<string,double>")
    results_df = tuning.candidate_table(spark, [search]).select(
        "candidate_no",
        *[params[name].alias(name.lower()) for name in grid],
        *[F.col("fold_aucs")[fold].alias(f"fold_{fold}_auc") for fold in range(FOLDS)],
        "mean_auc",
        "is_best",
        F.when(F.col("is_best"), test_auc).alias("test_auc"),
    )
    return outputs.publish(f"{family}_candidates", results_df)


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, register and reload a model of each family, and score all customers before and after.

    ``probability_before`` comes from the in-memory model (the native MLlib model for trees).
    ``probability_after`` is computed only from the saved model tables.
    """
    registry = ModelRegistry(spark, Outputs(spark, output_dir).path("models"))
    features_df = materialize(read_features(spark, data_dir))
    labelled_df = join_labels(
        features_df, read_table(spark, data_dir, "customer_labels")
    )

    def run_roundtrip(family: str) -> DataFrame:
        fit_result = FITTERS[family](examples, **ROUNDTRIP_PARAMS[family])
        registry.register(family, fit_result.model)
        return fit_result.with_native_probability(
            features_df, "probability_before"
        ).select(
            F.lit(family).alias("model_family"),
            "customer_id",
            "probability_before",
            customer_probability(registry.load(family)).alias("probability_after"),
        )

    with examples_of(labelled_df, input_names(features_df)) as examples:
        return reduce(DataFrame.union, side_by_side(spark, run_roundtrip, FAMILIES))


def _stratified_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return labelled customers with split and fold, and feature names fitted on all customers."""
    features_df = materialize(read_features(spark, data_dir))
    labelled_df = join_labels(
        features_df, read_table(spark, data_dir, "customer_labels")
    )
    return materialize(stratify(labelled_df)), input_names(features_df)


def _train_and_predict(
    outputs: Outputs,
    data_dir: str,
    family: str,
    max_examples: int | None = None,
    **params,
) -> tuple[RiskModel, DataFrame]:
    customers_df, feature_names = _stratified_customers(outputs.spark, data_dir)
    with examples_of(
        training_rows(customers_df), feature_names, max_examples=max_examples
    ) as examples:
        model = FITTERS[family](examples, **params).model
    ModelRegistry(outputs.spark, outputs.path("models")).register(family, model)
    predictions_df = customers_df.select(
        "customer_id",
        "is_high_risk",
        "split",
        customer_probability(model).alias("risk_probability"),
    )
    return model, predictions_df.withColumn(
        "prediction", predicted_class(F.col("risk_probability"))
    )
