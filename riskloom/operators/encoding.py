"""Encode customer features as numeric model inputs.

Inputs are named ``Amount_sum`` to ``Month_mean``, ``Cat_<value>`` and ``Channel_<value>``.
The vocabulary has a one-hot indicator for every value that is the mode of at least one customer.
Strings are matched exactly, and an out-of-vocabulary mode sets no indicator.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arrays import sparse_vector
from riskloom.functions.constants import double_array, string_array
from riskloom.operators.features import STATISTICS
from riskloom.operators.lookups import join_lookup
from riskloom.operators.ordering import running_totals_by_value
from riskloom.sources.workspace import (
    create_parameter_table,
    materialize,
    copy_if_broadcastable,
)

# Input names of the statistics, and the prefixes of the two indicator groups.
STATISTIC_INPUTS = {column.capitalize(): column for column in STATISTICS}
PREFIXES = {"modal_category": "Cat", "modal_channel": "Channel"}

INDEX_COLUMNS = {"modal_category": "category_index", "modal_channel": "channel_index"}

INDICATORS = "indicators"


def indicator_name(mode: str) -> Column:
    """Return the indicator name for the value in the ``mode`` column."""
    return F.concat(F.lit(f"{PREFIXES[mode]}_"), F.col(mode))


def fit_vocabulary(features: DataFrame) -> DataFrame:
    """Build the vocabulary, with one row per indicator.

    The columns are ``feature``, ``feature_index``, ``slot``, ``place`` and ``customers``.
    ``place`` is the zero-based index within the indicator's group, in code point order. ``slot``
    indexes categories followed by channels, and ``feature_index`` is ``slot`` offset by the number
    of statistics.
    """
    levels = _count_indicators(features)
    broadcastable_levels = copy_if_broadcastable(levels)
    is_category = F.col("feature").startswith(f"{PREFIXES['modal_category']}_")
    flags = {
        "categories": is_category.cast("int"),
        "channels": (~is_category).cast("int"),
    }
    if broadcastable_levels is not None:
        window = Window.orderBy("feature")
        ranked = broadcastable_levels.coalesce(1).withColumns(
            {
                f"{name}_before": F.sum(flag).over(window) - flag
                for name, flag in flags.items()
            }
        )
    else:
        levels = materialize(levels).withColumns(flags)
        ranked = running_totals_by_value(levels, [], "feature", [*flags, "customers"])

    category_offset = F.col("categories_before")
    channel_offset = F.col("channels_before")
    return ranked.select(
        "feature",
        (len(STATISTICS) + category_offset + channel_offset)
        .cast("int")
        .alias("feature_index"),
        (category_offset + channel_offset).cast("int").alias("slot"),
        F.when(is_category, category_offset)
        .otherwise(channel_offset)
        .cast("int")
        .alias("place"),
        "customers",
    )


def with_indexes(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``category_index`` and ``channel_index``, each mode's index within its group."""
    for mode, index_column in INDEX_COLUMNS.items():
        index_lookup = vocabulary.select("feature", F.col("place").alias(index_column))
        with_join_key = features.withColumn("feature", indicator_name(mode))
        features = join_lookup(
            with_join_key, index_lookup, "feature", ["customer_id"]
        ).drop("feature")
    return features


def with_indicators(
    features: DataFrame, vocabulary: DataFrame, as_columns: bool = False
) -> DataFrame:
    """Add the two index columns and the one-hot indicators, for a vocabulary of any size.

    By default they form the sparse vector ``indicators``, indexed by vocabulary slot. With
    ``as_columns``, each is a 0/1 column instead. Spark column names are case-insensitive, so
    collisions are resolved by appending ``#`` to the later name.
    """
    indexed = with_indexes(features, vocabulary)
    if as_columns:
        return _with_named_indicators(indexed, _collect_feature_names(vocabulary))
    is_category = F.col("feature").startswith(f"{PREFIXES['modal_category']}_")
    size, num_categories = vocabulary.agg(F.count("*"), F.count_if(is_category)).first()
    category_index, channel_index = map(F.col, INDEX_COLUMNS.values())
    slots = F.array(category_index, num_categories + channel_index)
    return indexed.withColumn(
        INDICATORS, sparse_vector(size, slots, double_array([1, 1]))
    )


def drop_mode_columns(encoded: DataFrame) -> DataFrame:
    """Drop the redundant mode and index columns from the output of ``with_indicators``."""
    return encoded.drop(*PREFIXES, *INDEX_COLUMNS.values())


def explode_indicators(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each customer's active indicators as ``customer_id, feature, slot`` rows."""
    names = F.explode(F.array(*map(indicator_name, PREFIXES))).alias("feature")
    slot_lookup = vocabulary.select("feature", "slot")
    joined = join_lookup(
        features.select("customer_id", names), slot_lookup, "feature", ["customer_id"]
    )
    return joined.select("customer_id", "feature", "slot")


def input_names(features: DataFrame) -> list[str]:
    """Return the ordered input names for a model trained on ``features``."""
    return [*STATISTIC_INPUTS, *_collect_feature_names(_count_indicators(features))]


def with_sparse_inputs(
    features: DataFrame, names: Sequence[str], output_column: str
) -> DataFrame:
    """Add the given inputs as a sparse vector: the statistics and at most two active indicators."""
    entries = [
        F.struct(
            F.lit(index).alias("at"),
            F.col(STATISTIC_INPUTS[name]).cast("double").alias("value"),
        )
        for index, name in enumerate(names)
        if name in STATISTIC_INPUTS
    ]
    indexed = features
    for mode in filter(None, dict.fromkeys(map(mode_behind, names))):
        index_lookup = create_parameter_table(
            features.sparkSession, enumerate(names), f"_{mode} int, _name string"
        )
        with_join_key = indexed.withColumn("_name", indicator_name(mode))
        # Safe to broadcast: the names are part of the model, which every task already holds.
        indexed = with_join_key.join(F.broadcast(index_lookup), "_name", "left")
        entries.append(
            F.struct(F.col(f"_{mode}").alias("at"), F.lit(1.0).alias("value"))
        )
    valid_entries = F.sort_array(
        F.filter(F.array(*entries), lambda entry: entry["at"].isNotNull())
    )
    vector = sparse_vector(len(names), F.col("_known.at"), F.col("_known.value"))
    return indexed.withColumn("_known", valid_entries).select(
        *features.columns, vector.alias(output_column)
    )


def input_vector(names: Sequence[str]) -> Column:
    """Assemble a customer's features into an ``array<double>`` in the order of ``names``."""
    segments = [
        (
            _one_hot(mode, list(group))
            if mode
            else F.array(*[STATISTIC_INPUTS[name] for name in group])
        )
        for mode, group in groupby(names, mode_behind)
    ]
    return F.concat(*segments) if segments else double_array([])


def has_unseen_mode(names: Sequence[str]) -> Column:
    """Check whether the customer's category or channel has no indicator in ``names``."""
    has_category, has_channel = (
        F.array_contains(string_array(names), indicator_name(m)) for m in PREFIXES
    )
    return ~(has_category & has_channel)


def explode_inputs(df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Explode ``inputs`` into ``key, feature_index, feature, feature_value`` rows."""
    exploded = df.select(
        key, F.posexplode("inputs").alias("feature_index", "feature_value")
    )
    name = string_array(names)[F.col("feature_index")]
    return exploded.select(key, "feature_index", name.alias("feature"), "feature_value")


def _normalize_case(name: str) -> str:
    """Case-fold a name to cover JVM case-insensitive matches, including dotted and dotless i."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def mode_behind(name: str) -> str | None:
    return next(
        (mode for mode, prefix in PREFIXES.items() if name.startswith(f"{prefix}_")),
        None,
    )


def _one_hot(mode: str, names: Sequence[str]) -> Column:
    """One-hot encode ``mode`` by slicing a zero-padded array. Unseen values yield all zeros."""
    zeros = [0.0] * len(names)
    position = F.array_position(string_array(names), indicator_name(mode)).cast("int")
    return F.slice(
        double_array([*zeros, 1.0, *zeros]), len(names) + 2 - position, len(names)
    )


def _count_indicators(features: DataFrame) -> DataFrame:
    names = F.explode(F.array(*[indicator_name(mode) for mode in PREFIXES])).alias(
        "feature"
    )
    return (
        features.select(names).groupBy("feature").agg(F.count("*").alias("customers"))
    )


def _collect_feature_names(vocabulary: DataFrame) -> list[str]:
    return sorted(name for (name,) in vocabulary.select("feature").collect())


def _with_named_indicators(indexed: DataFrame, indicators: Sequence[str]) -> DataFrame:
    used_names = set(map(_normalize_case, indexed.columns))
    columns = {}
    for mode, names in groupby(indicators, mode_behind):
        for index, name in enumerate(names):
            while _normalize_case(name) in used_names:
                name += "#"
            used_names.add(_normalize_case(name))
            columns[name] = f"int({INDEX_COLUMNS[mode]} = {index})"
    return indexed.selectExpr("*", *columns.values()).toDF(*indexed.columns, *columns)
