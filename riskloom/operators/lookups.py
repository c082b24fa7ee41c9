"""Many-to-one lookup joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import shuffle_partitions
from riskloom.sources.workspace import copy_if_broadcastable

# The minimum support that Spark's freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a uniquely keyed ``lookup``, broadcasting it if small and salting otherwise.

    ``salt_cols`` names columns that vary between rows with the same join key.
    """
    small_lookup = copy_if_broadcastable(lookup)
    if small_lookup is not None:
        return df.join(F.broadcast(small_lookup), join_key, "left")
    return salted_join(df, lookup, join_key, salt_cols)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, salting hot and null keys across all shuffle partitions.

    A key is hot if it could fill half a partition. Only lookup rows for hot keys are replicated.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    num_salts = 4 * num_partitions
    hot_keys = df.freqItems(
        [join_key], max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    ).first()[0]
    is_hot = F.col(join_key).isNull() | F.col(join_key).isin(hot_keys)

    salt = F.when(is_hot, F.pmod(F.hash(*salt_cols), F.lit(num_salts))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup.withColumn("_salt", F.explode(all_salts)),
            [join_key, "_salt"],
            "left",
        )
        .drop("_salt")
    )
