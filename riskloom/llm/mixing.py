"""Mix sources to target weights, interleaved so any contiguous range stays close to those weights.

Each source is shuffled, repeated as needed to reach its target, and split into blocks with a fixed
word count. Slot ``i`` of the ``n`` in the mix is assigned the point ``i * g mod n``, where ``g / n``
approximates the fractional part of the golden ratio. Cumulative block counts map each point to a
source, and a source's k-th slot takes its k-th block. The points form a low-discrepancy sequence
and a permutation of the slots, so every source gets exactly one slot per block.

Documents, slots and sources are all ranked in slices, so none of them has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import constant, double_array
from riskloom.functions.numeric import null_to_zero
from riskloom.llm.frames import (
    hash_range_bucket,
    join_ranges,
    replicate_rows,
    build_row_key,
    select_rows_by_key,
)
from riskloom.llm.staging import staged
from riskloom.operators.lookups import join_lookup
from riskloom.operators.ordering import (
    SLICE_COLUMN,
    RangeSlices,
    with_running_totals,
    slice_count,
)
from riskloom.sources.workspace import copy_if_broadcastable

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 64

# A source's key is never null, and sorts by code point with the null source last.
_SOURCE_TO_KEY_SQL = "coalesce(concat('0', string(source)), '1')"
_KEY_TO_SOURCE_SQL = "if(source_key = '1', NULL, substring(source_key, 2))"


@dataclass(frozen=True)
class Mix:
    """A data mixture, described by three DataFrames.

    ``sources`` has one row per ``source``, with its ``weight``, ``source_size`` and ``target``.
    ``documents`` has a unique ``row`` id per input row, with its ``doc_id`` and ``size``.
    ``pieces`` is the output layout: each piece is ``length`` words of a ``row``, beginning at word
    ``start``, placed at ``offset`` in the block of ``slot`` for a given ``epoch``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the words sampled from each across all epochs."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_words, "row", "left").fillna({"taken": 0})

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with all columns, repeated as often as the mix samples them.

        Texts are never truncated: the copy count of a partially sampled document is rounded.
        """
        n_copies = F.round(F.try_divide("taken", "size"))
        copy_counts = (
            self.usage().groupBy("identity").agg(F.sum(n_copies).alias("copies"))
        )
        return select_rows_by_key(docs, _build_document_key(), staged(copy_counts))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 42,
) -> Mix:
    """Mix rows of ``doc_id``, ``text`` and ``source``, with sizes measured in words.

    ``weights`` either maps sources to weights, excluding unlisted sources, or is a list assigned
    cyclically to the sources in code point order, the null source last. The total budget is
    ``budget_share`` times the corpus word count. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed by weight. A source contributes its target rounded
    to a whole word, so its last block may be short.

    Each row is a document, even if its ``doc_id`` is null or duplicated, and duplicate rows are
    shuffled independently. Null or empty texts contribute nothing, and long texts span blocks.
    The order comes from a seeded hash, so it is deterministic. Empty input gives an empty mix, and
    other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(0 <= weight < math.inf for weight in weight_values):
        raise ValueError("weights must be one or more finite numbers, none below 0")
    if budget_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget can't be negative, and epochs and blocks must be positive"
        )

    doc_sizes = staged(_compute_sizes_and_draws(docs, seed))
    source_sizes = staged(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(
        _with_weights(source_sizes, weights), budget_share, max_epochs
    )
    quotas = targets.withColumn("quota", F.round("target").cast("bigint")).withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = staged(_compute_source_running_totals(quotas, ["source_key"], ["blocks"]))

    source_lookup = sources.select(
        "source_key", "source", "source_size", "target", "quota"
    )
    bucketed = doc_sizes.withColumn(
        SLICE_COLUMN, hash_range_bucket(F.col("draw"), slice_count(docs.sparkSession))
    )
    doc_offsets = with_running_totals(
        bucketed, ["source_key"], ["draw", "row"], ["size"]
    )
    documents = join_lookup(staged(doc_offsets), source_lookup, "source_key", ["row"])
    pieces = _assign_blocks(documents, block_words).join(
        _slots(sources), ["source_key", "block"]
    )
    return Mix(
        sources.select("source", "weight", "source_size", "target"),
        documents.select(
            "row", "doc_id", "identity", "source", "size", "source_size", "target"
        ),
        pieces.select(
            "slot", "offset", "source", "row", "doc_id", "epoch", "start", "length"
        ),
    )


def golden_stride(n_slots: int) -> int:
    """Return a stride coprime to ``n_slots`` and close to ``n_slots`` times the golden fraction.

    The sum of a stride's partial quotients bounds its discrepancy, so the smallest sum is chosen.
    """

    def sum_partial_quotients(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(n_slots * _GOLDEN_FRACTION)
    candidates = range(
        max(ideal - _MAX_STRIDE_CANDIDATES, 1), ideal + _MAX_STRIDE_CANDIDATES
    )
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _build_document_key() -> Column:
    return build_row_key("text", "source")


def _compute_sizes_and_draws(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each row's ``size`` and random ``draw``. Row ids are stable only once materialised."""
    distinct_docs = docs.groupBy(
        _build_document_key().alias("identity"),
        F.expr(_SOURCE_TO_KEY_SQL).alias("source_key"),
        null_to_zero(F.regexp_count("text", F.lit(_WORD))).cast("bigint").alias("size"),
    ).agg(F.count("*").alias("copies"))
    return replicate_rows(distinct_docs).select(
        F.monotonically_increasing_id().alias("row"),
        "identity.doc_id",
        "identity",
        "source_key",
        "size",
        F.xxhash64(F.lit(seed), "identity", "copy").alias("draw"),
    )


def _compute_source_running_totals(
    sources: DataFrame, order_cols: list[str], sum_cols: list[str]
) -> DataFrame:
    """Add running totals to the sources: in one partition if broadcastable, otherwise in slices."""
    small_sources = copy_if_broadcastable(sources)
    if small_sources is None:
        return with_running_totals(
            RangeSlices.of(sources, *order_cols).number(sources),
            [],
            order_cols,
            sum_cols,
        )
    preceding_window = Window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return small_sources.coalesce(1).select(
        "*",
        *[
            null_to_zero(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in sum_cols
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols],
    )


def _with_weights(source_sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    sources = source_sizes.withColumn("source", F.expr(_KEY_TO_SOURCE_SQL))
    if isinstance(weights, Mapping):
        weight_by_source = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight = F.coalesce(
            constant(weight_by_source, "map<string,double>")[F.col("source")],
            F.lit(0.0),
        )
        null_source_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        )
        return sources.withColumn("weight", null_source_weight.otherwise(weight))
    ranked = _compute_source_running_totals(
        sources.withColumn("one", F.lit(1)), ["source_key"], ["one"]
    )
    weight = F.get(
        double_array(weights), (F.col("one_before") % len(weights)).cast("int")
    )
    return staged(ranked.select(*sources.columns, weight.alias("weight")))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: ``target = min(cap, level * weight)`` for each source.

    Sources saturate in order of ``cap / weight``. Treating any prefix of that order as saturated
    gives a lower bound on the true level, and the correct prefix gives it exactly.
    """
    capped = sources.withColumn("cap", max_epochs * F.col("source_size")).withColumn(
        "full_at", F.coalesce(F.try_divide("cap", "weight"), F.lit(math.inf))
    )
    running_totals = _compute_source_running_totals(
        capped, ["full_at", "source_key"], ["source_size", "weight"]
    )
    remaining_budget = budget_share * F.col("source_size_total") - max_epochs * F.col(
        "source_size_before"
    )
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_before"), "weight"
    )
    level = (
        running_totals.filter("weight > 0")
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    return capped.select(
        *sources.columns, F.least("cap", level * F.col("weight")).alias("target")
    )


def _slots(sources: DataFrame) -> DataFrame:
    """Return every ``slot`` with its ``source_key``, and its rank within the source as ``block``."""
    n_slots, n_sources = sources.agg(
        null_to_zero(F.sum("blocks")), F.count("*")
    ).first()
    spark = sources.sparkSession
    point_sql = f"bigint(cast(id AS decimal(19, 0)) * {golden_stride(n_slots)} % {max(n_slots, 1)})"
    points = spark.range(n_slots).selectExpr(
        "id AS slot", f"{point_sql} AS point", "1 AS one"
    )
    source_ranges = sources.select("source_key", "blocks_before", "blocks")
    bin_size = n_slots // max(n_sources, slice_count(spark)) + 1
    assigned_slots = join_ranges(
        points, "point", source_ranges, "blocks_before", "blocks", bin_size
    )
    sliced = assigned_slots.withColumn(
        SLICE_COLUMN, F.expr(f"slot div {n_slots // slice_count(spark) + 1}")
    )
    ranked = with_running_totals(sliced, ["source_key"], ["slot"], ["one"])
    return staged(
        ranked.select("slot", "source_key", F.col("one_before").alias("block"))
    )


def _assign_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Explode documents by epoch and block. ``first`` and ``stop`` are offsets in the source stream."""
    epochs_sql = "sequence(0, (quota - 1 - size_before) div source_size)"
    blocks_sql = f"sequence(first div {block_words}, (stop - 1) div {block_words})"
    return (
        documents.filter("size > 0 AND size_before < quota")
        .withColumn("epoch", F.explode(F.expr(epochs_sql)))
        .withColumn("first", F.expr("epoch * source_size + size_before"))
        .withColumn("stop", F.expr("least(first + size, quota)"))
        .withColumn("block", F.explode(F.expr(blocks_sql)))
        .withColumn("offset", F.expr(f"greatest(first - block * {block_words}, 0)"))
        .withColumn("start", F.expr(f"block * {block_words} + offset - first"))
        .withColumn(
            "length", F.expr(f"least(stop - first - start, {block_words} - offset)")
        )
    )
