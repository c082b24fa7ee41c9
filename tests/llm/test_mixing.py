import math
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import golden_stride, mix_sources
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import sample_dir, read_sample_table


def reference_targets(sizes, weights):
    """Allocate the total size by weight, redistributing the excess from capped sources."""
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {
            name: 3 * size
            for name, size in sizes.items()
            if scale * weights[name] > 3 * size
        }
        if over_cap.keys() <= capped.keys():
            return {name: capped.get(name, scale * weights[name]) for name in sizes}
        capped |= over_cap


def assert_meets_targets(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words_of(text))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_targets(sizes, dict(zip(sources, cycle([1, 2, 3]))))
    expected = [(row[0], len(words_of(row[1]))) for row in rows]
    assert sorted_rows((row.doc_id, row.size) for row in usage) == sorted_rows(expected)
    for row in usage:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_mix_meets_targets_on_sample_data(spark):
    rows = [tuple(row.values()) for row in read_sample_table("documents").to_pylist()]
    assert_meets_targets(
        queries.source_mix(spark, sample_dir("sf0.001")).collect(), rows
    )


def test_handles_edge_case_rows_and_capped_sources_without_broadcast(
    spark, nothing_is_small
):
    extra_rows = [
        document(20 + n, generate_text(300 * n, n), source)
        for n, source in enumerate("0🎮ｇa")
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *extra_rows,
        document(30, generate_text(15_000, 0), "b"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    mix = mix_sources(docs, [1, 2, 3])
    usage = mix.usage().collect()
    assert_meets_targets(usage, rows)

    resampled = mix.resample(docs)
    expected_ids = [
        row.doc_id for row in usage for _ in range(round(row.taken / (row.size or 1)))
    ]
    assert resampled.columns == docs.columns
    actual = [row[:5] for row in resampled.collect()]
    assert Counter(row[0] for row in actual) == Counter(expected_ids) and set(
        actual
    ) <= set(rows)


def test_blocks_are_full_and_sources_are_interleaved_by_weight(spark):
    rows = [
        document(n, generate_text(20 + n % 50, n), "aaabcd"[n % 6]) for n in range(300)
    ]
    weights = {"a": 1, "b": 3, "c": 4, "absent": 9}
    pieces = mix_sources(
        create_df(spark, rows), weights, 0.5, block_words=16
    ).pieces.collect()
    slots = defaultdict(list)
    for piece in sorted(pieces):
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    boundaries = [
        list(accumulate((p.length for p in block), initial=0))
        for block in slots.values()
    ]
    assert [[p.offset for p in block] for block in slots.values()] == [
        b[:-1] for b in boundaries
    ]
    assert sum(b[-1] != 16 for b in boundaries) <= 3

    word_keys = [
        (p.doc_id, p.epoch, i)
        for p in pieces
        for i in range(p.start, p.start + p.length)
    ]
    assert len(set(word_keys)) == len(word_keys) and all(
        i < 20 + n % 50 for n, _, i in word_keys
    )
    schedule = np.array([block[0].source for block in slots.values()])
    for source in "abcd":
        expected_counts = np.arange(1, len(schedule) + 1) * weights.get(source, 0) / 8
        assert np.abs(np.cumsum(schedule == source) - expected_counts).max() < 4

    rerun = mix_sources(
        create_df(spark, rows[::-1]).repartition(5), weights, 0.5, block_words=16
    )
    assert sorted(rerun.pieces.drop("row").collect()) == sorted(
        p[:3] + p[4:] for p in pieces
    )


def test_duplicate_rows_are_distributed_across_blocks_and_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    mix = mix_sources(docs, [1], block_words=3000)
    block_counts = mix.pieces.filter("doc_id = -1").groupBy("slot").count().collect()
    assert [count for _, count in block_counts] == pytest.approx([500] * 20, rel=0.2)

    resampled = (
        mix.resample(docs)
        .selectExpr("doc_id", "spark_partition_id() AS task")
        .collect()
    )
    partition_counts = Counter(row.task for row in resampled if row.doc_id == -1)
    assert partition_counts.total() == 10_000 and max(partition_counts.values()) < 5000


@pytest.mark.parametrize("slots", [1, 2, 6, 89, 30_030, 10**12])
def test_golden_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1


@pytest.mark.parametrize("rows", [[], [document(1, None)]], ids=["no rows", "no words"])
def test_empty_input_has_zero_usage(spark, rows):
    usage = (
        mix_sources(create_df(spark, rows), [1])
        .usage()
        .select("size", "target", "taken")
    )
    assert sorted_rows(usage.collect()) == [(0, 0, 0)] * len(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(create_df(spark, []), [1, -1])
