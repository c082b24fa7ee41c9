"""Filter out text whose compression ratio is too low or too high to be prose.

Repetitive text compresses very well, while encoded or random data barely compresses. Prose falls in
between and its ratio decreases with length, so the bounds are length-dependent. Fixed-size chunks
are also checked against the bounds for their size, to catch bad sections that average out overall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import clamp
from riskloom.llm.frames import map_texts
from riskloom.llm.kernels.ragged import Ragged, lengths_to_offsets, is_run_start
from riskloom.llm.kernels.words import (
    byte_class,
    combine_hashes,
    split_words,
    hash_ngrams,
)

_IS_SYMBOL = byte_class(b"#*$%&|<>")
# Frame and block header overhead of a short zstandard stream, which is independent of its content.
_FRAMING_BYTES = 9

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
)
_METRICS_SCHEMA = (
    "".join(f"{name} bigint, " for name in _COUNT_COLUMNS)
    + "ratio double, chunks array<double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    ``bands`` lists the minimum and maximum ratio of compressed to raw size for ascending lengths
    in bytes. Bounds in between are interpolated linearly in log length. A text fails if more than
    ``max_bad_chunk_share`` of its chunks are out of bounds, or if more than ``max_repeat_percent``
    of its words are covered by duplicate n-grams of ``window_words`` words.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.36, 1.00),
        (256, 0.32, 0.90),
        (1024, 0.25, 0.76),
        (4096, 0.20, 0.70),
        (65536, 0.13, 0.65),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def evaluate_quality_rules(
    text: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct of whole-text metrics, ``reason`` and ``kept``. Requires no shuffle.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are plain
    counts, and ``base_failed`` flags text that is too short or has too many repeated words.
    ``ratio``, ``n_chunks``, ``n_repetitive_chunks`` and ``n_incompressible_chunks`` are compression
    metrics. ``reason`` is the first rule that failed, or null if the text is ``kept``.

    A null or empty text has counts of 0 and a ratio of 1, and is rejected as too short. Ratio
    bounds are inclusive. The last chunk is aligned to the end of the text and may overlap the
    previous one; a text shorter than the chunk size has no chunks.
    """
    metrics = map_texts(partial(_compute_text_metrics, rules), _METRICS_SCHEMA, text)
    n_words = metrics["n_words"]
    ratio = metrics["ratio"]
    chunk_ratios = metrics["chunks"]
    low, high = _interpolate_ratio_bounds(metrics["n_bytes"], rules)
    chunk_low, chunk_high = _interpolate_ratio_bounds(F.lit(rules.chunk_bytes), rules)
    n_repetitive = F.size(F.filter(chunk_ratios, lambda x: x < chunk_low))
    n_incompressible = F.size(F.filter(chunk_ratios, lambda x: x > chunk_high))

    is_short = n_words < rules.min_words
    exceeds_repeat_limit = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    has_bad_chunks = (
        n_repetitive + n_incompressible
        > rules.max_bad_chunk_share * F.size(chunk_ratios)
    )
    reason = (
        F.when(is_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(ratio < low, "repetitive")
        .when(ratio > high, "incompressible")
        .when(has_bad_chunks, "bad_chunks")
    )
    return F.struct(
        *[metrics[name].alias(name) for name in (*_COUNT_COLUMNS, "ratio")],
        F.size(chunk_ratios).alias("n_chunks"),
        n_repetitive.alias("n_repetitive_chunks"),
        n_incompressible.alias("n_incompressible_chunks"),
        (is_short | exceeds_repeat_limit).alias("base_failed"),
        reason.alias("reason"),
        reason.isNull().alias("kept"),
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes the rules, unchanged.

    Each row is evaluated independently, including duplicates.
    """
    return docs.filter(evaluate_quality_rules(F.col("text"), rules)["kept"])


def _interpolate_ratio_bounds(
    n_bytes: Column, rules: QualityRules
) -> tuple[Column, Column]:
    """Return the lower and upper ratio bounds by piecewise linear interpolation in log length."""
    log_size = F.log(F.greatest(n_bytes, F.lit(1)))
    low, high = map(F.lit, rules.bands[0][1:])
    for (start, *start_bounds), (stop, *stop_bounds) in pairwise(rules.bands):
        fraction = (log_size - math.log(start)) / math.log(stop / start)
        weight = clamp(fraction, 0.0, 1.0)
        low = low + weight * (stop_bounds[0] - start_bounds[0])
        high = high + weight * (stop_bounds[1] - start_bounds[1])
    return low, high


def _compute_text_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    content, offsets = words.texts
    raw_texts = [
        content[start:stop].tobytes() for start, stop in pairwise(offsets.tolist())
    ]
    compress = zstandard.ZstdCompressor(rules.level, write_content_size=False).compress

    def compute_ratio(data: bytes) -> float:
        return (
            min((len(compress(data)) - _FRAMING_BYTES) / len(data), 1.0)
            if data
            else 1.0
        )

    chunk_ratios = [
        [compute_ratio(chunk) for chunk in _split_fixed_chunks(text, rules.chunk_bytes)]
        for text in raw_texts
    ]
    word_bytes = Ragged(words.stops - words.starts, words.offsets).sums()
    continuation_bytes = Ragged(content & 0xC0 == 0x80, offsets).sums()
    columns = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": Ragged(_IS_SYMBOL[content], offsets).sums(),
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": _count_repeated_words(words.hashes(), rules.window_words),
        "n_bytes": np.diff(offsets),
        "ratio": [compute_ratio(text) for text in raw_texts],
        "chunks": pa.array(chunk_ratios, pa.list_(pa.float64())),
    }
    return pa.record_batch(columns).to_struct_array()


def _split_fixed_chunks(text: bytes, size: int) -> list[bytes]:
    last_start = len(text) - size
    starts = [*range(0, last_start, size), last_start] if last_start >= 0 else []
    return [text[start : start + size] for start in starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged, ngram_size: int) -> np.ndarray:
    hashes, ngram_starts = hash_ngrams(words, ngram_size)
    keys = combine_hashes(hashes.owners, hashes.values)
    order = np.argsort(keys)
    is_new_key = is_run_start(keys[order])
    is_unique = is_new_key & np.roll(is_new_key, -1)
    is_repeat_start = np.zeros(len(words.values), bool)
    is_repeat_start[ngram_starts[order[~is_unique]]] = True
    prefix_sums = np.pad(lengths_to_offsets(is_repeat_start), (ngram_size - 1, 0))
    return Ragged(
        prefix_sums[ngram_size:] > prefix_sums[:-ngram_size], words.offsets
    ).sums()
