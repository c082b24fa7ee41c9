"""Pack documents into training sequences using first-fit decreasing within random groups.

Only documents longer than a sequence are split. Each group is a random sample of the corpus, so it
has a representative length distribution and packs almost as efficiently as the full corpus would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    Batches,
    select_ids_and_texts,
    replicate_rows,
    build_row_key,
)
from riskloom.llm.kernels.ragged import (
    Ragged,
    batch_by_size,
    lengths_to_offsets,
    ragged_ranges,
)
from riskloom.llm.kernels.words import chunks
from riskloom.llm.tokenization import DocumentTokenizer

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces"
    " array<struct<doc_id:bigint, start:bigint, length:bigint, doc_tokens:bigint, offset:bigint>>"
)
# Per-row overhead in bytes, so that empty texts also count towards the group size.
_ROW_BYTES = 32
# A sequence id stores the group in its high bits and the index within the group in these low bits.
_NUMBER_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, padding token id, and the target size and seed of the random groups."""

    max_length: int = 2048
    pad_id: int = 0
    group_bytes: int = 4 << 20
    seed: int = 42


def pack_sequences(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` are little-endian 32-bit integers, padded to ``max_length`` unless ``n_tokens`` is a
    power of two. Each piece records its ``doc_id``, ``start`` in the document, ``length``, the
    document's ``doc_tokens`` and its ``offset`` in the sequence. Every token belongs to exactly one
    piece. Sequence ids are unique but not consecutive, and don't depend on the input partitioning.

    Each row is treated as a document, even if its ``doc_id`` is null or duplicated, and duplicate
    rows are assigned to groups independently. A null or empty text encodes to just the end token.
    Pieces of equal length are ordered by a seeded hash. A group that is oversized because of very
    long texts is packed in batches. Empty input produces no sequences. Other columns are ignored.
    """
    numbered_docs, total_bytes = _with_copy_numbers(docs)
    n_groups = total_bytes // config.group_bytes + 1

    def pack_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        first_id = key[0].as_py() << _NUMBER_BITS
        slices = (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))
        for buffered in batch_by_size(
            slices, lambda batch: batch.nbytes, 4 * config.group_bytes
        ):
            doc_batch = pa.concat_batches(buffered).sort_by("draw")
            packed = _pack(
                doc_batch["doc_id"],
                tokenizer.encode(doc_batch["text"]),
                first_id,
                config,
            )
            first_id += len(packed)
            yield packed

    row_hash = F.xxhash64(F.lit(config.seed), "identity", F.col("copy").cast("bigint"))
    return (
        numbered_docs.select("doc_id", "text", row_hash.alias("draw"))
        .withColumn("group", F.pmod("draw", F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their checksum."""
    pieces = (
        sequences.select("sequence_id", "ids", F.inline("pieces"))
        .withColumn(
            "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
        )
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each item to the first bin it fits in, in O(log n) time per item (Johnson, 1974).

    The bins are the leaves of a tournament tree, where each node stores the maximum remaining
    capacity in its subtree.
    """
    n_leaves = 1 << (len(lengths) - 1).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - n_leaves)
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins


def _with_copy_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with an ``identity`` key and ``copy`` number, and their total size in bytes.

    Numbering duplicates shuffles the texts, so it is skipped if the size aggregation finds none.
    """
    keyed_docs = select_ids_and_texts(docs, identity=build_row_key("text"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_BYTES
    copy_count = F.count("*").alias("copies")
    key_stats = keyed_docs.groupBy("identity").agg(
        F.sum(row_bytes).alias("weight"), copy_count
    )
    total_bytes, has_duplicates = key_stats.selectExpr(
        "sum(weight)", "any(copies > 1)"
    ).first()
    if not has_duplicates:
        return keyed_docs.withColumn("copy", F.lit(0)), total_bytes or 0
    return (
        replicate_rows(keyed_docs.groupBy(*keyed_docs.columns).agg(copy_count)),
        total_bytes,
    )


def _pack(
    doc_ids: pa.Array, tokens: Ragged, first_id: int, config: PackingConfig
) -> pa.RecordBatch:
    capacity = config.max_length
    doc_tokens = tokens.lengths
    splits = ragged_ranges(
        np.zeros_like(doc_tokens), -(-doc_tokens // capacity), step=capacity
    )
    doc_indices, starts = splits.owners, splits.values
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)

    longest_first = np.argsort(-lengths, kind="stable")
    bins = np.array(first_fit(lengths[longest_first].tolist(), capacity))
    bin_order = longest_first[np.argsort(bins, kind="stable")]
    doc_indices = doc_indices[bin_order]
    starts = starts[bin_order]
    lengths = lengths[bin_order]
    lengths_by_bin = Ragged(lengths, lengths_to_offsets(np.bincount(bins)))
    bins = lengths_by_bin.owners
    n_tokens = lengths_by_bin.sums()
    offsets = lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(n_tokens)[bins]

    sequence_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    ids = np.full(sequence_offsets[-1], config.pad_id, "<u4")
    sources = tokens.offsets[doc_indices] + starts
    targets = sequence_offsets[bins] + offsets
    for source, target, length in zip(sources, targets, lengths):
        ids[target : target + length] = tokens.values[source : source + length]

    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_indices), starts, lengths, doc_tokens[doc_indices], offsets],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "ids": Ragged(ids, sequence_offsets).to_binary(),
            "pieces": pa.ListArray.from_arrays(
                pa.array(lengths_by_bin.offsets, pa.int32()), pieces
            ),
        }
    )
