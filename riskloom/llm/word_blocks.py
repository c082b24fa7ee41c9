"""Encode a corpus as blocks of word ids, using a vocabulary table of arbitrary size.

A block is a row holding a few megabytes of consecutive documents. It is dictionary-encoded: its
tokens index into a list of its distinct words. Only these dictionaries are joined with the
vocabulary, so even the most frequent word contributes just one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import Batches, hash_range_bucket, select_ids_and_texts
from riskloom.llm.kernels.ngram_trie import END, FIRST_WORD, UNKNOWN
from riskloom.llm.kernels.ragged import Ragged, batch_by_size, lengths_to_offsets
from riskloom.llm.kernels.words import hash_lowercase_words, chunks
from riskloom.llm.staging import staged
from riskloom.operators.ordering import SLICE_COLUMN, with_running_totals
from riskloom.session import shuffle_partitions
from riskloom.sources.workspace import create_parameter_table

_DOCUMENTS_SCHEMA = (
    "doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>"
)
_ID_BYTES = 5


def split_into_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Pack documents into blocks, each with its ``words`` and their training-set ``counts``.

    Block ids are stable only after the result is materialized.
    """
    flagged_docs = select_ids_and_texts(
        docs, is_training=F.coalesce(is_training, F.lit(False))
    )
    schema = (
        f"{_DOCUMENTS_SCHEMA}, tokens binary, words array<bigint>, counts array<bigint>"
    )
    blocks = flagged_docs.mapInArrow(partial(_build_blocks, block_bytes), schema)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def fit_vocabulary(blocks: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the training vocabulary (``word``, ``id``) and (frequency, number of words) pairs.

    Ids are assigned in descending order of frequency. N tokens have fewer than sqrt(2N) distinct
    frequencies, which bounds the size of the collected list.
    """
    spark = blocks.sparkSession
    word_counts = staged(
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .filter("counts > 0")
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("frequency"))
    )
    counts_of_counts = sorted(
        map(tuple, word_counts.groupBy("frequency").count().collect()), reverse=True
    )
    first_ids = FIRST_WORD + lengths_to_offsets(
        np.array([num_words for _, num_words in counts_of_counts], np.int64)
    )
    offset_rows = zip(
        (frequency for frequency, _ in counts_of_counts), first_ids.tolist()
    )
    id_offsets = create_parameter_table(
        spark, offset_rows, "frequency bigint, first_id bigint"
    )

    word_bucket = hash_range_bucket(F.col("word"), shuffle_partitions(spark))
    bucketed = word_counts.withColumns({SLICE_COLUMN: word_bucket, "one": F.lit(1)})
    ranked = with_running_totals(bucketed, ["frequency"], ["word"], ["one"])
    with_offsets = ranked.join(F.broadcast(id_offsets), "frequency")
    return (
        with_offsets.selectExpr("word", "first_id + one_before AS id"),
        counts_of_counts,
    )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each block's ``tokens`` to vocabulary ids and drop its dictionary."""
    block_words = blocks.selectExpr(
        "block AS home", "posexplode(words) AS (place, word)"
    )
    word_ids = block_words.join(vocabulary, "word").select("home", "place", "id")
    return (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(word_ids.groupBy("home"))
        .applyInArrow(
            _map_tokens_to_ids, f"{_DOCUMENTS_SCHEMA}, tokens binary, block bigint"
        )
    )


def iter_blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield each block as a single-row batch with its per-document tokens. Runs within a task."""
    for batch in batches:
        for row_index in range(len(batch)):
            block = batch.slice(row_index, 1)
            lengths = block["lengths"].flatten().to_numpy()
            yield block, Ragged(
                _from_byte_planes(block["tokens"][0]), lengths_to_offsets(lengths)
            )


def _build_blocks(block_bytes: int, batches: Batches) -> Batches:
    """Build blocks in which token 0 ends a document and a word is its dictionary index plus 1."""
    slices = (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))
    for block_batches in batch_by_size(slices, lambda batch: batch.nbytes, block_bytes):
        words = Ragged.concatenate(
            hash_lowercase_words(batch["text"]) for batch in block_batches
        )
        docs = pa.concat_batches(
            [batch.drop_columns("text") for batch in block_batches]
        )
        encoded = pa.array(words.values.view(np.int64)).dictionary_encode()
        indices = encoded.indices.to_numpy()
        training_mask = np.repeat(
            docs["is_training"].to_numpy(zero_copy_only=False), words.lengths
        )
        list_columns = {
            "doc_ids": docs["doc_id"],
            "is_training": docs["is_training"],
            "lengths": words.lengths + 1,
            "words": encoded.dictionary,
            "counts": np.bincount(
                indices[training_mask], minlength=len(encoded.dictionary)
            ),
        }
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
        )
        yield row.add_column(
            3, "tokens", _to_byte_planes(np.insert(indices + 1, words.offsets[1:], 0))
        )


def _map_tokens_to_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    tokens = _from_byte_planes(block["tokens"][0])
    ids = np.r_[END, np.full(tokens.max(), UNKNOWN)]
    ids[known["place"].to_numpy() + 1] = known["id"].to_numpy()
    return block.set_column(
        block.column_names.index("tokens"), "tokens", _to_byte_planes(ids[tokens])
    )


def _to_byte_planes(values: np.ndarray) -> pa.Array:
    """Serialize values grouped by byte position (byte stream split) for much better compression."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_ID_BYTES].T
    return pa.array([planes.tobytes()])


def _from_byte_planes(serialized: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(serialized.as_buffer(), np.uint8).reshape(_ID_BYTES, -1)
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )
