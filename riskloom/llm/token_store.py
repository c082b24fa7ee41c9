"""Compact random-access storage for a tokenised corpus, using directly addressable codes (DACs).

A store is a directory of ``.dac`` shards and a Parquet ``manifest``. Each shard holds consecutive
whole documents: their ``doc_id``, start offsets and encoded token ids. Spark commits the manifest
last, so files left by failed or duplicate task attempts are never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import Batches, select_ids_and_texts, join_ranges
from riskloom.llm.kernels.array_files import map_arrays, write_arrays
from riskloom.llm.kernels.direct_codes import DirectCodes
from riskloom.llm.kernels.ragged import Ragged, batch_by_size, find_runs
from riskloom.llm.kernels.words import chunks
from riskloom.llm.staging import resolve_uri, create_output_folder, staged
from riskloom.llm.tokenization import DocumentTokenizer
from riskloom.operators.ordering import SLICE_COLUMN, with_running_totals
from riskloom.session import shuffle_partitions

SHARD_TOKENS = 1 << 22

_TAG = b"DACIDS01"
_TOKENS_PER_READ = 1 << 17


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store in ``folder``."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``file``, ``n_documents``, ``first_token`` and ``n_tokens``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from the shards.

        ``start`` is its token offset in the corpus, and ``ids`` are little-endian 32-bit integers.
        """
        shards = self.manifest().repartition(shuffle_partitions(self.spark))
        return shards.mapInArrow(
            partial(_read_documents, resolve_uri(self.spark, self.folder)),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each corpus ``position``, dropping out-of-range positions."""
        requested = positions.select(F.col("position").cast("bigint"))
        positions_with_shards = join_ranges(
            requested,
            "position",
            self.manifest(),
            "first_token",
            "n_tokens",
            SHARD_TOKENS,
        )
        return positions_with_shards.sortWithinPartitions("position").mapInArrow(
            partial(_read_tokens, resolve_uri(self.spark, self.folder)),
            "position bigint, token_id bigint",
        )


def write_token_store(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenise the ``text`` of each row and store the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and defaults to a shared scratch path. The texts are
    range-partitioned in one shuffle, and a task holds one shard of about ``shard_tokens`` tokens
    at a time.

    Each row is stored as a document, including duplicates. Rows with the same id are ordered by a
    hash of their text, and null ids sort last. A null or empty text encodes to just the end token,
    and a very long text produces an oversized shard. Empty input produces a store with no shards.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    # Duplicate rows are interchangeable, so they can be split by input partition id, which is
    # stable across task retries.
    sort_keys = F.asc_nulls_last("doc_id"), F.col("tie_break"), F.col("origin")
    shards = staged(
        select_ids_and_texts(docs, origin=F.spark_partition_id())
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shards, tokenizer, folder, shard_tokens),
            "part bigint, number bigint, file string, n_documents bigint, n_tokens bigint",
        )
    )
    shards_with_offsets = with_running_totals(
        shards.withColumnRenamed("part", SLICE_COLUMN), [], ["number"], ["n_tokens"]
    )
    first_token = F.col("n_tokens_before").alias("first_token")
    staged(
        shards_with_offsets.select("file", "n_documents", first_token, "n_tokens"),
        f"{folder}/manifest",
    )
    return TokenStore(spark, folder)


def _write_shards(
    tokenizer: DocumentTokenizer, folder: str, shard_tokens: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    slices = (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))
    encoded = (
        (np.array(s["doc_id"].drop_null()), tokenizer.encode(s["text"])) for s in slices
    )
    shards = batch_by_size(encoded, lambda item: len(item[1].values), shard_tokens)
    for shard_index, shard_slices in enumerate(shards):
        doc_ids, tokens = zip(*shard_slices)
        token_ids = Ragged.concatenate(tokens)
        file_name = f"{partition_id:05}-{shard_index:05}-{uuid.uuid4().hex}.dac"
        arrays = [
            np.concatenate(doc_ids),
            token_ids.offsets,
            *DirectCodes.of(token_ids.values).arrays(),
        ]
        write_arrays(f"{folder}/{file_name}", _TAG, arrays)
        counts = {
            "n_documents": len(token_ids.lengths),
            "n_tokens": len(token_ids.values),
        }
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "number": shard_index, "file": file_name, **counts}]
        )


def _open_shard(
    folder: str, file_name: str
) -> tuple[pa.Array, np.ndarray, DirectCodes]:
    """Return a shard's document ids, token offsets and encoded tokens.

    Null document ids sort last and are not stored, so they are restored by padding with nulls.
    """
    arrays = map_arrays(f"{folder}/{file_name}", _TAG)
    non_null_ids = next(arrays).view(np.int64)
    offsets = next(arrays).view(np.int64)
    null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
    return (
        pa.concat_arrays([pa.array(non_null_ids), null_ids]),
        offsets,
        DirectCodes.load(arrays),
    )


def _read_documents(folder: str, batches: Batches) -> Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        doc_ids, offsets, codes = _open_shard(folder, shard["file"])
        for run in find_runs(offsets[:-1] // _TOKENS_PER_READ):
            run_offsets = offsets[run.start : run.stop + 1]
            token_ids = Ragged(
                codes.between(run_offsets[0], run_offsets[-1]).astype("<u4"),
                run_offsets - run_offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[run],
                    "start": shard["first_token"] + run_offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_binary(),
                }
            )


def _read_tokens(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        positions = batch["position"].to_numpy()
        shard_offsets = batch["first_token"].to_numpy()
        for run in find_runs(shard_offsets):
            *_, codes = _open_shard(folder, batch["file"][run.start].as_py())
            token_ids = codes[positions[run] - shard_offsets[run]]
            yield pa.record_batch({"position": positions[run], "token_id": token_ids})
