"""Train an unpruned n-gram language model, stored in Elias-Fano tries, and score texts with it.

The model grows with the corpus, so no task loads all of it. N-grams are sharded by the hash of
their last two words. Each block pre-aggregates its n-gram counts before the shuffle, and each shard
merges them incrementally. For scoring, n-grams are partitioned the same way, a task memory-maps one
shard at a time, and the partial sums are combined per document. A hot shard is read by several tasks.

A text is tokenised into its ASCII-lowercased words, followed by one end token.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import Batches
from riskloom.llm.kernels.ngram_trie import END, Smoothing, Trie, merge_counts
from riskloom.llm.kernels.packets import pack_by_key, unpack
from riskloom.llm.kernels.ragged import (
    Ragged,
    batch_by_size,
    factorize_keys,
    lengths_to_offsets,
    ragged_ranges,
    find_runs,
)
from riskloom.llm.kernels.words import combine_hashes
from riskloom.llm.staging import (
    resolve_uri,
    create_output_folder,
    staged,
    staged_briefly,
)
from riskloom.llm.word_blocks import (
    iter_blocks,
    encode_blocks,
    fit_vocabulary,
    split_into_blocks,
)
from riskloom.sources.folders import Folder

_PACKET_SCHEMA = "shard bigint, block bigint, packet binary"
_POSITION_SCHEMA = "block bigint, place bigint"
_BASE_SCORE_SCHEMA = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, base_score double"
_METADATA_FILE = "model.json"
# Scores are summed as integer multiples of this unit, so results don't depend on shard order.
_SCORE_UNIT = 1e-6


@dataclass(frozen=True)
class NgramConfig:
    """N-gram order, ``Smoothing`` parameters, quantisation bits, and block and shard sizes.

    A task needs about 25 times ``block_bytes`` of memory, or 150 bytes times ``shard_tokens``. On a
    large corpus, raise both as far as memory allows to keep the shuffled packets large.
    """

    order: int = 3
    strength: float = 8.0
    growth: float = 0.8
    code_bits: int = 8
    block_bytes: int = 6 << 20
    shard_tokens: int = 1 << 20


@dataclass(frozen=True)
class NgramModel:
    """Model metadata, stored in a folder with the ``vocabulary`` table and the ``.trie`` shards.

    ``classes`` holds (frequency, number of words with that frequency) pairs, in descending order.
    """

    folder: str
    settings: NgramConfig
    documents: int
    classes: list[tuple[int, int]]

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.documents + sum(count * n_words for count, n_words in self.classes)

    @property
    def shards(self) -> int:
        """The number of trie shards."""
        return self.tokens // self.settings.shard_tokens + 1

    def shard_uri(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/{shard:06}.trie"

    def smoothing(self) -> Smoothing:
        """Build the ``Smoothing`` from the priors and token counts, unknown and end tokens first."""
        counts, n_words = np.array(
            [(0, 1), (self.documents, 1), *self.classes], np.int64
        ).T
        n_distinct = int(n_words[counts > 0].sum())
        priors = self.settings.strength, self.settings.growth
        return Smoothing(
            lengths_to_offsets(n_words)[:-1], counts, self.tokens, n_distinct, *priors
        )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str | None = None,
    settings: NgramConfig = NgramConfig(),
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows where ``is_training`` is true, then score all rows as ``score`` does.

    ``folder`` must be new or empty, and defaults to one in the shared folder. Duplicate rows are
    each counted, and a null ``is_training`` is false. Without training rows every score is 0.
    """
    if settings.order < 2:
        raise ValueError("the order must be 2 or more")
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    with staged_briefly(
        split_into_blocks(docs, is_training, settings.block_bytes)
    ) as blocks:
        vocabulary, frequency_classes = fit_vocabulary(blocks)
        n_training_docs = blocks.select(F.explode("is_training")).filter("col").count()
        encoded = staged(
            encode_blocks(blocks, staged(vocabulary, f"{folder}/vocabulary"))
        )
    model = NgramModel(folder, settings, n_training_docs, frequency_classes)
    _build_shards(encoded, model)
    Folder(spark, folder).write_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model, _score_blocks(encoded, model)


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model saved to ``folder`` by a completed ``train_and_score`` run."""
    metadata = json.loads(Folder(spark, folder).read_text(_METADATA_FILE))
    settings = NgramConfig(**metadata["settings"])
    frequency_classes = list(map(tuple, metadata["classes"]))
    return NgramModel(
        resolve_uri(spark, folder), settings, metadata["documents"], frequency_classes
    )


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return the log10 probability of the text for each input row of ``doc_id`` and ``text``.

    The columns are ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (the unigram score) and ``score``. Quantisation error is at most a few
    hundredths per token.

    A null or empty text is a single end token, and a very long text enlarges its block. Null and
    duplicate ids are preserved. Empty input gives empty output, and other columns are ignored.
    """
    vocabulary = docs.sparkSession.read.parquet(f"{model.folder}/vocabulary")
    scoring_blocks = split_into_blocks(docs, F.lit(False), model.settings.block_bytes)
    with staged_briefly(scoring_blocks) as blocks:
        encoded = staged(encode_blocks(blocks, vocabulary))
    return _score_blocks(encoded, model)


def _build_shards(encoded: DataFrame, model: NgramModel) -> None:
    def build_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        packets = (
            packet for batch in batches for packet in batch["packet"].drop_null()
        )
        partial_counts = (unpack(packet.as_py()) for packet in packets)
        ngram_counts = np.zeros((model.settings.order + 1, 0), np.int64)
        for buffer in batch_by_size(
            partial_counts,
            lambda counts: counts.shape[1],
            2 * model.settings.shard_tokens,
        ):
            ngram_counts = np.hstack(
                [np.vstack(merge_counts(ngram_counts[:-1], ngram_counts[-1])), *buffer]
            )
            buffer.clear()
        trie = Trie.of(
            ngram_counts[:-1],
            ngram_counts[-1],
            model.smoothing(),
            model.settings.code_bits,
        )
        trie.write(model.shard_uri(key[0].as_py()))
        n_ngrams = sum(len(level.codes) for level in trie.levels[1:])
        yield pa.record_batch({"shard": [key[0].as_py()], "n_ngrams": [n_ngrams]})

    all_shard_ids = encoded.sparkSession.range(model.shards).toDF("shard")
    shards = (
        encoded.mapInArrow(partial(_emit_ngram_counts, model), _PACKET_SCHEMA)
        .unionByName(all_shard_ids, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, n_ngrams bigint")
    )
    staged(shards, f"{model.folder}/shards")


def _score_blocks(encoded: DataFrame, model: NgramModel) -> DataFrame:
    partial_scores = (
        encoded.mapInArrow(partial(_emit_ngram_lookups, model), _PACKET_SCHEMA)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_look_up, model), "sender bigint, packet binary")
    )
    base_scores = encoded.mapInArrow(
        partial(_score_unigrams, model), f"{_POSITION_SCHEMA}, {_BASE_SCORE_SCHEMA}"
    )
    cogrouped = base_scores.groupBy("block").cogroup(partial_scores.groupBy("sender"))
    return cogrouped.applyInArrow(
        _sum_document_scores, f"{_BASE_SCORE_SCHEMA}, score double"
    )


def _build_ngram_paths(tokens: Ragged, order: int) -> np.ndarray:
    """Return one column per token: its id, then the preceding ids in its text, padded with ``END``."""
    positions = ragged_ranges(np.zeros_like(tokens.lengths), tokens.lengths).values
    rows = [
        np.where(positions >= lag, np.roll(tokens.values, lag), END)
        for lag in range(order)
    ]
    return np.stack(rows)


def _partition_by_shard(
    block: pa.RecordBatch, records: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = (combine_hashes(records[0], records[1]) % np.uint64(n_shards)).view(
        np.int64
    )
    keys, packets = zip(*pack_by_key(shard_ids, records))
    block_ids = pa.repeat(block["block"][0], len(keys))
    return pa.record_batch({"shard": keys, "block": block_ids, "packet": packets})


def _emit_ngram_counts(model: NgramModel, batches: Batches) -> Batches:
    for block, tokens in iter_blocks(batches):
        is_training = block["is_training"].flatten().to_numpy(zero_copy_only=False)
        if is_training.any():
            paths = _build_ngram_paths(tokens, model.settings.order)[
                :, np.repeat(is_training, tokens.lengths)
            ]
            ngram_counts = merge_counts(paths, np.ones(paths.shape[1]))
            yield _partition_by_shard(block, np.vstack(ngram_counts), model.shards)


def _emit_ngram_lookups(model: NgramModel, batches: Batches) -> Batches:
    for block, tokens in iter_blocks(batches):
        lookups = np.vstack(
            [_build_ngram_paths(tokens, model.settings.order), tokens.owners]
        )
        yield _partition_by_shard(block, lookups, model.shards)


def _look_up(model: NgramModel, batches: Batches) -> Batches:
    """Score each lookup packet and respond with the magnitude and sign of each document's sum."""
    smoothing = model.smoothing()
    for packets in (
        batch[run] for batch in batches for run in find_runs(batch["shard"].to_numpy())
    ):
        trie = Trie.open(model.shard_uri(packets["shard"][0].as_py()))
        payloads = (unpack(packet.as_py()) for packet in packets["packet"])
        requests = zip(packets["block"].to_pylist(), payloads)
        for buffer in batch_by_size(
            requests, lambda request: request[1].shape[1], model.settings.shard_tokens
        ):
            block_ids = np.array([block_id for block_id, _ in buffer])
            request_indices = np.repeat(
                np.arange(len(buffer)), [records.shape[1] for _, records in buffer]
            )
            lookups = np.hstack([records for _, records in buffer])
            buffer.clear()
            scaled_scores = np.rint(trie.scores(lookups[:-1], smoothing) / _SCORE_UNIT)
            first_indices, doc_codes = factorize_keys(
                lookups[-1] * len(block_ids) + request_indices
            )
            sums = np.bincount(doc_codes, scaled_scores).astype(np.int64)
            records = np.stack([lookups[-1][first_indices], np.abs(sums), sums < 0])
            keys, responses = zip(*pack_by_key(request_indices[first_indices], records))
            yield pa.record_batch({"sender": block_ids.take(keys), "packet": responses})


def _score_unigrams(model: NgramModel, batches: Batches) -> Batches:
    smoothing = model.smoothing()
    for block, tokens in iter_blocks(batches):
        counts = smoothing.count(tokens.values)
        n_docs = len(tokens.lengths)
        log_probs = np.log10(smoothing.probability(counts))
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], n_docs),
                "place": np.arange(n_docs),
                "doc_id": block["doc_ids"].flatten(),
                "is_training": block["is_training"].flatten(),
                "n_tokens": tokens.lengths,
                "n_known": Ragged(counts > 0, tokens.offsets).sums(),
                "base_score": np.add.reduceat(log_probs, tokens.offsets[:-1]),
            }
        )


def _sum_document_scores(documents: pa.Table, answers: pa.Table) -> pa.Table:
    scaled_scores = np.zeros(len(documents), np.int64)
    for packet in answers["packet"]:
        positions, magnitudes, is_negative = unpack(packet.as_py())
        scaled_scores[positions] += np.where(is_negative, -magnitudes, magnitudes)
    sorted_docs = documents.sort_by("place").drop_columns(["block", "place"])
    return sorted_docs.append_column(
        "score", pa.array(np.minimum(scaled_scores, 0) * _SCORE_UNIT)
    )
