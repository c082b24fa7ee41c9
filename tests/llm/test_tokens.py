"""Test tokenisation, the token store and sequence packing against full-text tokenizer output."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm import queries
from riskloom.llm.kernels import encoder
from riskloom.llm.packing import (
    PackingConfig,
    first_fit,
    explode_pieces,
    pack_sequences,
)
from riskloom.llm.token_store import TokenStore, write_token_store
from riskloom.llm.tokenization import DocumentTokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_dir, read_sample_table

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def plain(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name, text, end_id):
    return [*plain(name).encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts():
    rng = random.Random(0)
    characters = "abZΣé9.,!'<-  \n\r\t\xa0　́\x85🎮語"
    fragments = [*characters, "'s", "'ll", "word", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("cache_size", [64, 1 << 16])
def test_cached_piecewise_encoding_matches_full_text_encoding(
    name, cache_size, monkeypatch
):
    monkeypatch.setattr(encoder, "_CACHE_SLOTS", cache_size)
    monkeypatch.setattr(encoder, "_CACHE_IDS", cache_size)
    assert encoder.supports_piecewise_encoding(plain(name))
    cached_encoder = encoder.Encoder(plain(name), piecewise=True)
    texts = generate_edge_case_texts()
    for batch in (texts[:2000], texts[1000:]):
        actual = cached_encoder.encode(pa.array(batch)).to_lists().to_pylist()
        assert actual == [reference_token_ids(name, text, 0)[:-1] for text in batch]


def test_unsupported_pre_tokenizer_uses_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert not encoder.supports_piecewise_encoding(tokenizer)
    actual = encoder.Encoder(tokenizer, piecewise=False).encode(
        pa.array(["one, two.", None])
    )
    assert actual.to_lists().to_pylist() == [tokenizer.encode("one, two.").ids, []]


def test_token_store_supports_ordered_reads_and_random_access(
    spark, tmp_path, monkeypatch
):
    # Force multiple tasks that each write multiple shards.
    monkeypatch.setattr("riskloom.llm.kernels.words.CHUNK_BYTES", 500)
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[document(100 + n, generate_text(n, n)) for n in range(60)],
    ]
    store_dir = str(tmp_path / "token store")
    tokenizer = DocumentTokenizer.from_file(spark, tokenizer_path(BYTES), end_id=2)
    write_token_store(
        with_conflicting_columns(create_df(spark, rows)),
        tokenizer,
        store_dir,
        shard_tokens=500,
    )
    # A partial file from a failed task attempt is not in the manifest and must be ignored.
    Path(store_dir, "00000-00000-lost.dac").write_bytes(b"half a file")

    store = TokenStore(spark, store_dir)
    actual = store.documents().orderBy("start").collect()
    expected = [
        (row[0], as_bytes(reference_token_ids(BYTES, row[1], 2))) for row in rows
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert store.manifest().count() > 8

    stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    positions = spark.range(-13, len(stream) + 99, 13).toDF("position")
    assert dict(store.tokens_at(positions).collect()) == dict(
        list(enumerate(stream))[::13]
    )
    with pytest.raises(FileExistsError):
        write_token_store(create_df(spark, rows), tokenizer, store_dir)


def test_stored_tokens_reports_document_offsets_and_checksums(spark):
    docs = read_sample_table("documents").sort_by("doc_id").to_pylist()
    token_ids = [reference_token_ids(BYTES, row["text"], 2) for row in docs]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids)))
        for row, ids, start in zip(
            docs, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert (
        sorted(queries.stored_tokens(spark, sample_dir("sf0.001")).collect())
        == expected
    )


@pytest.mark.parametrize("count", [1, 2, 300])
def test_first_fit_tournament_tree_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 51), k=count)
    remaining_capacity, expected = [50] * count, []
    for length in lengths:
        expected.append(
            next(i for i, free in enumerate(remaining_capacity) if free >= length)
        )
        remaining_capacity[expected[-1]] -= length
    assert first_fit(lengths, 50) == expected


def test_packs_each_token_once_regardless_of_row_order_and_partitioning(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[document(100 + n, generate_text(3 * n, n)) for n in range(80)],
    ]
    tokenizer = DocumentTokenizer.from_file(spark, tokenizer_path(WORDS), end_id=1)
    config = PackingConfig(max_length=256, pad_id=9, group_bytes=50_000)
    packed = pack_sequences(
        with_conflicting_columns(create_df(spark, rows)), tokenizer, config
    )
    sequences = packed.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ends = list(accumulate((piece.length for piece in row.pieces), initial=0))
        assert [piece.offset for piece in row.pieces] == ends[:-1] and ends[
            -1
        ] == row.n_tokens
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert row.n_tokens <= 256 and row.ids[4 * row.n_tokens :] == as_bytes(
            [9] * padding
        )

    expected = [
        (doc_id, start, len(ids), as_bytes(ids[start : start + 256]))
        for doc_id, ids in (
            (row[0], reference_token_ids(WORDS, row[1], 1)) for row in rows
        )
        for start in range(0, len(ids), 256)
    ]
    pieces = (
        explode_pieces(packed).select("doc_id", "start", "doc_tokens", "ids").collect()
    )
    assert Counter((*row[:3], bytes(row.ids)) for row in pieces) == Counter(expected)
    repacked = pack_sequences(
        create_df(spark, rows[::-1]).repartition(5), tokenizer, config
    )
    assert sorted_rows(repacked.collect()) == sorted_rows(sequences)


def test_oversized_group_of_long_texts_is_packed_in_batches(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.kernels.words.CHUNK_BYTES", 500)
    rows = [document(1, generate_text(2000, 0))] * 120
    tokenizer = DocumentTokenizer.from_file(spark, tokenizer_path(WORDS), end_id=1)
    packed = pack_sequences(
        create_df(spark, rows), tokenizer, PackingConfig(group_bytes=2000)
    )
    sizes = packed.select("sequence_id", "n_tokens").collect()
    assert sum(dict(sizes).values()) == 120 * len(
        reference_token_ids(WORDS, rows[0][1], 1)
    )


def test_duplicate_rows_are_distributed_across_packing_groups(spark):
    rows = [document(n, generate_text(12, n)) for n in [*[0] * 3000, *range(1000)]]
    tokenizer = DocumentTokenizer.from_file(spark, tokenizer_path(WORDS), end_id=1)
    packed = pack_sequences(
        create_df(spark, rows), tokenizer, PackingConfig(group_bytes=20_000)
    )
    pieces = explode_pieces(packed).select("doc_id", "sequence_id").collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(row[0] for row in rows)
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(group_sizes) > 10 and max(group_sizes.values()) < 2 * min(
        group_sizes.values()
    )


def test_duplicate_rows_are_written_by_multiple_tasks(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 2 = 0, 998, id) AS doc_id", "'a' AS text"
    )
    tokenizer = DocumentTokenizer.from_file(spark, tokenizer_path(BYTES), end_id=2)
    store = write_token_store(docs, tokenizer)
    assert max(shard.n_documents for shard in store.manifest().collect()) < 1000
    stored = store.documents().orderBy("start").select("doc_id").collect()
    assert stored == sorted(docs.select("doc_id").collect())


def test_packed_pieces_have_low_padding_overhead(spark):
    pieces = queries.packed_pieces(spark, sample_dir("sf0.001")).collect()
    texts = dict(
        zip(
            *read_sample_table("documents")
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    for piece in pieces:
        ids = reference_token_ids(WORDS, texts[piece.doc_id], 1)[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(as_bytes(ids))
    total_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * total_capacity


def test_empty_input_produces_empty_store_and_no_sequences(spark):
    tokenizer = DocumentTokenizer.from_file(spark, tokenizer_path(BYTES), end_id=2)
    assert (
        write_token_store(create_df(spark, []), tokenizer).documents().collect() == []
    )
    assert pack_sequences(create_df(spark, []), tokenizer).collect() == []
