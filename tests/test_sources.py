import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.sources import stored_table
from riskloom.sources.schemas import SchemaError
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, shared_folder, copy_if_broadcastable
from tests.support import at, stopping_before_commit

HEADER = "CustomerId,Amount,TransactionStartTime,ProductCategory,ChannelId"


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string").coalesce(1)


def stored(spark, path):
    return sorted(map(tuple, StoredTable(spark, path).read().collect()), key=str)


def test_missing_columns_and_type_mismatches_raise_schema_error(spark, data_dir):
    invalid_df = spark.sql("SELECT 1L AS customer_id, 'x' AS amount")
    invalid_df.write.parquet(f"{data_dir}/payments.parquet")
    with pytest.raises(SchemaError, match="missing columns: channel_id"):
        read_table(spark, data_dir, "payments", ["customer_id", "channel_id"])
    with pytest.raises(SchemaError, match="amount is string, not double"):
        read_table(spark, data_dir, "payments", ["amount"])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_replace_all_rows_of_a_key_across_compactions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(stored_table, "WRITES_PER_MERGE", 4)
    table = StoredTable(spark, output_dir)
    table.replace(create_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(
        create_key_value_df(spark, (1, "e"), (3, "f")), ["key"], tag="first: 1/2"
    )
    table.upsert(create_key_value_df(spark, (3, "g"), (None, "h")), ["key"])
    assert stored(spark, output_dir) == [(1, "e"), (2, "c"), (3, "g"), (None, "h")]

    table.upsert(create_key_value_df(spark), ["key"])
    table.upsert(create_key_value_df(spark, (2, "i")), ["key"])
    assert stored(spark, output_dir) == [(1, "e"), (2, "i"), (3, "g"), (None, "h")]
    assert StoredTable(spark, output_dir).tags == ["first: 1/2"]
    assert len(table.obsolete_folders()) == 4


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(stored_table, "WRITES_PER_MERGE", 3)
    table = StoredTable(spark, output_dir)
    table.replace(
        spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for value in "abcde":
        table.upsert(
            create_key_value_df(spark, (1, value), (ord(value), value)), ["key"]
        )
    obsolete_versions = [
        int(folder.rpartition("=")[2]) for folder in table.obsolete_folders()
    ]
    assert obsolete_versions == [2, 3, 4, 5, 6, 7]
    rows = dict(stored(spark, output_dir))
    assert (len(rows), rows[1], rows[97], rows[101]) == (5000, "e", "a", "e")
    matched_df = table.read(
        matching=create_key_value_df(spark, (1, ""), (98, ""), (-1, "")).select("key")
    )
    assert sorted(matched_df.collect()) == [(1, "e"), (98, "b")]


def test_lookup_returns_latest_rows_and_shuffles_only_keys(spark, output_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = StoredTable(session, output_dir)
    expected = {}
    for step in (1, 2, 3):
        keys_df = session.range(0, 600, step, 2).selectExpr("nullif(id, 0) AS key")
        table.upsert(keys_df.selectExpr("key", f"{step} AS payload"), ["key"])
        expected |= {key or None: step for key in range(0, 600, step) if key % 7 == 0}
    matched_df = table.read(
        matching=session.range(0, 700, 7).selectExpr("nullif(id, 0) AS key")
    )
    matched_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )
    assert (
        matched_df.count() == len(expected) and dict(matched_df.collect()) == expected
    )


def test_compacted_appends_preserve_versions_partitions_and_metadata(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(stored_table, "WRITES_PER_MERGE", 3)
    table = StoredTable(spark, output_dir)
    for i, value in enumerate("abcd"):
        table.append(
            create_key_value_df(spark, (i % 2, value)),
            partition_by=["key"],
            source=value,
        )
    table = StoredTable(spark, output_dir)
    assert len(table.obsolete_folders()) == 3 and table.noted("source") == list("abcd")
    assert sorted(table.appended_after(2).collect()) == [(0, "c"), (1, "d")]
    assert sorted(table.read_partitions([1, 7]).collect()) == [(1, "b"), (1, "d")]
    assert table.read_partitions([7]).collect() == []


def test_copy_if_broadcastable_enforces_size_limit(spark, monkeypatch):
    monkeypatch.setattr("riskloom.sources.workspace.SMALL_BYTES", 1000)
    assert copy_if_broadcastable(create_key_value_df(spark, (1, "x" * 2000))) is None
    assert copy_if_broadcastable(
        create_key_value_df(spark, (1, "x"), (None, None))
    ).collect() == [(1, "x"), (None, None)]
    assert copy_if_broadcastable(create_key_value_df(spark)).collect() == []


def test_uncommitted_write_is_not_visible(spark, output_dir):
    StoredTable(spark, output_dir).append(create_key_value_df(spark, (1, "a")))
    with stopping_before_commit(1):
        StoredTable(spark, output_dir).append(create_key_value_df(spark, (2, "lost")))
    assert stored(spark, output_dir) == [(1, "a")]
    StoredTable(spark, output_dir).append(create_key_value_df(spark, (2, "b")))
    assert stored(spark, output_dir) == [(1, "a"), (2, "b")]


def test_empty_partitioned_table_preserves_schema(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.append(create_key_value_df(spark), partition_by=["key"])
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    table.append(create_key_value_df(spark, (1, "a")), partition_by=["key"])
    assert stored(spark, output_dir) == [(1, "a")]
