"""Test helpers for building small input tables and comparing results."""

import datetime as dt
import json
import math
import os
import shutil
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.sources.folders import Folder

MODEL_TABLES = ("model_versions", "model_trees")


def sample_dir(scale):
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(name, scale="sf0.001"):
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet")


def copy_samples(data_dir, *table_names):
    for name in table_names:
        shutil.copyfile(
            f"{sample_dir('sf0.001')}/{name}.parquet", f"{data_dir}/{name}.parquet"
        )


def add_file(data_dir, table_name, rows):
    """Append a Parquet file to a table from an Arrow table or dicts (missing keys become null)."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), read_sample_table(table_name).schema)
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    # Write to a hidden file and rename atomically so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def at(value):
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def make_payment(
    customer, amount=1.0, time="2024-01-01", category="rides", channel="web", **fields
):
    """Build a payment row. ``loaded_at`` defaults to the transaction time."""
    return {
        "customer_id": customer,
        "amount": amount,
        "transaction_start_time": at(time),
        "product_category": category,
        "channel_id": channel,
        **fields,
        "loaded_at": at(fields.get("loaded_at", time or "2024-01-01")),
    }


def add_payments(data_dir, rows, first_id=1):
    """Append payments, assigning a sequential ``transaction_id`` where it is missing."""
    rows_with_ids = (
        {"transaction_id": i, **row} for i, row in enumerate(rows, first_id)
    )
    add_file(data_dir, "payments", rows_with_ids)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows, asserting that the key is unique."""
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_matches_sql(result_df, sql, data_dir):
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert two Arrow tables match in schema and rows, ignoring row order and rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    for row, ref_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        mismatched_columns = [
            name for name in row if not _values_match(row[name], ref_row[name])
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{row}\n{ref_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(number):
    """Simulate a crash when the job's ``number``-th write is on disk but not yet committed."""
    original_write_text = Folder.write_text
    call_counter = count(1)

    def commit_or_crash(folder, name, text):
        if next(call_counter) == number:
            raise SimulatedCrash("stopped by the test")
        original_write_text(folder, name, text)

    with (
        mock.patch.object(Folder, "write_text", commit_or_crash),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def split(feature, threshold, left, right):
    """Build a tree's node list from a split and two subtrees, each a node list or a leaf value."""
    left, right = (
        tree if isinstance(tree, list) else make_leaf(tree) for tree in (left, right)
    )
    root = dict(
        feature=feature, threshold=threshold, left_node=1, right_node=1 + len(left)
    )
    return [
        root | {"leaf_value": None},
        *_offset_child_indices(left, 1),
        *_offset_child_indices(right, 1 + len(left)),
    ]


def make_leaf(value):
    return [
        dict(
            feature=None,
            threshold=None,
            left_node=None,
            right_node=None,
            leaf_value=value,
        )
    ]


def _offset_child_indices(nodes, offset):
    child_keys = ("left_node", "right_node")
    return [
        node | {k: node[k] + offset for k in child_keys if node[k] is not None}
        for node in nodes
    ]


def add_model(
    data_dir, family, baseline, weights=(), trees=(), intercept=0.0, model_id=1, day=1
):
    """Register a model whose features are the keys of ``baseline``, and return its version row."""
    version = {
        "model_id": model_id,
        "model_family": family,
        "registered_at": dt.datetime(2024, 1, day),
        "feature_names": list(baseline),
        "baseline": list(baseline.values()),
        "intercept": intercept,
        "weights": list(weights),
    }
    add_file(data_dir, "model_versions", [version])
    trees_with_ids = enumerate(trees, 100 * model_id)
    rows = [
        {"tree_id": i, "model_id": model_id, "nodes": nodes}
        for i, nodes in trees_with_ids
    ]
    add_file(data_dir, "model_trees", rows)
    return version


def make_request(request_id, body, customer=1, time="2024-03-01"):
    """Build a scoring request row. A dict ``body`` is serialized as JSON under ``features``."""
    payload = json.dumps({"features": body}) if isinstance(body, dict) else body
    return dict(
        request_id=request_id, customer_id=customer, received_at=at(time), body=payload
    )


def loan(loan_id, customer=1, opened="2024-03-02", defaulted=0, **fields):
    row = dict(
        loan_id=loan_id, customer_id=customer, opened_at=at(opened), defaulted=defaulted
    )
    return row | fields
