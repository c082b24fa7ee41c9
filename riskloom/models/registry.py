"""Model persistence and versioning.

A saved model is a folder containing the ``model_versions`` and ``model_trees`` tables. A data
folder has the same two, so one loader handles both, and any Parquet reader can inspect a model.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.models.model import LOGISTIC, MAX_NODES, RiskModel, require_broadcastable
from riskloom.models.trees import Tree
from riskloom.sources.folders import Folder
from riskloom.sources.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.sources.tables import table_path
from riskloom.sources.workspace import create_parameter_table

# The name under which training jobs register the model to be served.
SERVED_MODEL_NAME = "credit_risk"

# Write large forests in chunks, since the driver holds several copies of the data it writes.
_NODES_PER_FILE = 200_000

_VERSION_SCHEMA = to_ddl(TABLE_SCHEMAS["model_versions"] | {"params": "string"})
_TREE_SCHEMA = to_ddl(TABLE_SCHEMAS["model_trees"])


class SavedModel(NamedTuple):
    """Metadata and node count of a saved model whose trees have not been loaded."""

    folder: str
    version: Row
    nodes: int


def list_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> list[SavedModel]:
    """List the models in ``data_dir`` and then ``model_dir``, so the served model comes last."""
    saved_models = []
    for folder in dict.fromkeys([data_dir, *_list_served_folders(spark, model_dir)]):
        versions = _read_versions(spark, folder).collect()
        versions.sort(key=lambda version: (version.registered_at, version.model_id))
        saved_models += _with_node_counts(spark, folder, versions)
    return saved_models


def load_models_in_batches(
    spark: SparkSession, saved_models: Sequence[SavedModel]
) -> Iterator[list[RiskModel]]:
    """Load models in order, in batches of up to ``MAX_NODES`` nodes. Yields at least one batch."""
    batch = []
    for model in saved_models:
        if batch and model.nodes + sum(m.nodes for m in batch) > MAX_NODES:
            yield _fetch_models(spark, batch)
            batch = []
        batch.append(model)
    yield _fetch_models(spark, batch)


def load_models(spark: SparkSession, folder: str) -> list[RiskModel]:
    """Load all models in a folder at once, oldest first."""
    return _fetch_models(spark, list_models(spark, folder))


def load_latest_model(spark: SparkSession, folder: str) -> RiskModel:
    """Load the most recently registered model in a folder."""
    return _fetch_models(
        spark, _with_node_counts(spark, folder, [_get_latest_version(spark, folder)])
    )[0]


def load_served_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> RiskModel:
    """Load the scoring model, by default the latest in the data folder's ``model_versions``.

    ``model_dir`` overrides this with a ``ModelRegistry`` or a saved model. If the registry has no
    version of ``SERVED_MODEL_NAME``, falls back to the data folder's model.
    """
    return load_latest_model(
        spark, [data_dir, *_list_served_folders(spark, model_dir)][-1]
    )


def get_served_feature_names(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> list[str]:
    """Return the served model's feature names without reading its trees."""
    return _get_latest_version(
        spark, [data_dir, *_list_served_folders(spark, model_dir)][-1]
    ).feature_names


def get_max_model_id(spark: SparkSession, folder: str) -> int:
    """Return the folder's highest model id, or 0 if it has no models. New ids must exceed it."""
    if not Folder(spark, table_path(folder, "model_versions")).exists():
        return 0
    return _read_versions(spark, folder).agg(F.max("model_id")).first()[0] or 0


def save_model(spark: SparkSession, model: RiskModel, folder: str) -> None:
    """Save a model to a new folder. The version row that makes it discoverable is written last."""
    model_id = model.model_id or 0
    file_ids = np.cumsum([len(tree.value) for tree in model.trees]) // _NODES_PER_FILE
    for file_id in np.unique(file_ids):
        tree_ids = np.flatnonzero(file_ids == file_id)
        nodes = [
            _tree_to_nodes(model.trees[tree_id], model.feature_names)
            for tree_id in tree_ids
        ]
        offsets = np.cumsum([0, *map(len, nodes)], dtype=np.int32)
        trees_table = pa.table(
            {
                "tree_id": tree_ids,
                "model_id": np.full(len(nodes), model_id),
                "nodes": pa.ListArray.from_arrays(offsets, pa.concat_arrays(nodes)),
            }
        )
        trees_df = spark.createDataFrame(trees_table, _TREE_SCHEMA)
        mode = "errorifexists" if file_id == file_ids[0] else "append"
        trees_df.coalesce(1).write.parquet(table_path(folder, "model_trees"), mode)
    version_row = (
        model_id,
        model.family,
        dt.datetime.now(dt.UTC).replace(tzinfo=None),
        model.feature_names,
        model.baseline,
        model.intercept,
        model.weights,
        json.dumps(model.params, sort_keys=True),
    )
    create_parameter_table(spark, [version_row], _VERSION_SCHEMA).write.parquet(
        table_path(folder, "model_versions")
    )


class ModelRegistry:
    """An append-only registry of versioned models, stored in ``<path>/<name>/<version>``.

    A version is committed by a marker file written after the model, so an interrupted save consumes
    a version number but is never loaded. Assumes a single writer per model name at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def versions(self, name: str) -> list[int]:
        """Return the registered versions, oldest first."""
        return sorted(map(int, self._markers(name).names()))

    def find(self, name: str, tag: str) -> int | None:
        """Return the latest version registered with ``tag``, or None."""
        markers = self._markers(name)
        tagged = (
            v for v in reversed(self.versions(name)) if markers.read_text(str(v)) == tag
        )
        return next(tagged, None)

    def register(
        self, name: str, model: RiskModel, tag: str = "", after: int = 0
    ) -> int:
        """Save a model as the next version, numbered above ``after``, and return that number."""
        entries = Folder(self._spark, f"{self._path}/{name}").names()
        version = (
            max([after, *(int(entry) for entry in entries if entry.isdigit())]) + 1
        )
        save_model(
            self._spark, replace(model, model_id=version), self.folder(name, version)
        )
        self._markers(name).write_text(str(version), tag)
        return version

    def load(self, name: str, version: int | None = None) -> RiskModel:
        """Load a registered version, by default the latest. Its ``model_id`` is the version."""
        matching = [v for v in self.versions(name) if version in (None, v)]
        if not matching:
            raise LookupError(f"no such version of {name!r} in {self._path}")
        return load_latest_model(self._spark, self.folder(name, matching[-1]))

    def folder(self, name: str, version: int) -> str:
        """Return the path of a model version."""
        return f"{self._path}/{name}/{version}"

    def _markers(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._path}/{name}/_registered")


def _list_served_folders(spark: SparkSession, model_dir: str | None) -> list[str]:
    if not model_dir:
        return []
    if Folder(spark, table_path(model_dir, "model_versions")).exists():
        return [model_dir]
    registry = ModelRegistry(spark, model_dir)
    if not any(map(registry.versions, Folder(spark, model_dir).names())):
        raise LookupError(f"no model in {model_dir}")
    return [
        registry.folder(SERVED_MODEL_NAME, version)
        for version in registry.versions(SERVED_MODEL_NAME)
    ]


def _with_node_counts(
    spark: SparkSession, folder: str, versions: Sequence[Row]
) -> list[SavedModel]:
    node_counts = {}
    if tree_model_ids := [v.model_id for v in versions if v.model_family != LOGISTIC]:
        counts_df = (
            _read_trees(spark, folder, tree_model_ids)
            .groupBy("model_id")
            .agg(F.sum(F.size("nodes")))
        )
        node_counts = dict(counts_df.collect())
    return [
        SavedModel(folder, version, node_counts.get(version.model_id, 0))
        for version in versions
    ]


def _fetch_models(
    spark: SparkSession, saved_models: Sequence[SavedModel]
) -> list[RiskModel]:
    require_broadcastable(sum(model.nodes for model in saved_models))
    return [
        model
        for folder, group in groupby(saved_models, lambda m: m.folder)
        for model in _with_trees(spark, folder, [m.version for m in group])
    ]


def _read_trees(spark: SparkSession, folder: str, model_ids: list[int]) -> DataFrame:
    trees_df = spark.read.schema(_TREE_SCHEMA).parquet(
        table_path(folder, "model_trees")
    )
    return trees_df.filter(F.col("model_id").isin(model_ids))


def _read_versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_VERSION_SCHEMA).parquet(
        table_path(folder, "model_versions")
    )


def _get_latest_version(spark: SparkSession, folder: str) -> Row:
    latest = (
        _read_versions(spark, folder)
        .orderBy(F.desc("registered_at"), F.desc("model_id"))
        .first()
    )
    if latest is None:
        raise LookupError(f"no model in {folder}")
    return latest


def _with_trees(
    spark: SparkSession, folder: str, versions: Sequence[Row]
) -> list[RiskModel]:
    features_by_model = {
        v.model_id: v.feature_names for v in versions if v.model_family != LOGISTIC
    }
    trees_by_model = {v.model_id: [] for v in versions}
    if features_by_model:
        trees_table = (
            _read_trees(spark, folder, list(features_by_model))
            .toArrow()
            .sort_by("tree_id")
        )
        for model_id, nodes in zip(
            trees_table["model_id"].to_pylist(), trees_table["nodes"]
        ):
            trees_by_model[model_id].append(
                _tree_from_nodes(nodes.values, features_by_model[model_id])
            )
    return [
        RiskModel(
            family=v.model_family,
            feature_names=tuple(v.feature_names),
            baseline=tuple(v.baseline),
            intercept=v.intercept,
            weights=tuple(v.weights),
            trees=tuple(trees_by_model[v.model_id]),
            params=json.loads(v.params or "{}"),
            model_id=v.model_id,
        )
        for v in versions
    ]


def _tree_from_nodes(nodes: pa.StructArray, feature_names: Sequence[str]) -> Tree:
    feature_indices = pc.index_in(
        nodes.field("feature"), pa.array(feature_names, pa.string())
    )
    fields = [
        nodes.field(name)
        for name in ("threshold", "left_node", "right_node", "leaf_value")
    ]
    return Tree.from_links(
        *[values.fill_null(-1).to_numpy() for values in (feature_indices, *fields)]
    )


def _tree_to_nodes(tree: Tree, feature_names: Sequence[str]) -> pa.StructArray:
    is_leaf = tree.is_leaf
    fields = {
        "feature": pa.array(feature_names).take(pa.array(tree.feature, mask=is_leaf)),
        "threshold": pa.array(tree.threshold, mask=is_leaf),
        "left_node": pa.array(tree.children[:, 0], mask=is_leaf),
        "right_node": pa.array(tree.children[:, 1], mask=is_leaf),
        "leaf_value": pa.array(tree.value, mask=~is_leaf),
    }
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
