"""Versioned output tables on plain Parquet that stay consistent across job failures and reruns.

Every write goes to a new ``table_version=<n>`` folder and is committed only once its marker exists
in ``_commits``. Nothing is overwritten or deleted, so the previous version stays readable.
A commit may carry a tag, such as a batch ID, and a metadata note, such as its source files; a
restarted job uses these to resume. A table supports only one writer at a time.

Upserts and appends store only their own rows. The latest commits are compacted into one when there
are enough of them and the newer ones total at least the size of the oldest. So a row is rewritten
only when its folder would at least double, and small writes never trigger a large table rewrite.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.folders import Folder
from riskloom.sources.workspace import scratch_path

# Minimum number of commits required for compaction.
WRITES_PER_MERGE = 8
# Maximum table size for which the row bitmasks (one bit per row) are broadcast.
_MAX_MASKED_BYTES = 8 * 1024**3

_VERSION_COLUMN = "table_version"
# In a compacted folder, the version in which each row was originally written.
_ORIGIN_COLUMN = "_origin"


class Commit(NamedTuple):
    """A committed ``replace``, ``append`` or ``upsert``, covering ``since`` through ``version``."""

    version: int
    action: str
    tag: str
    since: int


class StoredTable:
    """A table snapshot taken when opened, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, f"{path}/_commits")
        self._commits = [_parse_marker(name) for name in self._markers.names()]
        self._descriptions: dict[Commit, dict] = {}

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return bool(self._commits)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        return self._commits[-1].version if self._commits else 0

    @property
    def tags(self) -> list[str]:
        """The commit tags, oldest first."""
        return [commit.tag for commit in self._commits if commit.tag]

    @property
    def last_note(self) -> Mapping:
        """The latest non-empty commit note, or an empty mapping."""
        notes = (
            self._describe(commit).get("note") for commit in reversed(self._commits)
        )
        return next(filter(None, notes), {})

    def noted(self, name: str) -> list:
        """Return the values stored under ``name`` in the commit notes, oldest first."""
        notes = (self._describe(commit).get("note", {}) for commit in self._commits)
        return [note[name] for note in notes if name in note]

    def replace(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = (), **note
    ) -> None:
        """Replace the contents of the table with ``df``."""
        self._write(
            df, "replace", tag, _build_layout(df, partition_by=partition_by), note
        )

    def append(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = (), **note
    ) -> None:
        """Append rows. Must not be mixed with upserts on the same table."""
        self._write(
            df, "append", tag, _build_layout(df, partition_by=partition_by), note
        )
        self._merge_latest()

    def upsert(self, df: DataFrame, key: Sequence[str], tag: str = "", **note) -> None:
        """Insert rows, replacing all existing rows with the same key."""
        self._write(df, "upsert", tag, _build_layout(df, key=key), note)
        self._merge_latest()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``."""
        active_commits = self._live()
        df = (
            self._current(active_commits)
            if matching is None
            else self._look_up(active_commits, matching)
        )
        return df.drop(_ORIGIN_COLUMN)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the appended rows for the given partition values, without listing other partitions."""
        (partition_column,) = self._layout()["partition_by"]
        folders = [self._folder(commit.version) for commit in self._live()]
        candidate_paths = (
            f"{folder}/{partition_column}={value}"
            for value in values
            for folder in folders
        )
        existing_paths = [
            path for path in candidate_paths if Folder(self._spark, path).exists()
        ]
        return self._scan_folders(existing_paths).drop(_ORIGIN_COLUMN)

    def appended_after(self, version: int) -> DataFrame:
        """Read the rows appended after the given version."""
        later_commits = [commit for commit in self._live() if commit.version > version]
        return (
            self._scan(later_commits)
            .filter(F.col(_ORIGIN_COLUMN) > version)
            .drop(_ORIGIN_COLUMN)
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, for a retention policy to delete."""
        active_versions = {commit.version for commit in self._live()}
        return [
            self._folder(version)
            for version in self._started_versions()
            if version not in active_versions and version < self.version
        ]

    def _write(
        self,
        df: DataFrame,
        action: str,
        tag: str,
        layout: dict,
        note: dict,
        since: int = 0,
    ) -> None:
        version = self.version + 1
        while Folder(self._spark, self._folder(version)).exists():
            version += 1
        commit = Commit(version, action, tag, since or version)
        folder = self._folder(version)
        df.write.partitionBy(*layout["partition_by"]).parquet(folder)
        metadata = layout | {"note": note, "bytes": Folder(self._spark, folder).size()}
        self._markers.write_text(_marker_name(commit), json.dumps(metadata))
        self._commits.append(commit)

    def _merge_latest(self) -> None:
        active_commits = self._live()
        sizes = [self._describe(commit).get("bytes", 0) for commit in active_commits]
        for start in range(len(active_commits) - WRITES_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                df = self._look_up(active_commits[start:])
                layout = self._layout()
                action = active_commits[-1].action if start else "replace"
                df = df.hint("rebalance", *layout["partition_by"])
                self._write(df, action, "", layout, {}, active_commits[start].since)
                return

    def _live(self) -> list[Commit]:
        active_commits = []
        for commit in self._commits:
            since = 0 if commit.action == "replace" else commit.since
            active_commits = [
                *(earlier for earlier in active_commits if earlier.version < since),
                commit,
            ]
        return active_commits

    def _look_up(
        self, commits: Sequence[Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Find the latest matching rows using only their keys, then select them by file position.

        This avoids shuffling full rows, especially superseded ones, which soon are the majority.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(
                matching,
                _null_safe_join_conditions(df, matching, matching.columns),
                "left_semi",
            )

        if all(commit.action != "upsert" for commit in commits[1:]):
            return filter_matching(self._scan(commits))
        mask_keys = ["_file", "_word"]
        position_columns = (
            F.expr("xxhash64(_metadata.file_path) AS _file"),
            F.expr("_metadata.row_index DIV 64 AS _word"),
            F.expr("shiftleft(1L, int(_metadata.row_index % 64)) AS _bit"),
        )
        latest_df = filter_matching(
            _get_latest_records(
                self._scan(commits, *position_columns), self._layout()["key"]
            )
        )
        masks = latest_df.groupBy(*mask_keys).agg(F.bit_or("_bit").alias("_mask"))
        if (
            sum(self._describe(commit).get("bytes", 0) for commit in commits)
            <= _MAX_MASKED_BYTES
        ):
            masks = F.broadcast(masks)
        selected_df = (
            self._scan(commits, *position_columns)
            .join(masks, mask_keys)
            .filter("(_mask & _bit) != 0")
        )
        return selected_df.drop(*mask_keys, "_bit", "_mask")

    def _current(self, commits: Sequence[Commit]) -> DataFrame:
        key = self._layout()["key"]
        upserts = [commit for commit in commits[1:] if commit.action == "upsert"]
        if not upserts:
            return self._scan(commits)
        updates_df = self._scan(upserts)
        if len(upserts) > 1:
            updates_df = _get_latest_records(updates_df, key)
        base_df = self._scan(commits[: -len(upserts)])
        upserted_df = self._scan(upserts)
        unchanged_df = base_df.join(
            upserted_df,
            _null_safe_join_conditions(base_df, upserted_df, key),
            "left_anti",
        )
        return updates_df.union(unchanged_df)

    def _describe(self, commit: Commit) -> dict:
        if commit not in self._descriptions:
            self._descriptions[commit] = json.loads(
                self._markers.read_text(_marker_name(commit))
            )
        return self._descriptions[commit]

    def _layout(self) -> dict:
        if not self.exists:
            raise FileNotFoundError(f"no finished write in {self._path}")
        return self._describe(self._commits[-1])

    def _scan(self, commits: Sequence[Commit], *extra_columns: Column) -> DataFrame:
        return self._scan_folders(
            [self._folder(commit.version) for commit in commits], *extra_columns
        )

    def _scan_folders(
        self, folders: Sequence[str], *extra_columns: Column
    ) -> DataFrame:
        schema = StructType.fromJson(self._layout()["schema"])
        versioned_schema = (
            StructType(list(schema))
            .add(_ORIGIN_COLUMN, "long")
            .add(_VERSION_COLUMN, "long")
        )
        if folders:
            reader = self._spark.read.schema(versioned_schema).option(
                "basePath", self._path
            )
            df = reader.parquet(*folders)
        else:
            df = self._spark.createDataFrame([], versioned_schema).limit(0)
        # Restore the column order, since Spark always returns partition columns last.
        quoted_names = ["`" + name.replace("`", "``") + "`" for name in schema.names]
        return df.select(
            *quoted_names,
            F.coalesce(_ORIGIN_COLUMN, _VERSION_COLUMN).alias(_ORIGIN_COLUMN),
            *extra_columns,
        )

    def _started_versions(self) -> list[int]:
        names = Folder(self._spark, self._path).names()
        return sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(_VERSION_COLUMN)
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/{_VERSION_COLUMN}={version}"


class Outputs:
    """A job's output directory. Defaults to a new scratch path in the shared folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self._root = output_dir or scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> StoredTable:
        """Open the named output table."""
        return StoredTable(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()


def _build_layout(
    df: DataFrame, key: Sequence[str] = (), partition_by: Sequence[str] = ()
) -> dict:
    return {
        "schema": df.schema.jsonValue(),
        "key": list(key),
        "partition_by": list(partition_by),
    }


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    newest_first = Window.partitionBy(*key).orderBy(F.desc(_ORIGIN_COLUMN))
    return (
        df.withColumn("_age", F.rank().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _null_safe_join_conditions(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in columns]


def _marker_name(commit: Commit) -> str:
    action = commit.action + (
        f"-{commit.since}" if commit.since < commit.version else ""
    )
    return f"{commit.version:010d}.{action}.{quote(commit.tag, safe='')}.json"


def _parse_marker(name: str) -> Commit:
    version, action, tag = name.removesuffix(".json").split(".", 2)
    action, _, since = action.partition("-")
    return Commit(int(version), action, unquote(tag), int(since or version))
