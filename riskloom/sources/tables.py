"""Input tables. Table ``t`` is the Parquet file or folder ``<data_dir>/t.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import TABLE_SCHEMAS, to_ddl, require_types


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns, or all declared ones, after validating their names and types."""
    return _select_declared_columns(
        spark.read.parquet(table_path(data_dir, name)), name, columns
    )


@dataclass(frozen=True)
class TableFiles:
    """File-level access to a table, for incremental jobs that process each file exactly once.

    No column can serve as a high-water mark: a duplicate or late row may arrive in any file with
    any timestamp. Files are tracked as a mapping from table-relative path to size.
    """

    spark: SparkSession
    data_dir: str
    name: str
    columns: Sequence[str] | None = None

    def other_than(self, manifests: Iterable[Mapping[str, int]]) -> dict[str, int]:
        """Return the files not listed in any manifest. Raise if a listed file has changed size."""
        processed_sizes = {
            name: size for manifest in manifests for name, size in manifest.items()
        }
        listing = (
            self.spark.read.format("binaryFile")
            .load(self._path)
            .select("path", "length")
        )
        root_pattern = re.compile(
            rf".*/{self.name}\.parquet(?=/)|.*/{self.name}\.parquet$"
        )
        sizes = {
            root_pattern.sub("", path, count=1): size
            for path, size in listing.collect()
        }
        if changed_files := [
            name
            for name, size in sizes.items()
            if processed_sizes.get(name, size) != size
        ]:
            raise ValueError(
                f"{self._path}{changed_files[0]} has changed since it was applied; "
                "add rows as new files, or start again in a new output folder"
            )
        return {
            name: sizes[name] for name in sorted(sizes.keys() - processed_sizes.keys())
        }

    def read(self, files: Iterable[str]) -> DataFrame:
        """Read the given files of the table."""
        paths = [self._path + re.sub(r"[][*?{}\\]", r"\\\g<0>", name) for name in files]
        if not paths:
            return read_table(self.spark, self.data_dir, self.name, self.columns).limit(
                0
            )
        options = {} if paths == [self._path] else {"basePath": self._path}
        df = self.spark.read.options(**options).parquet(*paths)
        return _select_declared_columns(df, self.name, self.columns)

    @property
    def _path(self) -> str:
        return table_path(self.data_dir, self.name)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests, partitioned for parallel parsing."""
    return _ensure_min_partitions(
        read_table(spark, data_dir, "score_requests"), "request_id"
    )


def read_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payment CSV lines, partitioned for parallel parsing."""
    return _ensure_min_partitions(
        read_table(spark, data_dir, "payment_lines"), "file_name", "line_no"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # By default the source skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs; a glob also matches a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def _select_declared_columns(
    df: DataFrame, name: str, columns: Sequence[str] | None
) -> DataFrame:
    expected_types = {
        column: TABLE_SCHEMAS[name][column] for column in columns or TABLE_SCHEMAS[name]
    }
    require_types(df, expected_types)
    return df.select(*expected_types)


def _ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that would use at most half the cores; larger tables are not shuffled.

    Text compresses so well that one small file can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
