"""Staging of intermediate tables and task output files on storage shared by all executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.workspace import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so that the result survives executor loss.

    ``path`` defaults to a shared scratch path. Upstream shuffle files are cleaned up immediately
    rather than at a later garbage collection, so a job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``staged``, but write to a temporary directory that is deleted on exit."""
    path = scratch_path(rows.sparkSession)
    staged_df = staged(rows, path)
    try:
        yield staged_df
    finally:
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def create_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Create a directory for task output and return its URI. If it exists, it must be empty."""
    path = path or scratch_path(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that PyArrow and Spark use the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
