"""Storage for intermediate results that survives executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size limits for collecting a DataFrame to the driver in order to broadcast it.
SMALL_ROWS = 100_000
SMALL_BYTES = 32 * 1024 * 1024

_SINGLE_TASK_ROWS = 5_000
_MAX_ROWS_PER_TASK = 250_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    Either way the context is given the folder too, so that MLlib cuts its long lineages there.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/riskloom-{app_id}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, to compute it only once.

    This truncates the lineage like a checkpoint, and downstream reads can still prune columns.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of an iterative fit, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_memory() -> None:
    """Release unused Arrow memory to the OS; each thread that fetched a model retains its own."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def repartition_deterministically(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort rows for an iterative fit, so that the layout depends only on the keys.

    This makes sums and MLlib's position-based random draws reproducible, regardless of the cluster
    or how the input was stored.
    """
    return rows.repartition(compute_task_count(rows.count()), key).sortWithinPartitions(
        key
    )


def compute_task_count(rows: int) -> int:
    """Scale tasks with sqrt(rows) to limit per-pass overhead, until tasks reach their row limit."""
    return math.ceil(
        max(1, math.sqrt(rows / _SINGLE_TASK_ROWS), rows / _MAX_ROWS_PER_TASK)
    )


def copy_if_broadcastable(rows: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of the DataFrame if it is small enough to broadcast, else ``None``.

    Row count and size are checked on an executor, which returns only nulls if a limit is exceeded.
    """
    within_row_limit = f"count(*) OVER () <= {SMALL_ROWS}"
    within_byte_limit = f"sum(octet_length(to_json(row))) OVER () <= {SMALL_BYTES}"
    arrow_table = (
        rows.limit(SMALL_ROWS + 1)
        .selectExpr("struct(*) AS row")
        .selectExpr(f"if({within_row_limit} AND {within_byte_limit}, row, NULL) AS row")
        .selectExpr("row IS NULL", "row.*")
        .toArrow()
    )
    if arrow_table.num_rows and arrow_table[0][0].as_py():
        return None
    return rows.sparkSession.createDataFrame(arrow_table.remove_column(0), rows.schema)


def materialize_by_size(rows: DataFrame) -> DataFrame:
    """Materialize a typically small result in memory, or in the shared folder if it is too large."""
    in_memory_df = copy_if_broadcastable(rows)
    return materialize(rows) if in_memory_df is None else in_memory_df


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted values, such as centroids or coefficients, to save as one file."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
