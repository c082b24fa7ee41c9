"""Exactly-once sinks that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources.stored_table import Outputs, StoredTable


def batch_writer(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    write_batch: Callable[[StoredTable, DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(table, batch_df, tag)`` to commit each micro-batch.

    The callback must commit under that tag, so a batch replayed after a restart can be skipped.
    """
    table = outputs.table(name)

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in table.tags:
            consume_batch(batch_df)
        else:
            write_batch(table, batch_df, tag)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path(outputs, name))
        .foreachBatch(write_once)
    )


def upsert_writer(
    updates_df: DataFrame, outputs: Outputs, name: str, key: Sequence[str]
) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregate that each batch changes."""
    return batch_writer(
        updates_df,
        outputs,
        name,
        lambda table, batch_df, tag: table.upsert(batch_df, key, tag),
    )


def consume_batch(batch_df: DataFrame) -> None:
    """Write a committed batch to the no-op sink, as aggregations save state only if it is read."""
    batch_df.write.format("noop").mode("append").save()


def checkpoint_path(outputs: Outputs, name: str) -> str:
    """Return the checkpoint location, kept beside the output since each depends on the other."""
    return outputs.path(f"checkpoints/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
