"""The payments table with all delivered corrections applied: one current row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.deliveries import Deliveries
from riskloom.sources.schemas import TRANSACTION_SCHEMA
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import TableFiles

_KEY = ["transaction_id"]
_VALUE_COLUMNS = [name for name in TRANSACTION_SCHEMA if name not in _KEY]

# Commit tags store the merge watermark of each source.
_LOADS_TAG_PREFIX = "loaded-files "
_DELIVERIES_TAG_PREFIX = "deliveries-until "


class CurrentPayments:
    """A stored copy of the loaded payments into which deliveries are upserted.

    A delivered record overwrites all columns. Duplicates are resolved by the greatest file name
    and line number, which are stored with each row so that files can be merged in any order.
    ``merge_action`` records a transaction's source: ``kept`` (loaded only), ``inserted``
    (delivered only) or ``replaced`` (both). A merge writes only the changed rows.
    """

    def __init__(self, outputs: Outputs):
        self._table = outputs.table("current_payments")

    @property
    def state(self) -> str:
        """The combined merge watermarks, which change only when the data may have changed."""
        return f"{self._progress(_LOADS_TAG_PREFIX)}+{self._progress(_DELIVERIES_TAG_PREFIX)}"

    def read(self) -> DataFrame:
        """Return the current transactions with their ``merge_action`` and source ``file_name``."""
        return self._table.read().select(
            *TRANSACTION_SCHEMA, "merge_action", "file_name"
        )

    def merge_loads(self, payments: TableFiles) -> None:
        """Merge unprocessed payment files. Rows that share an ID must be exact duplicates."""
        merged_files = self._table.noted("files")
        new_files = payments.other_than(merged_files)
        tag = f"{_LOADS_TAG_PREFIX}{sum(map(len, [*merged_files, new_files]))}"
        loaded = payments.read(new_files).select(*TRANSACTION_SCHEMA).distinct()
        loaded = loaded.withColumn("merge_action", F.lit("kept"))
        loaded = loaded.withColumns(
            {
                "file_name": F.lit(None).cast("string"),
                "line_no": F.lit(None).cast("int"),
            }
        )
        if not self._table.exists:
            self._table.replace(loaded, tag, files=new_files)
        elif new_files:
            existing = self._table.read()
            updates = (
                existing.filter(F.col("merge_action") == "inserted")
                .join(loaded, _KEY, "left_semi")
                .withColumn("merge_action", F.lit("replaced"))
            )
            inserts = loaded.join(existing, _KEY, "left_anti")
            self._table.upsert(inserts.unionByName(updates), _KEY, tag, files=new_files)

    def merge_deliveries(self, deliveries: Deliveries) -> None:
        """Upsert the records accepted since the last merge. Requires a prior ``merge_loads``."""
        last_merged_version = int(self._progress(_DELIVERIES_TAG_PREFIX) or 0)
        if last_merged_version == deliveries.version:
            return
        source_position = F.struct("file_name", "line_no")
        latest_records = (
            deliveries.accepted(last_merged_version)
            .groupBy(*_KEY)
            .agg(
                F.max_by(
                    F.struct(*_VALUE_COLUMNS, "file_name", "line_no"), source_position
                ).alias("record")
            )
            .select(*_KEY, "record.*")
        )
        existing = self._table.read().select(
            *_KEY, "merge_action", source_position.alias("stored_origin")
        )
        was_loaded = F.col("merge_action") != "inserted"
        changes = (
            latest_records.join(existing, _KEY, "left")
            .filter(
                F.col("stored_origin.file_name").isNull()
                | (source_position > F.col("stored_origin"))
            )
            .withColumn(
                "merge_action", F.when(was_loaded, "replaced").otherwise("inserted")
            )
            .select(*TRANSACTION_SCHEMA, "merge_action", "file_name", "line_no")
        )
        self._table.upsert(
            changes, _KEY, f"{_DELIVERIES_TAG_PREFIX}{deliveries.version}"
        )

    def _progress(self, prefix: str) -> str:
        watermarks = [
            tag.removeprefix(prefix)
            for tag in self._table.tags
            if tag.startswith(prefix)
        ]
        return watermarks[-1] if watermarks else ""
