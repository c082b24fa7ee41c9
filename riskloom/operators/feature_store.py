"""Update customer features incrementally, without rescanning earlier payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import null_to_zero
from riskloom.functions.times import month_start
from riskloom.operators import moments
from riskloom.operators.features import (
    FEATURES,
    MODES,
    UNKNOWN,
    value_counts,
    filter_with_customer_id,
)
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.tables import TableFiles
from riskloom.sources.workspace import materialize

_KEY = ["customer_id"]
_COUNT_COLUMNS = {mode: f"{source}_counts" for mode, source in MODES.items()}


class FeatureStore:
    """Stores one row per customer with the features and their underlying sums and counts.

    Row size depends on how many categories and channels the customer has used, not on the number
    of payments. Each increment is one commit, tagged with its load month. The commit metadata
    lists the source files under ``unfinished``, or under ``files`` once they are fully processed.
    """

    def __init__(self, table: StoredTable):
        self._table = table

    def read(self) -> DataFrame:
        """Return each customer's features, payment count, load month count and last load time."""
        increments = F.size("load_months").cast("bigint").alias("increments")
        columns = ("customer_id", *FEATURES, "frequency", increments, "last_loaded_at")
        return self._table.read().select(*columns)

    def catch_up(self, payments: TableFiles) -> None:
        """Resume any interrupted run, then process all new files."""
        if unfinished_files := self._table.last_note.get("unfinished"):
            self._apply(payments, unfinished_files, after_month=self._table.tags[-1])
        new_files = payments.other_than(self._table.noted("files"))
        if new_files or not self._table.exists:
            self._apply(payments, new_files)

    def _apply(
        self, payments: TableFiles, files: dict[str, int], after_month: str = ""
    ) -> None:
        """Aggregate the files in one scan, partition by load month and upsert each month.

        Each increment reads only its own partition and the existing rows for its customers.
        """
        summary = _summarize(filter_with_customer_id(payments.read(files)))
        aggregates = materialize(summary, partition_by=["load_month"])
        load_months = [
            str(month)
            for (month,) in aggregates.select("load_month").distinct().collect()
        ]
        pending_months = sorted(month for month in load_months if month > after_month)

        state_columns = [
            name
            for name in aggregates.columns
            if name not in ("customer_id", "load_month")
        ]
        previous_state = F.struct(*state_columns).alias("earlier")
        merged_columns = _merge_with_previous()
        feature_columns = _feature_columns()
        for month in pending_months:
            updates = aggregates.filter(F.col("load_month") == month).drop("load_month")
            if self._table.exists:
                existing = self._table.read(matching=updates.select(*_KEY)).select(
                    *_KEY, previous_state
                )
                updates = updates.join(existing, _KEY, "left").select(
                    *_KEY, *merged_columns
                )
            progress = {"files" if month == pending_months[-1] else "unfinished": files}
            self._table.upsert(
                updates.select("*", *feature_columns), _KEY, month, **progress
            )
        if not pending_months:
            self._table.upsert(
                aggregates.drop("load_month").select("*", *feature_columns),
                _KEY,
                files=files,
            )


def _summarize(payments: DataFrame) -> DataFrame:
    keys = ["load_month", "customer_id"]
    monthly = payments.withColumn("load_month", month_start(F.col("loaded_at")))
    aggregates = moments.aggregate_moments(
        monthly,
        keys,
        F.array("load_month").alias("load_months"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    entry = F.struct("value", "count")
    count_maps = [
        F.map_from_entries(F.collect_list(F.when(F.col("mode") == index, entry))).alias(
            name
        )
        for index, name in enumerate(_COUNT_COLUMNS.values())
    ]
    return aggregates.join(
        value_counts(monthly, keys).groupBy(*keys).agg(*count_maps), keys, "left"
    )


def _merge_with_previous() -> list[Column]:
    previous = F.col("earlier")

    def merge_counts(name: str) -> Column:
        merged = F.map_zip_with(
            name, previous[name], lambda _, a, b: null_to_zero(a) + null_to_zero(b)
        )
        return F.coalesce(merged, name, previous[name]).alias(name)

    months = F.coalesce(
        F.array_union(previous["load_months"], "load_months"), "load_months"
    )
    return [
        *moments.merge_with_previous(),
        months.alias("load_months"),
        F.greatest("last_loaded_at", previous["last_loaded_at"]).alias(
            "last_loaded_at"
        ),
        *map(merge_counts, _COUNT_COLUMNS.values()),
    ]


def _feature_columns() -> list[Column]:
    def compute_mode(count_column: str) -> Column:
        sorted_entries = f"sort_array(map_entries({count_column}))"
        first_max_position = f"array_position({sorted_entries}.value, array_max(map_values({count_column})))"
        return F.coalesce(
            F.expr(f"get({sorted_entries}, int({first_max_position}) - 1).key"),
            F.lit(UNKNOWN),
        )

    modes = [
        compute_mode(count_column).alias(mode)
        for mode, count_column in _COUNT_COLUMNS.items()
    ]
    return [*moments.statistics(), *modes]
