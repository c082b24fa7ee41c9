"""Each customer's latest credit score, updated incrementally from batches of scored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import month_start
from riskloom.models.model import RiskModel
from riskloom.operators.features import filter_with_customer_id
from riskloom.operators.requests import distinct_scores
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import TableFiles
from riskloom.sources.workspace import materialize

_REQUEST_COLUMNS = ("received_at", "request_id", "risk_probability", "credit_score")


class LatestScores:
    """A table keyed by customer whose updates are idempotent and independent of batch order.

    A log stores the deduplicated requests. Each customer row stores a count and the two latest
    requests, which is enough state to merge late-arriving requests.
    """

    def __init__(self, outputs: Outputs):
        self._log = outputs.table("scored_request_log")
        self._customers = outputs.table("latest_customer_scores")

    def catch_up(self, requests: TableFiles, model: RiskModel) -> None:
        """Score and log unprocessed files, then upsert customers with unapplied log entries."""
        new_files = requests.other_than(self._log.noted("files"))
        if new_files or not self._log.exists:
            scored = distinct_scores(
                filter_with_customer_id(requests.read(new_files)), model
            )
            with_month = scored.withColumn("month", month_start(F.col("received_at")))
            self._log.append(
                self._not_yet_logged(with_month),
                partition_by=["month"],
                files=new_files,
            )

        # If a previous run stopped between the two writes, this also picks up its log entries.
        applied_version = int(self._customers.tags[-1]) if self._customers.exists else 0
        if applied_version == self._log.version:
            return
        new_requests = self._log.appended_after(applied_version)
        updates = summarize_requests(new_requests)
        if self._customers.exists:
            updates = _merge_summaries(
                updates.unionByName(
                    self._customers.read(new_requests.select("customer_id"))
                )
            )
        self._customers.upsert(updates, ["customer_id"], tag=str(self._log.version))

    def _not_yet_logged(self, scored: DataFrame) -> DataFrame:
        """Drop logged requests. Duplicates share a timestamp, so only matching months are read."""
        if not self._log.exists:
            return scored
        scored = materialize(scored)
        months = [month for (month,) in scored.select("month").distinct().collect()]
        return scored.join(self._log.read_partitions(months), "request_id", "left_anti")

    def read(self) -> DataFrame:
        """Return each customer's latest scored request, previous score and request count."""
        return self._customers.read().select(
            "customer_id",
            *[
                F.col("newest")[0][name].alias(name)
                for name in (
                    "request_id",
                    "received_at",
                    "risk_probability",
                    "credit_score",
                )
            ],
            F.get("newest", 1)["credit_score"].alias("previous_score"),
            "requests",
        )


def summarize_requests(requests: DataFrame) -> DataFrame:
    """Return each customer's request count (``requests``) and two latest requests (``newest``).

    Spark applies a rank limit before the shuffle, so each task sends at most two rows per customer.
    """
    latest_first_window = Window.partitionBy("customer_id").orderBy(
        *map(F.desc, _REQUEST_COLUMNS[:2])
    )
    latest_requests = (
        requests.withColumn("age", F.row_number().over(latest_first_window))
        .filter("age <= 2")
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_REQUEST_COLUMNS)), asc=False).alias(
                "newest"
            )
        )
    )
    counts = requests.groupBy("customer_id").agg(F.count("*").alias("requests"))
    return latest_requests.join(counts, "customer_id")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each customer's summaries (at most two) into one row."""
    candidates = F.sort_array(F.flatten(F.collect_list("newest")), asc=False)
    return summaries.groupBy("customer_id").agg(
        F.slice(candidates, 1, 2).alias("newest"), F.sum("requests").alias("requests")
    )
