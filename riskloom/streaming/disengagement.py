"""Customer inactivity alerts, with corrections for late-arriving payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.times import hours_interval, elapsed_days
from riskloom.operators.features import filter_with_customer_id
from riskloom.sources.stored_table import Outputs, StoredTable
from riskloom.sources.tables import stream_table
from riskloom.sources.workspace import materialize
from riskloom.streaming.sinks import batch_writer, run_available_now

INACTIVITY_DAYS = 30

ACTIVITY_TABLE = "customer_activity"
ALERTS_TABLE = "disengagement_alerts"

_ALERT_KEY = ["customer_id", "silent_from"]


def stream_disengagement_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Open an alert after 30 inactive days, close it on new activity, and revise it for late data."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        build_alert_writer(
            stream_table(spark, data_dir, "payments", files_per_batch), outputs
        )
    )
    return read_valid_alerts(outputs)


def build_alert_writer(payments: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Maintain a table of alerts whose ``status`` is ``open``, ``closed`` or ``withdrawn``.

    A gap of ``INACTIVITY_DAYS`` cannot fit inside a tumbling window of that length, so the state
    needs only the first and last payment time per customer and window, regardless of volume. Each
    batch updates only the affected customers and records the latest event time in its commit note.
    """
    event_time = F.col("transaction_start_time")
    spans = (
        payments.filter(event_time.isNotNull())
        .groupBy("customer_id", _silence_period_index(event_time).alias("period"))
        .agg(
            F.min(event_time).alias("first_time"), F.max(event_time).alias("last_time")
        )
    )
    activity = outputs.table(ACTIVITY_TABLE)

    def upsert_alerts(alerts: StoredTable, batch_df: DataFrame, tag: str) -> None:
        changed_spans = materialize(batch_df)
        previous_time = _latest_event_time(alerts)
        latest_time = changed_spans.agg(
            F.greatest(F.max("last_time"), previous_time).cast("string")
        ).first()[0]
        as_of = F.lit(latest_time).cast("timestamp_ntz")
        if tag not in activity.tags:
            activity.upsert(
                changed_spans.sortWithinPartitions("period"),
                ["customer_id", "period"],
                tag,
            )
        if alerts.exists:
            affected_spans = changed_spans.unionByName(
                _get_spans_due_between(activity.read(), previous_time, as_of)
            )
            affected_ids = materialize(affected_spans.select("customer_id").distinct())
            updates_df = _diff_alerts(
                alerts.read(affected_ids),
                due=_detect_silences(activity.read(affected_ids), as_of),
            )
        else:
            updates_df = _detect_silences(changed_spans, as_of)
        alerts.upsert(updates_df, _ALERT_KEY, tag, clock=latest_time)

    return batch_writer(spans, outputs, ALERTS_TABLE, upsert_alerts)


def read_valid_alerts(outputs: Outputs) -> DataFrame:
    """Read the alerts that aren't withdrawn, measuring open ones up to the latest event time."""
    table = outputs.table(ALERTS_TABLE)
    alerts = table.read().filter(F.col("status") != "withdrawn")
    end_time = F.coalesce("resumed_at", _latest_event_time(table))
    silent_days = elapsed_days(F.col("silent_from"), F.col("until")).alias(
        "silent_days"
    )
    return alerts.withColumn("until", end_time).select(
        *_ALERT_KEY, "resumed_at", silent_days
    )


def _latest_event_time(alerts: StoredTable) -> Column:
    return F.lit(alerts.last_note.get("clock")).cast("timestamp_ntz")


def _silence_period_index(event_time: Column) -> Column:
    return F.floor(F.unix_date(event_time.cast("date")) / INACTIVITY_DAYS)


def _get_spans_due_between(
    spans: DataFrame, previous_time: Column, as_of: Column
) -> DataFrame:
    """Return spans whose last payment reaches the inactivity threshold between the two times."""
    start, end = (
        timestamp - hours_interval(24 * INACTIVITY_DAYS)
        for timestamp in (previous_time, as_of)
    )
    candidate_spans = spans.filter(
        F.col("period").between(
            _silence_period_index(start), _silence_period_index(end)
        )
    )
    return candidate_spans.filter(
        (F.col("last_time") > start) & (F.col("last_time") <= end)
    )


def _detect_silences(spans: DataFrame, as_of: Column) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    gaps = filter_with_customer_id(spans).select(
        "customer_id",
        F.col("last_time").alias("silent_from"),
        F.lead("first_time").over(customer_window).alias("resumed_at"),
    )
    duration = F.coalesce("resumed_at", as_of) - F.col("silent_from")
    status = F.when(F.col("resumed_at").isNull(), "open").otherwise("closed")
    return gaps.filter(duration >= hours_interval(24 * INACTIVITY_DAYS)).withColumn(
        "status", status
    )


def _diff_alerts(stored: DataFrame, due: DataFrame) -> DataFrame:
    """Return the alerts to upsert: new, changed, or withdrawn because they are not in ``due``."""
    state = F.struct("resumed_at", "status")
    return (
        due.join(stored.select(*_ALERT_KEY, state.alias("stored")), _ALERT_KEY, "full")
        .fillna({"status": "withdrawn"})
        .filter(~state.eqNullSafe(F.col("stored")))
        .drop("stored")
    )
