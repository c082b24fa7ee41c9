"""Streaming jobs that ingest payments and keep RFM metrics and customer scores up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.numeric import finite, null_to_zero
from riskloom.functions.times import hours_interval, month_start, elapsed_days
from riskloom.models.inference import score_features
from riskloom.models.model import RiskModel
from riskloom.models.registry import load_served_model
from riskloom.operators.features import (
    MODES,
    fill_missing,
    compute_raw_statistics,
    filter_with_customer_id,
)
from riskloom.sources.stored_table import Outputs, StoredTable
from riskloom.sources.tables import stream_table
from riskloom.streaming.sinks import batch_writer, run_available_now, upsert_writer

LATE_AFTER_HOURS = 24

LANDED_PAYMENTS = "landed_payments"
LIVE_RFM = "live_rfm"
LIVE_SCORES = "live_customer_scores"


def stream_payment_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest and deduplicate payments, then return the table's daily totals for reconciliation."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        landing_writer(
            stream_table(spark, data_dir, "payments", files_per_batch), outputs
        )
    )
    return daily_totals(outputs.table(LANDED_PAYMENTS).read())


def stream_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each customer's recency, frequency and monetary value up to date.

    Each new payment increases every inactive customer's recency, so it is computed at read time.
    """
    outputs = Outputs(spark, output_dir)
    run_available_now(
        rfm_writer(stream_table(spark, data_dir, "payments", files_per_batch), outputs)
    )
    rfm_df = outputs.table(LIVE_RFM).read()
    recency = elapsed_days(F.col("last_time"), F.col("now")).alias("recency")
    return (
        filter_with_customer_id(rfm_df)
        .withColumn("now", rfm_df.agg(F.max("last_time")).scalar())
        .select("customer_id", "monetary", "frequency", recency, "last_time")
    )


def stream_customer_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore a customer on their full payment history whenever a new payment arrives."""
    outputs = Outputs(spark, output_dir)
    payments = stream_table(spark, data_dir, "payments", files_per_batch)
    run_available_now(
        customer_score_writer(
            payments, load_served_model(spark, data_dir, model_dir), outputs
        )
    )
    return outputs.table(LIVE_SCORES).read()


def landing_writer(payments: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append the transactions that are not already in the landing table.

    Duplicates may arrive arbitrarily far apart, so tracking IDs would need unbounded stream state.
    They share their ``loaded_at``, so a batch is deduplicated only against its month partitions.
    """

    def append_new_payments(table: StoredTable, batch_df: DataFrame, tag: str) -> None:
        new_df = batch_df.distinct()
        if table.exists:
            months = [
                month for (month,) in batch_df.select("load_month").distinct().collect()
            ]
            existing_ids = table.read_partitions(months).select("transaction_id")
            new_df = new_df.join(existing_ids, "transaction_id", "left_anti")
        table.append(new_df, tag, partition_by=["load_month"])

    payments_with_month = payments.withColumn(
        "load_month", month_start(F.col("loaded_at"))
    )
    return batch_writer(
        payments_with_month, outputs, LANDED_PAYMENTS, append_new_payments
    )


def rfm_writer(payments: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert running totals per customer. Null IDs share a row, as they still advance event time."""
    customer_totals = payments.groupBy("customer_id").agg(
        null_to_zero(F.sum(finite(F.col("amount")))).alias("monetary"),
        F.count("*").alias("frequency"),
        F.max("transaction_start_time").alias("last_time"),
    )
    return upsert_writer(customer_totals, outputs, LIVE_RFM, ["customer_id"])


def customer_score_writer(
    payments: DataFrame, model: RiskModel, outputs: Outputs
) -> DataStreamWriter:
    """Upsert new scores. The state is a customer's running statistics and value counts."""
    modes = [
        F.mode(source, deterministic=True).alias(mode) for mode, source in MODES.items()
    ]
    scores = score_features(
        fill_missing(compute_raw_statistics(payments, *modes)), model
    ).select("customer_id", "frequency", *MODES, "risk_probability", "credit_score")
    return upsert_writer(scores, outputs, LIVE_SCORES, ["customer_id"])


def daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate total and late counts, debits and credits by payment day (``unknown`` if null)."""
    event_time = F.col("transaction_start_time")
    amount = finite(F.col("amount"))
    return (
        payments.groupBy(event_time.cast("date").alias("payment_day"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(
                F.col("loaded_at") - event_time > hours_interval(LATE_AFTER_HOURS)
            ).alias("late_payments"),
            null_to_zero(F.sum(F.when(amount > 0, amount))).alias("debit_sum"),
            null_to_zero(F.sum(F.when(amount < 0, amount))).alias("credit_sum"),
        )
        .withColumn("payment_day", F.expr("coalesce(string(payment_day), 'unknown')"))
    )
