"""Streaming jobs that score requests and monitor the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.scores import predicted_class
from riskloom.models.model import RiskModel
from riskloom.models.registry import load_served_model
from riskloom.operators.requests import REJECTION_REASONS, score_requests
from riskloom.sources.schemas import to_ddl
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import stream_table
from riskloom.streaming.sinks import checkpoint_path, run_available_now, upsert_writer

ANSWERS = "answers"
REQUEST_MONITOR = "request_monitor"

_ANSWER_SCHEMA = {
    "request_id": "bigint",
    "customer_id": "bigint",
    "received_at": "timestamp_ntz",
    "risk_probability": "double",
    "credit_score": "int",
    "reason": "string",
}


def score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Produce a score or a rejection reason for every incoming request."""
    outputs = Outputs(spark, output_dir)
    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    run_available_now(
        answer_writer(requests, load_served_model(spark, data_dir, model_dir), outputs)
    )
    return spark.read.schema(to_ddl(_ANSWER_SCHEMA)).parquet(outputs.path(ANSWERS))


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain daily scoring metrics: volume, rejections, high-risk count and mean score."""
    outputs = Outputs(spark, output_dir)
    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    run_available_now(
        monitor_writer(requests, load_served_model(spark, data_dir, model_dir), outputs)
    )
    return outputs.table(REQUEST_MONITOR).read()


def answer_writer(
    requests: DataFrame, model: RiskModel, outputs: Outputs
) -> DataStreamWriter:
    """Append responses through Spark's file sink, whose metadata log hides uncommitted batches."""
    return (
        score_requests(requests, model)
        .select(*_ANSWER_SCHEMA)
        .writeStream.format("parquet")
        .option("path", outputs.path(ANSWERS))
        .option("checkpointLocation", checkpoint_path(outputs, ANSWERS))
    )


def monitor_writer(
    requests: DataFrame, model: RiskModel, outputs: Outputs
) -> DataStreamWriter:
    """Upsert the metrics for the days affected by each batch. The state is one row per day."""
    daily_metrics = (
        score_requests(requests, model)
        .groupBy(F.col("received_at").cast("date").alias("request_day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("reason").isNull()).alias("scored"),
            *[
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ],
            F.count_if(predicted_class(F.col("risk_probability")) == 1).alias(
                "high_risk"
            ),
            F.avg("credit_score").alias("mean_score"),
        )
    )
    return upsert_writer(daily_metrics, outputs, REQUEST_MONITOR, ["request_day"])
