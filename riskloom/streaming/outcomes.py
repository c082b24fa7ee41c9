"""Streaming join of loans to the scored requests they originated from."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.times import hours_interval
from riskloom.models.inference import with_score
from riskloom.models.model import RiskModel
from riskloom.models.registry import load_served_model
from riskloom.operators.lookups import join_lookup
from riskloom.operators.requests import accepted, parse_requests
from riskloom.sources.stored_table import Outputs, StoredTable
from riskloom.sources.tables import stream_table
from riskloom.sources.workspace import materialize
from riskloom.streaming.sinks import batch_writer, run_available_now

# A loan matches its request only if it was opened within a week after the request.
MATCH_WINDOW_HOURS = 168

ARRIVALS = "request_and_loan_arrivals"
SCORED_LOANS = "scored_loans"


def stream_outcome_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Join scored requests to loan outcomes, regardless of arrival order."""
    outputs = Outputs(spark, output_dir)
    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    loans = stream_table(spark, data_dir, "loan_outcomes", files_per_batch)
    run_available_now(
        match_writer(
            requests, loans, load_served_model(spark, data_dir, model_dir), outputs
        )
    )
    return outputs.table(SCORED_LOANS).read()


def match_writer(
    requests: DataFrame, loans: DataFrame, model: RiskModel, outputs: Outputs
) -> DataStreamWriter:
    """Append each request-loan match as soon as both sides have arrived.

    Either side may be arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, both sides are logged to a table partitioned by day. New loans are joined to requests
    from the preceding week, and new requests to loans from the following week.
    """
    scored_requests = with_score(
        accepted(parse_requests(requests, model.feature_names)), model
    ).select(
        "request_id",
        F.col("received_at").alias("at"),
        "risk_probability",
        "credit_score",
    )
    loans_with_request_id = loans.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        F.col("opened_at").alias("at"),
        "loan_id",
        "customer_id",
        "defaulted",
    )
    event_log = outputs.table(ARRIVALS)

    def append_matches(table: StoredTable, batch_df: DataFrame, tag: str) -> None:
        metadata_columns = {"batch": F.lit(tag), "day": F.col("at").cast("date")}
        new_df = materialize(batch_df.distinct().withColumns(metadata_columns))
        history_df = new_df.limit(0)
        if event_log.exists:
            # Exclude this batch's own rows, which may already be logged if it is being replayed.
            history_df = event_log.read_partitions(
                _get_match_window_dates(new_df)
            ).filter(F.col("batch") != tag)
            unseen_requests = _filter_requests(new_df).join(
                _filter_requests(history_df), "request_id", "left_anti"
            )
            new_df = materialize(unseen_requests.unionByName(_filter_loans(new_df)))
        if tag not in event_log.tags:
            event_log.append(new_df.hint("rebalance", "day"), tag, partition_by=["day"])
        new_loan_matches = _join_loans_to_requests(
            _filter_loans(new_df), _filter_requests(history_df.unionByName(new_df))
        )
        table.append(
            new_loan_matches.union(
                _join_loans_to_requests(
                    _filter_loans(history_df), _filter_requests(new_df)
                )
            ),
            tag,
        )

    events = scored_requests.unionByName(
        loans_with_request_id, allowMissingColumns=True
    )
    return batch_writer(events, outputs, SCORED_LOANS, append_matches)


def _filter_requests(events: DataFrame) -> DataFrame:
    return events.filter(F.col("loan_id").isNull())


def _filter_loans(events: DataFrame) -> DataFrame:
    return events.filter(F.col("loan_id").isNotNull())


def _get_match_window_dates(events: DataFrame) -> set[dt.date]:
    directions = (
        events.selectExpr("day", "if(loan_id IS NULL, 1, -1)").distinct().collect()
    )
    day_offsets = range(math.ceil(MATCH_WINDOW_HOURS / 24) + 1)
    return {
        day + dt.timedelta(days=sign * offset)
        for day, sign in directions
        for offset in day_offsets
    }


def _join_loans_to_requests(loans: DataFrame, requests: DataFrame) -> DataFrame:
    """Join loans to their requests within the match window. Requests must be unique by ID."""
    request_scores = requests.join(loans, "request_id", "left_semi").selectExpr(
        "request_id", "at AS received_at", "risk_probability", "credit_score"
    )
    time_to_open = F.col("at") - F.col("received_at")
    return (
        join_lookup(
            loans.drop("risk_probability", "credit_score"),
            request_scores,
            "request_id",
            ["loan_id"],
        )
        .filter(
            time_to_open.between(hours_interval(0), hours_interval(MATCH_WINDOW_HOURS))
        )
        .select(
            "loan_id",
            "request_id",
            "customer_id",
            F.col("at").alias("opened_at"),
            "risk_probability",
            "credit_score",
            "defaulted",
        )
    )
