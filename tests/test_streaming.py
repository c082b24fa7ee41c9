from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import stream_table
from riskloom.streaming import disengagement, outcomes, payments, requests, results_sql
from riskloom.streaming.sinks import batch_writer, run_available_now, upsert_writer
from tests.support import (
    MODEL_TABLES,
    SimulatedCrash,
    add_file,
    add_model,
    add_payments,
    assert_matches_sql,
    at,
    collect_by_key,
    copy_samples,
    loan,
    make_payment,
    make_request,
    read_sample_table,
    stopping_before_commit,
)

STREAMS = {
    payments.stream_payment_ingest: results_sql.DAILY_TOTALS,
    payments.stream_rfm: results_sql.LIVE_RFM,
    payments.stream_customer_scores: results_sql.LIVE_SCORES,
    disengagement.stream_disengagement_alerts: results_sql.SILENCES,
    requests.stream_request_monitor: results_sql.DAILY_REQUESTS,
    outcomes.stream_outcome_join: results_sql.SCORED_LOANS,
}


def add_sample_batches(data_dir, *batch_ids):
    """Split each sample table into three randomly ordered batches and write the given ones.

    Half of the payment and score request rows are duplicated before splitting.
    """
    for name in ("payments", "score_requests", "loan_outcomes"):
        table = read_sample_table(name)
        if name != "loan_outcomes":
            table = pa.concat_tables([table, table[: len(table) // 2]])
        row_indices = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        for batch_id in batch_ids:
            add_file(data_dir, name, table.take(row_indices[batch_id]))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, data_dir, output_dir, job
):
    copy_samples(data_dir, *MODEL_TABLES)
    add_sample_batches(data_dir, 0)
    job(spark, data_dir, output_dir)
    add_sample_batches(data_dir, 1, 2)
    with stopping_before_commit(2):
        job(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), STREAMS[job], data_dir
    )


def test_responses_are_written_exactly_once_on_batch_replay(
    spark, data_dir, output_dir
):
    copy_samples(data_dir, *MODEL_TABLES)
    add_sample_batches(data_dir, 0, 1)
    requests.score_stream(spark, data_dir, output_dir, files_per_batch=1)
    for name in ("1", ".1.crc"):
        Path(output_dir, "checkpoints", requests.ANSWERS, "commits", name).unlink(
            missing_ok=True
        )
    add_sample_batches(data_dir, 2)
    responses = requests.score_stream(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(responses, results_sql.ANSWERS, data_dir)


def test_batch_is_applied_once_after_crash_before_checkpoint_commit(
    spark, data_dir, output_dir
):
    def upsert_then_crash(table, batch_df, tag):
        table.upsert(batch_df, ["customer_id"], tag)
        raise SimulatedCrash("stopped by the test")

    outputs = Outputs(spark, output_dir)
    add_payments(data_dir, [make_payment(1), make_payment(2)])
    counts = stream_table(spark, data_dir, "payments").groupBy("customer_id").count()
    with pytest.raises(Exception, match="stopped by the test"):
        run_available_now(batch_writer(counts, outputs, "counts", upsert_then_crash))
    add_payments(data_dir, [make_payment(1)])
    run_available_now(upsert_writer(counts, outputs, "counts", ["customer_id"]))
    assert sorted(outputs.table("counts").read().collect()) == [(1, 2), (2, 1)]
    assert outputs.table("counts").tags == ["batch-0", "batch-1"]


def test_long_running_writer_compacts_output_table(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.stored_table.WRITES_PER_MERGE", 2)
    outputs = Outputs(spark, output_dir)
    add_payments(data_dir, [make_payment(1), make_payment(None)])
    query = payments.rfm_writer(
        stream_table(spark, data_dir, "payments"), outputs
    ).start()
    try:
        for customer in (2, None, 1, None):
            query.processAllAvailable()
            add_payments(data_dir, [make_payment(customer)])
        query.processAllAvailable()
    finally:
        query.stop()
    result = payments.stream_rfm(spark, data_dir, output_dir)
    assert_matches_sql(result, results_sql.LIVE_RFM, data_dir)
    rfm_table = outputs.table(payments.LIVE_RFM)
    assert collect_by_key(rfm_table.read(), "customer_id")[None].frequency == 3
    assert rfm_table.obsolete_folders()


def test_alert_is_raised_closed_revised_and_withdrawn(spark, data_dir, output_dir):
    def ingest_and_get_alerts(*events):
        add_payments(
            data_dir, [make_payment(customer, time=time) for customer, time in events]
        )
        alerts = disengagement.stream_disengagement_alerts(spark, data_dir, output_dir)
        return [row[1:] for row in alerts.collect()]

    gap_start = at("2024-01-01")
    gap_end = at("2024-02-20")
    assert (
        ingest_and_get_alerts(
            (1, gap_start), (None, "2024-01-30 23:59:59.999999"), (2, None)
        )
        == []
    )
    assert ingest_and_get_alerts((None, "2024-01-31")) == [(gap_start, None, 30)]
    assert ingest_and_get_alerts((1, gap_end)) == [(gap_start, gap_end, 50)]
    assert ingest_and_get_alerts((1, "2024-01-02")) == [(at("2024-01-02"), gap_end, 49)]
    assert ingest_and_get_alerts((1, "2024-01-25")) == []
    stored_alerts = Outputs(spark, output_dir).table(disengagement.ALERTS_TABLE).read()
    assert [row.status for row in stored_alerts.collect()] == ["withdrawn", "withdrawn"]


def test_outcome_join_matches_loans_opened_within_a_week_after_request(
    spark, data_dir, output_dir
):
    def get_matched_loan_ids():
        result = outcomes.stream_outcome_join(spark, data_dir, output_dir)
        return sorted(row.loan_id for row in result.collect())

    add_model(data_dir, "logistic_regression", {"Amount_sum": 0.0}, [1.0])
    open_times = ["02-29 23:59:59.999999", "03-01", "03-08", "03-08 00:00:00.000001"]
    loans = [
        loan(n, opened=f"2024-{time}", request_id=1)
        for n, time in enumerate(open_times)
    ]
    add_file(data_dir, "loan_outcomes", [*loans, loan(8, request_id=2), loan(9)])
    for _ in range(2):
        add_file(data_dir, "score_requests", [make_request(2, "{")])
        assert get_matched_loan_ids() == []
    for _ in range(2):
        add_file(
            data_dir,
            "score_requests",
            [make_request(1, {"Amount_sum": 0}, time="2024-03-01")],
        )
        assert get_matched_loan_ids() == [1, 2]
