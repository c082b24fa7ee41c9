"""The properties of the physical plans on which scale depends."""

import re

import pytest

from riskloom.models.registry import load_models
from riskloom.operators.latest_scores import summarize_requests
from riskloom.operators.requests import accepted, score_requests
from riskloom.plans import (
    evaluation,
    features,
    monitoring,
    scoring,
    segmentation,
    training,
)
from riskloom.sources.tables import read_table
from tests.support import (
    MODEL_TABLES,
    add_file,
    copy_samples,
    sample_dir,
    read_sample_table,
)


@pytest.fixture(scope="module")
def large_tables(spark):
    """A session that plans as if no table were small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_query_plan(rows):
    text = rows._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"#\d+L?", "", text)


@pytest.mark.parametrize(
    "job",
    [
        features.feature_matrix,
        features.feature_label_join,
        features.point_in_time_features,
        segmentation.rfm_at_reference_date,
        segmentation.segment_migration,
        training.stratified_folds,
        evaluation.roc_auc,
        evaluation.approx_roc_auc,
        scoring.champion_challenger,
        monitoring.score_backtest,
        monitoring.request_feature_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_no_rows_are_paired_up_gathered_in_one_task_or_pickled(large_tables, job):
    plan = get_query_plan(job(large_tables, sample_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_rfm_reads_three_columns_and_shuffles_only_partial_sums(large_tables):
    plan = get_query_plan(
        segmentation.rfm_at_reference_date(large_tables, sample_dir("sf0.001"))
    )
    assert (
        "struct<customer_id:bigint,amount:double,transaction_start_time:timestamp_ntz>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    (shuffled,) = re.findall(r"Exchange.*\n(.*)", plan)
    assert "partial_sum" in shuffled


def test_features_shuffle_nothing_that_is_not_aggregated_first(large_tables):
    plan = get_query_plan(features.feature_matrix(large_tables, sample_dir("sf0.001")))
    shuffled = re.findall(r"Exchange.*\n(.*)", plan)
    assert len(shuffled) == 3 and all("partial_" in operator for operator in shuffled)


def test_requests_are_parsed_once_and_scored_without_a_shuffle(large_tables):
    requests = read_table(large_tables, sample_dir("sf0.001"), "score_requests")
    for model in load_models(large_tables, sample_dir("sf0.001")):
        plan = get_query_plan(accepted(score_requests(requests, model)))
        assert "Exchange" not in plan
        assert plan.count("from_json(ArrayType(StructType") == 1
        assert plan.count("reached_leaves") == (1 if model.trees else 0)


def test_a_busy_callers_requests_are_cut_to_two_before_the_shuffle(large_tables):
    requests = read_table(large_tables, sample_dir("sf0.001"), "score_requests")
    scored = requests.selectExpr("*", "0D AS risk_probability", "850 AS credit_score")
    shuffled = re.findall(
        r"Exchange.*\n(.*)", get_query_plan(summarize_requests(scored))
    )
    assert len(shuffled) == 2
    assert all(
        re.search("WindowGroupLimit.*Partial|partial_count", each) for each in shuffled
    )


def shuffled_columns(rows):
    pending = [rows._jdf.queryExecution().executedPlan()]
    names = set()
    while pending:
        node = pending.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            # A partial aggregate renames the columns that it carries.
            is_aggregated = "Aggregate" in node.child().nodeName()
            names.update(
                (node.child().child() if is_aggregated else node).schema().fieldNames()
            )
        pending += [node.children().apply(at) for at in range(node.children().size())]
    return names


@pytest.mark.parametrize(
    "job",
    [
        monitoring.score_backtest,
        monitoring.monthly_model_performance,
        scoring.latest_customer_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_no_body_is_shuffled(large_tables, data_dir, output_dir, monkeypatch, job):
    copy_samples(data_dir, "loan_outcomes", *MODEL_TABLES)
    options = (
        {"output_dir": output_dir} if job is scoring.latest_customer_scores else {}
    )
    frame = type(large_tables.range(1))
    shuffled = set()
    writer_of = frame.write.fget

    def watched_writer(rows):
        shuffled.update(shuffled_columns(rows))
        return writer_of(rows)

    monkeypatch.setattr(frame, "write", property(watched_writer))
    for _ in range(2):
        for part in range(large_tables.sparkContext.defaultParallelism):
            add_file(
                data_dir,
                "score_requests",
                read_sample_table("score_requests")[20 * part :][:20],
            )
        shuffled.update(shuffled_columns(job(large_tables, data_dir, **options)))
    assert "request_id" in shuffled and not shuffled & {"body", "inputs"}
