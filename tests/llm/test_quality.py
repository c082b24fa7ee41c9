"""Tests for the compression rules and hierarchical classifier. Low-quality text is synthetic."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql
from riskloom.llm.quality_classifier import (
    filter_by_quality,
    parse_url_site,
    with_quality,
)
from riskloom.llm.quality_rules import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from riskloom.llm.tables import document_site, read
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_df,
    sorted_rows,
    generate_text,
    run_sql_on_documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, sample_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


def random_base64(size):
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def uppercase_with_exclamations(text):
    return " ".join(f"{word.upper()}!!" for word in words_of(text))


def verdicts(spark, texts, rules=QualityRules()):
    docs = create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")
    evaluated = docs.select(
        "doc_id", evaluate_quality_rules(F.col("text"), rules).alias("verdict")
    )
    return docs, evaluated.select("doc_id", "verdict.*").orderBy("doc_id")


def test_text_counts_match_reference_sql_and_clean_documents_are_kept(spark):
    data_dir = sample_dir("sf0.001")
    result = queries.compression_verdicts(spark, data_dir)
    expected = run_sql_on_documents(
        queries_sql.TEXT_COUNTS, read(spark, data_dir, "documents")
    )
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)
    positives = result.join(
        read(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert all(row.kept != row.base_failed for row in positives.collect())


def test_edge_case_text_counts_match_reference_sql(spark):
    ngram = "a b c d e f g h"
    texts = [row[1] for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") < 10_000]
    texts += [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        f"{ngram} {ngram.upper()}",
        " \n \nx\r\nx",
    ]
    docs, result = verdicts(spark, [*texts, ngram, ngram])
    expected = run_sql_on_documents(queries_sql.TEXT_COUNTS, docs)
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)


def test_each_rule_reports_expected_rejection_reason(spark):
    log = " ".join(
        f"connection-accepted-from-gateway-node-{n % 97}-{n // 97}" for n in range(200)
    )
    expected_reasons = {
        generate_text(25, 0): None,
        generate_text(5000, 1): None,
        generate_text(5000, 1) + random_base64(1500): None,
        generate_text(19, 2): "too_short",
        generate_text(50, 3) * 2: "repeated_words",
        log: "repetitive",
        random_base64(3000): "incompressible",
        generate_text(900, 4) + log + random_base64(4000): "bad_chunks",
    }
    _, result = verdicts(spark, expected_reasons)
    assert [row.reason for row in result.collect()] == list(expected_reasons.values())


def test_compression_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=((100, 0.0, 1.0), (10_000, 0.9, 1.0)), max_bad_chunk_share=1
    )
    _, result = verdicts(spark, [generate_text(40, 0), generate_text(3000, 0)], rules)
    assert [row.kept for row in result.collect()] == [True, False]


def test_rule_filter_returns_rows_unchanged_without_shuffle(spark):
    docs = with_conflicting_columns(create_df(spark, EDGE_CASE_DOCUMENTS))
    filtered = filter_by_quality_rules(docs)
    expected = [row for row in docs.collect() if len(words_of(row.text)) >= 20]
    assert sorted_rows(filtered.collect()) == sorted_rows(expected)
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("by_chunk(") == 1
    assert filter_by_quality_rules(create_df(spark, [])).collect() == []


def test_classifier_is_accurate_on_held_out_labels(spark):
    docs, labels = (
        read(spark, sample_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    scored = with_quality(
        docs, labels.filter("doc_id % 2 = 0"), *document_site(), max_examples=150
    )
    held_out = scored.select("document.doc_id", "kept").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


@pytest.mark.parametrize("fixture", [None, "nothing_is_small"])
def test_site_priors_separate_identical_texts_with_shrinkage_for_sparse_sites(
    spark, request, fixture
):
    if fixture:
        request.getfixturevalue(fixture)
    # URL prefix -> (labelled count, positive count). All documents have identical text.
    sites = {
        "https://www.fine.example/news/": (60, 58),
        "https://fine.example/blog/": (60, 54),
        "https://fine.example/forum/": (60, 6),
        "https://fine.example/new/": (0, 0),
        "http://poor.example/news/": (90, 2),
        "http://poor.example/new/": (0, 0),
        "http://tiny.example/news/": (1, 0),
    }
    rows, labels = [], []
    for url, (num_labels, num_positive) in sites.items():
        labels += [(len(rows) + n, int(n < num_positive)) for n in range(num_labels)]
        rows += [
            (len(rows) + n, generate_text(50, 0), f"{url}{n}")
            for n in range(num_labels + 1)
        ]
    docs = create_df(spark, rows, "doc_id bigint, text string, url string")
    scored = with_quality(
        docs, create_df(spark, labels, LABELS_SCHEMA), *parse_url_site(F.col("url"))
    )
    by_url = {row.document.url: row for row in scored.collect()}
    news, _, forum, fine_new, poor, poor_new, tiny = (
        by_url[f"{url}0"] for url in sites
    )

    assert news.kept and not forum.kept and not poor.kept
    assert (
        news.evidence == pytest.approx(0, abs=0.01)
        and news.host_rate == forum.host_rate
    )
    assert fine_new.path_rate == pytest.approx(fine_new.host_rate)
    assert poor_new.path_rate == pytest.approx(poor.host_rate)
    assert poor.quality < tiny.quality < fine_new.quality


def test_classifier_handles_edge_case_rows_and_labels(spark):
    positives = [document(100 + n, generate_text(20 + 9 * n, n)) for n in range(20)]
    negatives = [
        document(200 + n, uppercase_with_exclamations(row[1]))
        for n, row in enumerate(positives)
    ]
    labels = [
        (row[0], int(row in positives)) for row in (*positives[::2], *negatives[::2])
    ] * 2
    labels = create_df(
        spark,
        [*labels, (None, 0), (101, None), (103, 7), (999, 0), (7, 1)],
        LABELS_SCHEMA,
    )
    docs = with_conflicting_columns(
        create_df(spark, [*positives, *negatives, *EDGE_CASE_DOCUMENTS[:-2]])
    )
    filtered = filter_by_quality(docs, labels, *document_site())
    expected = [
        row for row in docs.collect() if words_of(row.text) and "!!" not in row.text
    ]
    assert filtered.columns == docs.columns and sorted_rows(
        filtered.collect()
    ) == sorted_rows(expected)


def test_classifier_without_labels_keeps_non_blank_texts_and_handles_empty_input(spark):
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    scored = with_quality(
        create_df(spark, EDGE_CASE_DOCUMENTS), empty_labels, *document_site()
    ).collect()
    outcomes = {
        (bool(words_of(row.document.text)), row.quality, row.kept) for row in scored
    }
    assert outcomes == {(True, 0.5, True), (False, 0.0, False)}
    assert (
        filter_by_quality(
            create_df(spark, []), empty_labels, *document_site()
        ).collect()
        == []
    )
