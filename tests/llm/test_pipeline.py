from collections import Counter

import pytest

import corpus_pipeline
from riskloom import cli
from riskloom.llm import queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import sample_dir


@pytest.fixture
def stage_results(monkeypatch):
    """Capture the materialised output of each pipeline stage in execution order."""
    results = []
    original_staged = corpus_pipeline.staged

    def stage_and_capture(df):
        results.append(original_staged(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "staged", stage_and_capture)
    return results


def write_tables(spark, data_dir, rows, labels):
    with_conflicting_columns(create_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir, stage_results):
    clean = [
        document(100 + n, generate_text(200 + 9 * n, 100 + n), "abc"[n % 3])
        for n in range(60)
    ]
    # Synthetic low-quality documents, a too-short text, an exact duplicate and a near duplicate.
    low_quality = [
        document(200 + n, " | ".join(words_of(generate_text(99, n))), "abc"[n % 3])
        for n in range(20)
    ]
    injected = map(
        document, (300, 301, 302), (generate_text(15, 0), clean[0][1], clean[1][1][9:])
    )
    labels = [(row[0], int(row in clean)) for row in (*clean[::2], *low_quality[::2])]
    write_tables(
        spark,
        data_dir,
        [*clean, *low_quality, *injected, *EDGE_CASE_DOCUMENTS[:-2]],
        labels,
    )

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert [result.dtypes for result in stage_results[:-1]] == [input_dtypes] * 4
    classified, rule_filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in result.collect()) for result in stage_results[:-1]
    )
    assert deduplicated == Counter([*range(100, 160), None, 2**62, 5, 5])
    assert rule_filtered - deduplicated == Counter([301, 302, 5, 5, 8])
    assert classified - rule_filtered == Counter([300])
    assert set(mixed) <= set(deduplicated) and mixed != deduplicated
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == mixed


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    write_tables(spark, data_dir, [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_cli_runs_job_and_writes_output(spark, output_dir):
    arguments = [
        "quality_posteriors",
        sample_dir("sf0.001"),
        "--result-dir",
        output_dir,
    ]
    cli.main(arguments, cli.find_jobs_in_modules(queries))
    assert spark.read.parquet(output_dir).count() == 200
