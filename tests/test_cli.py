from pathlib import Path

import pyarrow.parquet as pq

from riskloom import cli
from riskloom.plans.segmentation_sql import rfm_as_of_sql
from tests.support import assert_same_rows, run_sql, sample_dir


def test_accepts_job_specific_options(spark, output_dir):
    data_dir = sample_dir("sf0.001")
    options = ["--reference-time", "2025-01-10", "--result-dir", output_dir]
    cli.main(["rfm_at_reference_date", data_dir, *options])
    expected = run_sql(rfm_as_of_sql("TIMESTAMP '2025-01-10'"), data_dir)
    assert_same_rows(pq.read_table(output_dir), expected)


def test_prints_output_directory_to_stderr(spark, capsys):
    cli.main(["high_risk_flag", sample_dir("sf0.001")])
    reported_dir = capsys.readouterr().err.split("stored in ")[1].split()[0]
    assert list(Path(reported_dir).glob("*/_commits"))


def test_parses_json_options():
    arguments = [
        "grid_search",
        "data",
        "--family",
        "random_forest",
        "--grid",
        '{"max_depth": [3]}',
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.family, options.grid) == ("random_forest", {"max_depth": [3]})


def test_help_and_readme_list_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    assert [
        job for job in cli.find_jobs() if f"`{job}`" not in readme or job not in usage
    ] == []
