"""Run any job from the command line: ``riskloom <job> <data_dir> [--option value ...]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from riskloom import plans, streaming
from riskloom.session import build_session
from riskloom.sources.workspace import scratch_path

_JOB_ARGUMENTS = ["spark", "data_dir"]


def find_jobs() -> dict[str, Callable]:
    """Discover the jobs in the ``plans`` and ``streaming`` packages."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name != "inputs"
    ]
    return find_jobs_in_modules(*modules)


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == _JOB_ARGUMENTS
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per job-specific parameter."""
    parser = argparse.ArgumentParser(prog="riskloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result-dir", help="write the result here, instead of showing it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if parameter.annotation.startswith("str") else _json_or_text,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job in the session configured by ``spark-submit``, or in a local session."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = build_session()
    if "output_dir" in options and not options["output_dir"]:
        options["output_dir"] = scratch_path(spark)
        print(
            f"Tables and models are stored in {options['output_dir']}", file=sys.stderr
        )
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


def _json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value
