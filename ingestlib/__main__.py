"""Command-line entry point for jobs. Run ``python -m ingestlib`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from ingestlib.functions.geo import Landmark
from ingestlib.jobs import JOBS
from ingestlib.sinks.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one and show or write its result."""
    parser = argparse.ArgumentParser(
        "ingestlib", description="Run a job over a landing folder."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=sorted(JOBS),
        metavar="JOB",
        help="without one, list all jobs",
    )
    parser.add_argument("--landing", help="the folder of the landed tables")
    parser.add_argument(
        "--warehouse",
        help="the folder of the stored tables; the same one again resumes the job",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option: text, JSON or @file.json",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                _format_job_summary(name, job) for name, job in sorted(JOBS.items())
            )
        )
        return

    job = JOBS[args.job]
    options = dict(map(_parse_option, args.set))
    if not args.landing:
        parser.error("a job needs --landing")
    if unknown := sorted(options.keys() - _get_option_names(job)):
        parser.error(
            f"{args.job} has no options {unknown}; it has {_get_option_names(job)}"
        )
    spark = (
        SparkSession.builder.appName(args.job)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.warehouse and "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = Warehouse(spark, args.warehouse)
    result_df = job(spark, args.landing, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _parse_option(assignment: str) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    if raw_value.startswith("@"):
        return name, json.loads(Path(raw_value[1:]).read_text())
    try:
        value = json.loads(raw_value)
    except ValueError:
        return name, raw_value
    return name, Landmark(*value) if name == "landmark" else value


def _get_option_names(job: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.kind is param.KEYWORD_ONLY
    ]


def _format_job_summary(name: str, job: Callable) -> str:
    options = "".join(f" [{option}]" for option in _get_option_names(job))
    return f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}"


if __name__ == "__main__":
    main()
