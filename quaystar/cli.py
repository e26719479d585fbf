"""Command-line interface: ``python -m quaystar JOB [settings]``, or ``python -m quaystar list``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from itertools import groupby

from quaystar.execution import scratch_scope
from quaystar.jobs import Job, all_jobs
from quaystar.operators.integrity import IntegrityError
from quaystar.operators.validation import RejectedInput
from quaystar.session import build_session
from quaystar.settings import MissingSetting, Settings


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quaystar",
        description="Run a job of the voyage warehouse.",
        epilog="Each setting can also come from the environment, as in QUAYSTAR_VOYAGE_FEED. "
        "Databases are named only there, by MYSQL_* for the source and MSSQL_* for the target.",
    )
    parser.add_argument(
        "job",
        choices=["list", *jobs],
        metavar="JOB",
        help="a job, or 'list' to see them all",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="also write the whole result, as Parquet, to a new folder",
    )
    for option in Settings.options():
        flag = f"--{option.name.replace('_', '-')}"
        if isinstance(option.default, bool):
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                help=option.metadata["purpose"],
            )
        else:
            parser.add_argument(
                flag, type=option.metadata["parse"], help=option.metadata["purpose"]
            )
    return parser


def _print_jobs(jobs: Mapping[str, Job]) -> None:
    for package, package_jobs in groupby(
        jobs.values(), key=lambda job: job.__module__.split(".")[-2]
    ):
        print(package)
        for job in package_jobs:
            print(f"  {job.__name__:<30}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 if its input is missing or rejected."""
    jobs = all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, show_rows, output_path = (
        options.pop(key) for key in ("job", "show", "result")
    )
    if name == "list":
        _print_jobs(jobs)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaystar").setLevel(logging.INFO)
    settings = Settings.from_env(
        **{key: value for key, value in options.items() if value is not None}
    )
    spark = build_session(f"quaystar {name}")
    with scratch_scope(spark):
        try:
            result = jobs[name](spark, settings)
        except (
            FileNotFoundError,
            IntegrityError,
            MissingSetting,
            RejectedInput,
        ) as error:
            print(f"{name}: {error}", file=sys.stderr)
            return 1
        if output_path:
            result.write.parquet(output_path)
            result = spark.read.parquet(output_path)
        if show_rows:
            result.show(show_rows)
    return 0
