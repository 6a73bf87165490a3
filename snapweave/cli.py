"""Run a job from the command line. A job's keyword arguments are its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from snapweave.catalog import Job, discover_jobs, get_job_summary
from snapweave.session import local_session
from snapweave.sources.warehouse import ConstraintViolation, MissingPartition

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [option for option in parameters if option.kind is option.KEYWORD_ONLY]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    # For `date | None` or `tuple[str, ...]`, the first type argument is the value type.
    value_type = next(iter(typing.get_args(option.annotation)), option.annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_tuple = typing.get_origin(option.annotation) is tuple
        kwargs = {
            "type": _PARSERS.get(value_type, value_type),
            "nargs": "+" if is_tuple else None,
        }
    flag = f"--{option.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=option.default, help="default: %(default)s", **kwargs
    )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="snapweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        command = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        command.add_argument("source_dir", help="folder of the raw tables")
        command.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for option in _get_job_options(job):
            _add_option(command, option)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse ``argv`` and run the selected job. ``jobs`` defaults to the jobs in the catalog."""
    jobs = jobs or discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("snapweave").setLevel(logging.INFO)
    if args.local:
        spark = local_session(args.local)
    else:
        spark = SparkSession.builder.appName(f"snapweave {args.job}").getOrCreate()

    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        result = job(spark, args.source_dir, **options)
    except (ConstraintViolation, MissingPartition) as exc:
        raise SystemExit(f"{args.job} refused: {exc}") from exc
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
