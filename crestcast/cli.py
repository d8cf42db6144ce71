"""Command-line interface: ``python -m crestcast JOB DATA_DIR [options]``.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from crestcast.errors import InputError
from crestcast.plans import (
    anomalies,
    evaluation,
    experiment,
    forecasts,
    ingestion,
    onboarding,
    preparation,
    profiles,
    quality,
    training,
)
from crestcast.session import build_session
from crestcast.streaming import jobs as streams

_JOB_MODULES = (
    onboarding,
    ingestion,
    preparation,
    quality,
    profiles,
    anomalies,
    training,
    experiment,
    forecasts,
    evaluation,
    streams,
)

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_JOB_MODULES)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="crestcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder that holds the job's input")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the result"
        )
        for param in _get_job_parameters(job):
            if is_dataclass(param.default):
                for field in fields(param.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run a job and return the exit code: 0 on success, 2 on invalid input."""
    cli_args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crestcast").setLevel(logging.INFO)
    job = jobs[cli_args["job"]]
    job_kwargs = {
        param.name: _resolve_argument(param, cli_args)
        for param in _get_job_parameters(job)
    }
    spark = build_session()
    try:
        result = job(spark, cli_args["data_dir"], **job_kwargs)
    except InputError as error:
        print(f"crestcast: {error}", file=sys.stderr)
        return 2
    if cli_args["save"]:
        result.write.parquet(cli_args["save"])
        result = spark.read.parquet(cli_args["save"])
    if cli_args["show"]:
        result.show(cli_args["show"], truncate=False)
    return 0


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    value_type = (get_args(annotation) or (annotation,))[0]
    is_list = get_origin(annotation) is tuple
    display_default = " ".join(map(str, default)) if is_list else default
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if is_list else None,
        default=default,
        help=None if default is None else f"default: {display_default}",
    )


def _resolve_argument(param: inspect.Parameter, cli_args: dict[str, Any]) -> Any:
    if is_dataclass(param.default):
        return replace(
            param.default, **{f.name: cli_args[f.name] for f in fields(param.default)}
        )
    return cli_args[param.name]
