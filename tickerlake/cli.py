"""Command-line interface: `python -m tickerlake JOB DATA_DIR`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tickerlake.plans import (
    direction,
    directory,
    evaluation,
    forecasting,
    history,
    ingest,
    market,
    modeling,
    refresh,
    streams,
)
from tickerlake.reporting import log
from tickerlake.session import build_session
from tickerlake.sources.delimited import write_csv

_JOB_MODULES = (
    refresh,
    directory,
    ingest,
    history,
    modeling,
    market,
    forecasting,
    direction,
    evaluation,
    streams,
)
_PARSERS = {str: str, int: int, date: date.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in `plans` that takes `data_dir`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a CLI option for a parameter if its type is a supported scalar or sequence."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    is_sequence = get_origin(annotation) is Sequence
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if annotation is bool:
        action = argparse.BooleanOptionalAction
        subparser.add_argument(flag, action=action, default=default, help=help_text)
    elif parse := _PARSERS.get(get_args(annotation)[0] if is_sequence else annotation):
        nargs = "*" if is_sequence else None
        subparser.add_argument(
            flag, type=parse, nargs=nargs, default=default, help=help_text
        )


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerlake", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="export the result to a new folder"
        )
        for option in _get_job_options(job):
            if is_dataclass(option.annotation):
                for field in fields(option.annotation):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        vars(option.default)[field.name],
                    )
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, then show its result or export it to CSV."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    csv_dir = options.pop("csv")
    for option in _get_job_options(job):
        if is_dataclass(option.annotation):
            kwargs = {
                field.name: options.pop(field.name)
                for field in fields(option.annotation)
            }
            options[option.name] = option.annotation(**kwargs)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    result = job(build_session(), **options)
    if csv_dir:
        write_csv(result, csv_dir)
    else:
        result.show(truncate=40)
