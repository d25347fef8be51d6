"""Command-line interface: ``python -m roadworthy JOB DATA_DIR [options]``.

Each job is a subcommand, and its keyword-only parameters are exposed as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args

from roadworthy.catalogue import JOBS
from roadworthy.session import build_session
from roadworthy.sources.large_file import SplitConfig
from roadworthy.sources.registry import RateLimitConfig
from roadworthy.streaming.runner import TriggerConfig

_OPTION_DATACLASSES = (SplitConfig, RateLimitConfig, TriggerConfig)
_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}

# These options control what gets written or overwritten, so the CLI requires explicit values.
_REQUIRED_OPTIONS = {
    "folder": "the folder under which the job stores its tables and files",
    "shard": "the shard's number, from 0",
    "cutoff": "the day from which rows belong to the second load",
    "retain_from": "the day since which people who have left must have been looked up to stay in the log",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Rows contain personal data, so they are only printed with ``--show``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("roadworthy").setLevel(logging.INFO)
    job = JOBS[args.job]
    result_df = job(build_session(), args.data_dir, **build_job_kwargs(job, args))
    if args.output:
        result_df.write.parquet(args.output)
    if args.show:
        result_df.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadworthy", description="Check a roster against a licence registry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        writes_output = "folder" in inspect.signature(job).parameters
        output_group = subparser.add_mutually_exclusive_group(
            required=not writes_output
        )
        output_group.add_argument(
            "--output", help="a new folder to write the returned rows to, as Parquet"
        )
        output_group.add_argument(
            "--show", type=int, metavar="N", help="print the first N returned rows"
        )
        for parameter in _get_keyword_only_params(job):
            if parameter.annotation in _OPTION_DATACLASSES:
                for field in fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments, reconstructing config dataclasses from their individual options."""
    arg_values = vars(args)
    kwargs = {}
    for parameter in _get_keyword_only_params(job):
        if (config_cls := parameter.annotation) in _OPTION_DATACLASSES:
            kwargs[parameter.name] = config_cls(
                **{field.name: arg_values[field.name] for field in fields(config_cls)}
            )
        elif parameter.name in arg_values:
            kwargs[parameter.name] = arg_values[parameter.name]
    return kwargs


def _get_keyword_only_params(job: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return (
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a flag if the CLI supports the parameter's type. Other types, such as policies, require the Python API."""
    flag = f"--{name.replace('_', '-')}"
    value_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if name in _REQUIRED_OPTIONS:
        parser.add_argument(
            flag,
            type=_CONVERTERS[value_type],
            required=True,
            help=_REQUIRED_OPTIONS[name],
        )
    elif name == "run_date":
        parser.add_argument(
            flag,
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="default: today",
        )
    elif value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif value_type in _CONVERTERS:
        parser.add_argument(
            flag,
            type=_CONVERTERS[value_type],
            default=default,
            help="default: %(default)s",
        )
