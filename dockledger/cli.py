"""Command-line interface: `python -m dockledger JOB DATA_DIR [options]`.

A job is any public function that takes `spark`, usually `data_dir`, and otherwise keyword-only
arguments, and that returns a DataFrame. Its keyword-only arguments become command-line options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import dockledger
from dockledger.session import build_session
from dockledger.sources.files import write_parquet

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "audits",
    "exports",
    "ingest",
    "loads",
    "marts",
    "models",
    "plans",
    "reports",
    "streaming",
)

# Option parsers by parameter type. Parameters of unsupported types keep their defaults.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def find_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (
        importlib.import_module(f"dockledger.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional_names = [
        p.name for p in signature.parameters.values() if p.kind is not p.KEYWORD_ONLY
    ]
    return (
        positional_names in (["spark"], ["spark", "data_dir"])
        and signature.return_annotation is DataFrame
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("dockledger", description=dockledger.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        if "data_dir" in parameters:
            subparser.add_argument("data_dir", help="the folder to read")
        for parameter in parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name != "output"
                and (option_kwargs := _build_option_kwargs(parameter))
            ):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **option_kwargs
                )
        subparser.add_argument("--output", help="the folder to write into")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict | None:
    annotation = parameter.annotation
    annotation = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Sequence:
        (element_type,) = get_args(annotation)
        option_kwargs = {"nargs": "*", "type": _ARGUMENT_PARSERS[element_type]}
    elif value_parser := _ARGUMENT_PARSERS.get(get_origin(annotation) or annotation):
        option_kwargs = {"type": value_parser}
    else:
        return None

    if parameter.default is parameter.empty:
        return {**option_kwargs, "required": True}
    if parameter.name in ("today", "as_of"):
        return {**option_kwargs, "help": "default: the local clock"}
    return {
        **option_kwargs,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def run(spark: SparkSession, job: Job, options: Mapping[str, object]) -> DataFrame:
    """Run a job with parsed options. If `output` is set and the job does not accept it, write the result there."""
    parameters = inspect.signature(job).parameters
    result = job(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )
    if options["output"] and "output" not in parameters:
        return write_parquet(result, f"{options['output']}/{job.__name__}")
    return result


class _ErrorCounter(logging.Handler):
    """Logging handler that counts non-fatal table and mart failures."""

    errors = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.errors += 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if any part of it failed."""
    jobs = find_jobs()
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("dockledger")
    error_counter = _ErrorCounter(logging.ERROR)
    logger.setLevel(logging.INFO)
    logger.addHandler(error_counter)
    try:
        result = run(
            SparkSession.getActiveSession() or build_session(),
            jobs[options.job],
            vars(options),
        )
        if options.show:
            result.show(options.show)
    finally:
        logger.removeHandler(error_counter)
    return 1 if error_counter.errors else 0
