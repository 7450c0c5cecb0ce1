"""Run any job or report by name: ``python -m adtally <job> --source ... --target ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from adtally.catalogue import BATCH_JOBS, SERVING_JOBS, STREAMING_JOBS
from adtally.rules import Rules
from adtally.session import build_session
from adtally.sources.tables import WRITE_MODES, write_table
from adtally.streaming import read_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = options.pop("job")
    spark = build_session(f"adtally {job.__name__}")
    (_run_stream if job in STREAMING_JOBS else _run_batch)(spark, job, options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's keyword parameters."""
    parser = argparse.ArgumentParser(
        prog="adtally", description="Advertising delivery and revenue analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*BATCH_JOBS, *SERVING_JOBS, *STREAMING_JOBS):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    is_stream = job in STREAMING_JOBS
    if is_stream:
        parser.add_argument(
            "--landing",
            required=True,
            help="folder in which new files arrive under <table>/",
        )
    if "source" in parameters:
        is_required = parameters["source"].default is inspect.Parameter.empty
        parser.add_argument(
            "--source",
            required=is_required,
            help="folder of the input, or catalog:<database>",
        )
    parser.add_argument(
        "--target",
        required=is_stream or "target" in parameters,
        help="where to store the result",
    )
    if "mode" in parameters:
        parser.add_argument(
            "--mode", choices=WRITE_MODES, help=f"default: {parameters['mode'].default}"
        )
    if "rules" in parameters:
        parser.add_argument(
            "--rules",
            type=_read_rules,
            metavar="FILE",
            help="JSON object of the rules to change",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and name != "rules":
            option = f"--{name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                parser.add_argument(option, required=True)
            else:
                parser.add_argument(
                    option,
                    type=_value,
                    help=f"default: {json.dumps(parameter.default)}",
                )


def _value(text: str) -> Any:
    """Parse an option value as JSON or an ISO date, falling back to the raw string."""
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text


def _read_rules(path: str) -> Rules:
    try:
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return Rules(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_batch(spark: SparkSession, job: Callable, options: dict[str, Any]) -> None:
    """Run a batch job and show its result.

    Jobs with a ``target`` parameter write their own output. Other results are written here if a target is given.
    """
    report_target = (
        None
        if "target" in inspect.signature(job).parameters
        else options.pop("target", None)
    )
    result_df = job(spark, **options)
    (write_table(result_df, report_target) if report_target else result_df).show(
        truncate=40
    )


def _run_stream(spark: SparkSession, job: Callable, options: dict[str, Any]) -> None:
    landing_dir = options.pop("landing")
    streams = [
        read_stream(spark, f"{landing_dir}/{table}", table)
        for table in STREAMING_JOBS[job]
    ]
    job(*streams, **options).awaitTermination()
