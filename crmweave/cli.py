"""Run a job from the command line: ``python -m crmweave <job> --data FOLDER --output FOLDER``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession

from crmweave.jobs import Job, get_registered_jobs, writing_to
from crmweave.session import build_session
from crmweave.sources.selections import Selection
from crmweave.sources.tables import Output

_COMMON_PARAMETERS = ("spark", "data", "output")


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_selection(text: str) -> Selection:
    return text if text.isidentifier() else json.loads(text)


def _get_option_parser(annotation: Any) -> tuple[Callable[[str], Any], str]:
    """Return the argparse type converter and metavar for a type annotation."""
    allowed_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    if annotation == Selection | None:
        return _parse_selection, "JSON|TABLE"
    if datetime in allowed_types:
        return _parse_timestamp, "TIME"
    if str in allowed_types:
        return str, "TEXT"
    return json.loads, {int: "NUMBER", float: "NUMBER", bool: "true|false"}.get(
        annotation, "JSON"
    )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    } | {"as_of"}
    parser.add_argument(
        "--data",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="later ones shadow earlier ones",
    )
    parser.add_argument(
        "--output",
        required="output" in required,
        metavar="FOLDER",
        help="without it, this is a dry run",
    )
    for name, parameter in parameters.items():
        if name not in _COMMON_PARAMETERS:
            converter, metavar = _get_option_parser(parameter.annotation)
            default_text = json.dumps(parameter.default, default=str).replace("%", "%%")
            option_kwargs = (
                {"required": True}
                if name in required
                else {
                    "default": parameter.default,
                    "help": f"default: {default_text}",
                }
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                **option_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="crmweave", description="Jobs that keep a CRM mirror current and clean."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(get_registered_jobs().items()):
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and show the first rows of its result.

    If the job does not write its own tables, the result is written to ``--output``, when given.
    """
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    job = get_registered_jobs()[name]
    spark = spark or build_session(f"crmweave {name}")
    if "output" in inspect.signature(job).parameters:
        result = job(spark, output=output, **options)
    else:
        with writing_to(spark, output, name, options):
            result = job(spark, **options)
            if output is not None:
                result = Output(spark, output).write(name, result)
    result.show()
