"""Run one corpus job: ``python -m crmweave.llm <job> --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crmweave.jobs import writing_to
from crmweave.llm.queries import CORPUS_JOBS
from crmweave.session import build_session
from crmweave.sources.tables import Output


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its result to a table named after the job, and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="crmweave.llm", description="Jobs that prepare text for language models."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in CORPUS_JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data",
            nargs="+",
            required=True,
            metavar="FOLDER",
            help="later ones shadow earlier",
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="without it, this is a dry run"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = spark or build_session(f"crmweave {options.name}")
    with writing_to(spark, options.output, options.name, {"data": options.data}):
        result = Output(spark, options.output).write(
            options.name, options.job(spark, options.data)
        )
    result.show()


if __name__ == "__main__":
    main()
