"""What all jobs share: the catalogue, the clock and the guard on output folders."""

import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crmweave.sources.runs import reserve_output, mark_complete
from crmweave.sources.storage import Folder, PathLike
from crmweave.sources.tables import normalize_data_paths

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

# Jobs never read the clock, so that a retry or a rerun gives the same tables. They take the
# time as ``as_of``; the command line insists on it, and this is what a call without it uses.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

_JOB_REGISTRY: dict[str, Job] = {}


@contextmanager
def writing_to(
    spark: SparkSession,
    output: PathLike | None,
    name: str,
    settings: dict[str, Any],
    data_may_grow: bool = False,
) -> Iterator[None]:
    """Claim an output folder, if there is one, for a run of a job, and release it if the run succeeds."""
    if output is not None:
        reserve_output(
            Folder(spark, output),
            settings | {"job": name, "data": normalize_data_paths(settings["data"])},
            data_may_grow,
        )
    yield
    if output is not None:
        mark_complete(Folder(spark, output))


def job(function: Job, data_may_grow: bool = False) -> Job:
    """List a function as a job, and tie its ``output`` folder to one set of arguments."""
    signature = inspect.signature(function)

    @wraps(function)
    def run(*args: Any, **kwargs: Any) -> DataFrame:
        call = signature.bind(*args, **kwargs)
        if (
            call.arguments.get("output")
            and "as_of" in signature.parameters
            and "as_of" not in call.arguments
        ):
            logger.warning(
                "%s was given no as_of, so it stamps what it writes with %s",
                function.__name__,
                DEFAULT_AS_OF,
            )
        call.apply_defaults()
        settings = dict(call.arguments)
        spark = settings.pop("spark")
        output = settings.pop("output", None)
        with writing_to(spark, output, function.__name__, settings, data_may_grow):
            return function(*args, **kwargs)

    _JOB_REGISTRY[function.__name__] = run
    return run


def upserting_stream(function: Job) -> Job:
    """A ``job`` that takes no harm from seeing a row again, and so may be resumed with further data folders."""
    return job(function, data_may_grow=True)


def get_registered_jobs() -> dict[str, Job]:
    """All jobs by name."""
    for package in map(
        importlib.import_module, ("crmweave.plans", "crmweave.streaming")
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_JOB_REGISTRY)
