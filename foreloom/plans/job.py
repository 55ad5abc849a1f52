"""Job type definition and registry."""

from collections.abc import Callable
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession

Options = ParamSpec("Options")
Job = Callable[Concatenate[SparkSession, str, Options], DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job[Options]) -> Job[Options]:
    """Register a function as a CLI job."""
    JOBS[function.__name__] = function
    return function
