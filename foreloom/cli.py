"""Command-line interface to forecast from train and test panels, validate a prediction file, or run a job by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foreloom.models.forecast import (
    COMPACT_FORECAST,
    FULL_FORECAST,
    PAST_ONLY_FORECAST,
    run_forecast,
)
from foreloom.operators.submissions import check_prediction_file
from foreloom.plans import (
    evaluation,
    feature_tables,
    features,
    forecasting,
    maintenance,
    postprocessing,
    preparation,
    profiling,
    streams,
    training,
    trials,
)
from foreloom.plans.job import JOBS, Job
from foreloom.schema import HORIZONS
from foreloom.session import start_session
from foreloom.sources.prediction_files import PREDICTION_FILE_NAME
from foreloom.sources.tables import store_table
from foreloom.streaming.running import Pace

RECIPES = {
    "full": FULL_FORECAST,
    "compact": COMPACT_FORECAST,
    "past-only": PAST_ONLY_FORECAST,
}
JOB_MODULES = (
    preparation,
    profiling,
    features,
    feature_tables,
    training,
    forecasting,
    evaluation,
    postprocessing,
    maintenance,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return registered jobs by name, in ``JOB_MODULES`` order, followed by jobs from other imported modules."""
    core_jobs = {
        name: job
        for module in JOB_MODULES
        for name, job in JOBS.items()
        if job.__module__ == module.__name__
    }
    return core_jobs | JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        print(_describe_jobs(arguments.job))
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foreloom").setLevel(logging.INFO)
    return arguments.run(start_session(local_cores=arguments.local_cores), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foreloom", description="Multi-horizon forecasting on panel data."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    jobs = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=discover_jobs(), metavar="JOB")

    forecast = subparsers.add_parser(
        "forecast", help="train, forecast and write the prediction file"
    )
    forecast.add_argument("--train", required=True, help="Parquet panel with labels")
    forecast.add_argument("--test", required=True, help="Parquet panel to forecast")
    forecast.add_argument("--output", required=True, help="folder for the results")
    forecast.add_argument(
        "--file-name", default=PREDICTION_FILE_NAME, help="name of the prediction file"
    )
    forecast.add_argument(
        "--recipe",
        choices=RECIPES,
        default="full",
        help="only past-only never reads the future",
    )
    forecast.add_argument(
        "--horizons", type=int, nargs="+", default=HORIZONS, help="horizons to forecast"
    )
    forecast.add_argument(
        "--no-recency-weighting",
        action="store_true",
        help="weigh old and recent rows alike",
    )
    forecast.add_argument(
        "--quick", action="store_true", help="use small models and two seeds"
    )
    forecast.set_defaults(run=_forecast)

    check = subparsers.add_parser(
        "check", help="check a prediction file; exit with 1 if it has faults"
    )
    check.add_argument(
        "--predictions", required=True, help="CSV file, or folder of CSV parts"
    )
    check.add_argument(
        "--test", required=True, help="Parquet panel that the file should cover"
    )
    check.set_defaults(run=_check)

    run = subparsers.add_parser("run", help="run a job and store its result")
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from 'foreloom jobs'",
    )
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--output",
        required=True,
        help="folder for the result and anything else the job stores",
    )
    run.add_argument(
        "--quick",
        action="store_true",
        help="give a training job small models and two seeds",
    )
    run.add_argument(
        "--every",
        help="keep a streaming job running, with a batch at this interval, e.g. '1 minute'",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that a streaming job takes at once",
    )
    run.set_defaults(run=_run_job)
    return parser


def _describe_jobs(job_name: str | None) -> str:
    descriptions = {name: inspect.getdoc(job) for name, job in discover_jobs().items()}
    if job_name is not None:
        return descriptions[job_name]
    return "\n".join(
        f"{name:32}{text.splitlines()[0]}" for name, text in descriptions.items()
    )


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> int:
    recipe = replace(RECIPES[arguments.recipe], horizons=tuple(arguments.horizons))
    if arguments.no_recency_weighting:
        recipe = replace(recipe, recency_weighting=False)
    if arguments.quick:
        recipe = recipe.quick()
    forecast = run_forecast(
        spark,
        arguments.train,
        arguments.test,
        arguments.output,
        arguments.file_name,
        recipe,
    )
    forecast.report.orderBy(F.length("scope"), "scope").show(truncate=False)
    print(forecast.prediction_file)
    return 0


def _check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = check_prediction_file(
        arguments.predictions, spark.read.parquet(arguments.test)
    ).first()
    for name, value in result.asDict().items():
        print(f"{name}: {value}")
    return 0 if result.is_valid else 1


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.job]
    all_options = {
        "output_dir": arguments.output,
        "pace": Pace(arguments.files_per_batch, arguments.every),
    }
    job_options = {
        name: value
        for name, value in all_options.items()
        if name in inspect.signature(job).parameters
    }
    if arguments.quick:
        job = getattr(trials, arguments.job, job)
    store_table(
        job(spark, arguments.data, **job_options), f"{arguments.output}/result"
    ).show()
    return 0
