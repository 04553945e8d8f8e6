"""Command-line interface with one subcommand per job, plus ``estimate`` for scoring a single request."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import create_report_df
from tierfit.operators.requests import score_by_consent
from tierfit.plans import (
    custom_tier,
    diagnostics,
    evaluation,
    exploration,
    features,
    index_tier,
    ingestion,
    learned_levels,
    selection,
    serving,
    shipping,
    splitting,
    study,
    training,
)
from tierfit.presets import QUESTIONNAIRE, TIERS
from tierfit.schema import REQUEST_FIELDS
from tierfit.session import build_session
from tierfit.sources.model_store import ModelStoreError, load_models
from tierfit.sources.tables import SchemaError
from tierfit.streaming import scoring, updating

_JOB_MODULES = (
    ingestion,
    exploration,
    features,
    splitting,
    training,
    custom_tier,
    index_tier,
    selection,
    evaluation,
    diagnostics,
    study,
    serving,
    shipping,
    learned_levels,
    scoring,
    updating,
)
_CLI_ANSWER_FIELDS = ("consent", "share_ranges", *REQUEST_FIELDS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the study's jobs."""
    parser = argparse.ArgumentParser(
        "tierfit", description="Life-expectancy models at three levels of disclosure."
    )
    run_command(parser, discover_jobs() | {"estimate": estimate}, argv)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by ``argv``, then show its first rows or write the full result as Parquet."""
    _add_commands(parser, jobs)
    arguments = vars(parser.parse_args(argv))
    job, master, output_path, num_rows = (
        arguments.pop(option) for option in ("job", "master", "save", "rows")
    )
    try:
        result_df = job(build_session(master), **arguments)
    except (ModelStoreError, SchemaError) as error:
        raise SystemExit(f"tierfit: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function that takes a SparkSession and returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def estimate(spark: SparkSession, store_dir: str, **answers: str | None) -> DataFrame:
    """Score a single request with the stored models, or report which answers are invalid."""
    schema = ", ".join(f"{field} string" for field in _CLI_ANSWER_FIELDS)
    request_df = create_report_df(
        spark, [dict.fromkeys(_CLI_ANSWER_FIELDS) | answers], schema
    )
    return score_by_consent(
        request_df, QUESTIONNAIRE, load_models(spark, store_dir, TIERS), keep=[]
    )


def _is_job(function: Callable) -> bool:
    if function.__name__.startswith("_"):
        return False
    hints = get_type_hints(function)
    return "spark" in hints and hints["return"] is DataFrame


def _add_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = job.__doc__.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--master", help="where Spark runs; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show (default 50)"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet instead"
        )


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required parameters as positional arguments and the rest as options."""
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.kind is parameter.VAR_KEYWORD:
            for field in _CLI_ANSWER_FIELDS:
                subparser.add_argument(_to_option_flag(field))
        elif parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            arg_type = (
                int
                if int in (hints[parameter.name], *get_args(hints[parameter.name]))
                else str
            )
            subparser.add_argument(
                _to_option_flag(parameter.name),
                type=arg_type,
                default=parameter.default,
            )


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
