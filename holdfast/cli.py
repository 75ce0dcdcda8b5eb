"""Command-line interface. Each job is a subcommand whose options are derived from the job's parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.feature_formulas import LEAKING_INPUTS
from holdfast.models.churn_models import ChurnModels
from holdfast.plans import (
    dataset,
    end_to_end,
    experiments,
    feature_tables,
    reports,
    scoring,
    snapshots,
    training,
)
from holdfast.queries.registry import all_queries
from holdfast.session import build_session
from holdfast.sources.files import join_path
from holdfast.sources.tables import publish
from holdfast.streaming import predictions, requests


def check_models(spark: SparkSession, model_folder: str) -> dict[str, Any]:
    """Load and summarize the saved models; fail with a list of any missing artifacts needed for scoring."""
    models = ChurnModels.load(spark, model_folder)
    return {
        "status": "healthy",
        "inputs": len(models.statistics.inputs),
        "training_rows": {
            horizon: counts._asdict() for horizon, counts in models.class_counts.items()
        },
        "settings": dataclasses.asdict(models.settings),
    }


def run_query(
    spark: SparkSession,
    query: str,
    data_folder: str,
    output_folder: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a predefined query on a folder of the standard tables, optionally saving the result under the query name."""
    result_df = all_queries()[query](spark, data_folder)
    return (
        publish(result_df, join_path(output_folder, f"{query}.{file_format}"))
        if output_folder
        else result_df
    )


JOBS: dict[str, Callable[..., Any]] = {
    "run": end_to_end.run_all_stages,
    "build-dataset": dataset.build_dataset,
    "build-features": feature_tables.build_feature_tables,
    "fill-inputs": feature_tables.build_filled_inputs,
    "train": training.train_models,
    "train-from-tables": training.train_from_tables,
    "cross-validate": experiments.cross_validate,
    "tune": experiments.tune,
    "check-models": check_models,
    "top-features": training.top_model_features,
    "describe-inputs": training.describe_inputs,
    "screen": scoring.screen_requests,
    "score": scoring.score_requests,
    "unpack-batches": scoring.unpack_batches,
    "score-batches": scoring.score_batches,
    "explore": reports.explore_players,
    "evaluate": reports.evaluate_runs,
    "compare-models": reports.compare_models,
    "analyze-features": reports.analyze_features,
    "export": snapshots.export_players,
    "ingest": snapshots.ingest_exports,
    "merge": snapshots.merge_exports,
    "refresh-risk": snapshots.refresh_risk,
    "stream-scores": requests.score_request_stream,
    "stream-request-quality": requests.track_request_quality,
    "stream-features": requests.track_current_features,
    "stream-latest-risk": predictions.track_latest_risk,
    "stream-hourly-risk": predictions.track_hourly_risk,
    "stream-actions": predictions.queue_actions,
    "stream-campaigns": predictions.track_campaign_metrics,
    "query": run_query,
}

# Maps each job parameter name to its CLI flag and argparse keyword arguments.
_OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "activity_path": ("--activity", {"help": "table of raw account totals"}),
    "players_path": (
        "--players",
        {"help": "table of labelled players, or a dataset or feature folder"},
    ),
    "train_path": ("--train", {"help": "table of labelled players to learn from"}),
    "test_path": ("--test", {"help": "table of labelled players to test on"}),
    "requests_path": ("--requests", {"help": "table of scoring requests"}),
    "batches_path": ("--batches", {"help": "table of raw batch calls"}),
    "lines_path": ("--lines", {"help": "table of raw export lines"}),
    "scores_path": ("--scores", {"help": "table of holdout scores"}),
    "evaluation_path": ("--evaluation", {"help": "saved evaluation reports"}),
    "importances_path": (
        "--importances",
        {"help": "table or saved documents of feature importances"},
    ),
    "metadata_path": (
        "--metadata",
        {"help": "feature metadata, if it is not inside --players"},
    ),
    "source": ("--source", {"help": "folder into which the stream's files arrive"}),
    "data_folder": ("--data", {"help": "folder of the standard tables"}),
    "model_folder": ("--models", {"help": "folder of the models"}),
    "statistics_folder": (
        "--statistics",
        {"help": "saved feature statistics, such as those inside a model folder"},
    ),
    "output_folder": ("--output", {"help": "folder to publish into"}),
    "report_folder": ("--output", {"help": "folder to publish into"}),
    "file_format": (
        "--format",
        {"choices": ["parquet", "csv", "json"], "help": "format of the saved result"},
    ),
    "snapshot_date": (
        "--snapshot-date",
        {"type": date.fromisoformat, "help": "the day that the input describes"},
    ),
    "as_of": (
        "--as-of",
        {
            "type": datetime.fromisoformat,
            "help": "time to put on the predictions; default now",
        },
    ),
    "exclude": (
        "--leak-free",
        {
            "action": "store_const",
            "const": LEAKING_INPUTS,
            "help": "leave out the inputs that give the labels away",
        },
    ),
    "run_id": (
        "--run-id",
        {"type": int, "help": "number that marks this run in its reports"},
    ),
    "folds": ("--folds", {"type": int, "help": "number of folds"}),
    "horizon": ("--horizon", {"help": "7day or 30day"}),
    "horizons": (
        "--horizons",
        {"nargs": "+", "help": "7day, 30day or both, which is the default"},
    ),
    "top": ("--top", {"type": int, "help": "number of features to list"}),
    "query": (
        "--name",
        {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
    ),
}


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add one option per field for a dataclass parameter, or a single option for any other parameter."""
    if dataclasses.is_dataclass(parameter.default):
        for field, value in dataclasses.asdict(parameter.default).items():
            arg_type = str if value is None else type(value)
            subparser.add_argument(
                f"--{field.replace('_', '-')}",
                type=arg_type,
                default=value,
                help="default %(default)s",
            )
    else:
        flag, kwargs = _OPTIONS[parameter.name]
        required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            flag,
            dest=parameter.name,
            required=required,
            default=parameter.default,
            **kwargs,
        )


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        return type(parameter.default)(
            **{field: options[field] for field in dataclasses.asdict(parameter.default)}
        )
    return options[parameter.name]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Player-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, print a preview of its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    job = JOBS[options["command"]]
    spark = SparkSession.getActiveSession() or build_session()
    try:
        results = job(
            spark,
            **{
                parameter.name: _resolve_argument(parameter, options)
                for parameter in _get_job_parameters(job)
            },
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    for result in results if isinstance(results, tuple) else [results]:
        if isinstance(result, DataFrame):
            result.show(50, truncate=40)
        else:
            print(json.dumps(result, indent=2))
    return 0
