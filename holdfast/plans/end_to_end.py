"""Resumable pipeline that runs all four stages in order, from raw account totals to scored requests."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.boosting import STANDARD_SETTINGS, BoostingSettings
from holdfast.models.scoring import ANSWER_SCHEMA
from holdfast.plans.dataset import build_dataset
from holdfast.plans.feature_tables import build_feature_tables
from holdfast.plans.scoring import PREDICTIONS, score_requests
from holdfast.plans.training import train_models
from holdfast.sources import files
from holdfast.sources.tables import read_table

STAGES = ("dataset", "features", "models", "scores")
COMPLETION_MARKER = "_finished.json"

_log = logging.getLogger(__name__)


def _run_stage(
    spark: SparkSession, folder: str, stage_func: Callable[[], Any], **stage_inputs: Any
) -> str:
    """Run a stage unless it has already completed with the same inputs, and return its build ID.

    The completion marker is cleared before the stage runs and written afterwards, so partial output is never treated
    as complete. A stage's inputs include the upstream build ID, so rerunning it invalidates all downstream stages.
    """
    marker_path = files.join_path(folder, COMPLETION_MARKER)
    marker = files.read_json_file(spark, marker_path)
    if marker.get("built_from") == stage_inputs:
        _log.info("keeping the finished stage in %s", folder)
        return marker["build"]
    files.write_json_file(spark, marker_path, {})
    stage_func()
    build_id = uuid.uuid4().hex
    files.write_json_file(
        spark, marker_path, {"build": build_id, "built_from": stage_inputs}
    )
    return build_id


def run_all_stages(
    spark: SparkSession,
    activity_path: str,
    requests_path: str,
    output_folder: str,
    snapshot_date: date,
    as_of: datetime | None = None,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Build the dataset, engineer features, train the models, score the requests and return the predictions."""
    dataset_folder, features_folder, models_folder, scores_folder = (
        files.join_path(output_folder, stage) for stage in STAGES
    )
    dataset_build_id = _run_stage(
        spark,
        dataset_folder,
        lambda: build_dataset(spark, activity_path, dataset_folder, snapshot_date),
        activity=files.fingerprint(spark, activity_path),
        snapshot_date=snapshot_date.isoformat(),
    )
    features_build_id = _run_stage(
        spark,
        features_folder,
        lambda: build_feature_tables(spark, dataset_folder, features_folder),
        dataset=dataset_build_id,
    )
    models_build_id = _run_stage(
        spark,
        models_folder,
        lambda: train_models(spark, features_folder, models_folder, settings=settings),
        features=features_build_id,
        settings=asdict(settings),
    )
    _run_stage(
        spark,
        scores_folder,
        lambda: score_requests(
            spark, requests_path, models_folder, scores_folder, as_of
        ),
        models=models_build_id,
        requests=files.fingerprint(spark, requests_path),
        as_of=as_of and as_of.isoformat(),
    )
    return read_table(
        spark,
        files.join_path(scores_folder, PREDICTIONS),
        f"request_id bigint, {ANSWER_SCHEMA}",
    )
