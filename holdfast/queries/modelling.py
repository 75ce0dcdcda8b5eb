"""Churn model training, scoring and diagnostics.

The two training queries always retrain. Queries that need saved models load the ones this application most
recently trained on the same files. If none exist, they first train models for the horizons they need.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.feature_formulas import LEAKING_INPUTS
from holdfast.models import diagnostics, forecast, linear
from holdfast.models.boosting import STANDARD_SETTINGS, BoostingSettings
from holdfast.models.churn_models import ChurnModels
from holdfast.operators.splits import filter_by_split
from holdfast.plans import (
    end_to_end,
    experiments,
    feature_tables,
    scoring,
    snapshots,
    training,
)
from holdfast.queries.catalog import (
    REPORTING_TIME,
    SNAPSHOT_DATE,
    table,
    table_path,
    with_actions_as_text,
)
from holdfast.schema import HORIZONS, TEST, TRAIN
from holdfast.sources import files
from holdfast.sources.tables import spread
from holdfast.sources.workspace import new_scratch_path, get_shared_folder


def _get_training_manifest_path(
    spark: SparkSession,
    data_folder: str,
    exclude: Sequence[str],
    settings: BoostingSettings,
    horizons: Sequence[str],
) -> str:
    """Return the path of the manifest that points to the latest models for this data and training configuration."""
    cache_key = files.fingerprint(
        spark,
        table_path(data_folder, "players"),
        tuple(exclude),
        settings,
        tuple(horizons),
    )
    return files.join_path(get_shared_folder(spark), f"models-{cache_key}.json")


def _train(
    spark: SparkSession,
    data_folder: str,
    exclude: Sequence[str],
    settings: BoostingSettings,
    horizons: Sequence[str] = HORIZONS,
) -> DataFrame:
    manifest_path = _get_training_manifest_path(
        spark, data_folder, exclude, settings, horizons
    )
    model_dir = new_scratch_path(spark, "models")
    players_path = table_path(data_folder, "players")
    metadata_path = feature_tables.publish_metadata(
        table(spark, data_folder, "players"), model_dir
    )
    summary = training.train_models(
        spark,
        players_path,
        model_dir,
        metadata_path,
        exclude,
        settings,
        horizons=horizons,
    )
    files.write_json_file(spark, manifest_path, {"folder": model_dir})
    return summary


def get_or_train_models(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
    exclude: Sequence[str] = (),
    horizons: Sequence[str] = HORIZONS,
) -> str:
    """Return a directory with models for at least these horizons, training them if none are cached.

    The models are trained on the snapshot without the excluded inputs.
    """
    for candidate_horizons in dict.fromkeys([tuple(HORIZONS), tuple(horizons)]):
        manifest_path = _get_training_manifest_path(
            spark, data_folder, exclude, settings, candidate_horizons
        )
        if manifest := files.read_json_file(spark, manifest_path):
            return manifest["folder"]
    _train(spark, data_folder, exclude, settings, horizons)
    return files.read_json_file(spark, manifest_path)["folder"]


def _load_leak_free_7day_model(
    spark: SparkSession, data_folder: str, settings: BoostingSettings
) -> ChurnModels:
    horizons = ["7day"]
    return ChurnModels.load(
        spark,
        get_or_train_models(spark, data_folder, settings, LEAKING_INPUTS, horizons),
        horizons,
    )


def _read_player_split(spark: SparkSession, data_folder: str, use: str) -> DataFrame:
    return filter_by_split(table(spark, data_folder, "players"), use)


def train_churn_models(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Train and save both models on all 47 inputs, and return their test metrics."""
    return _train(spark, data_folder, (), settings)


def predict_holdout(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return each test player's score and predicted class from the saved models."""
    models = ChurnModels.load(spark, get_or_train_models(spark, data_folder, settings))
    return models.holdout_scores(_read_player_split(spark, data_folder, TEST))


def model_feature_importance(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Rank all inputs by feature importance for each saved model."""
    return ChurnModels.load(
        spark, get_or_train_models(spark, data_folder, settings)
    ).importances()


def score_players(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return both churn probabilities, a risk level and retention actions for each valid request."""
    requests_path = table_path(data_folder, "score_requests")
    model_dir = get_or_train_models(spark, data_folder, settings)
    predictions = scoring.score_requests(
        spark,
        requests_path,
        model_dir,
        new_scratch_path(spark, "scores"),
        REPORTING_TIME,
    )
    return with_actions_as_text(predictions)


def score_request_batches(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return a prediction for each entry in the accepted batch requests."""
    batches_path = table_path(data_folder, "request_batches")
    model_dir = get_or_train_models(spark, data_folder, settings)
    predictions = scoring.score_batches(
        spark,
        batches_path,
        model_dir,
        new_scratch_path(spark, "responses"),
        REPORTING_TIME,
    )
    return with_actions_as_text(predictions)


def batch_responses(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Write a JSON response per accepted batch, then read back each prediction with its risk level summary."""
    batches_path = table_path(data_folder, "request_batches")
    output_dir = new_scratch_path(spark, "responses")
    scoring.score_batches(
        spark,
        batches_path,
        get_or_train_models(spark, data_folder, settings),
        output_dir,
        REPORTING_TIME,
    )
    return with_actions_as_text(scoring.read_responses(spark, output_dir))


def refresh_player_risk(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Refresh the player risk table from the daily exports and return it."""
    players_path = table_path(data_folder, "players")
    lines_path = table_path(data_folder, "snapshot_lines")
    model_dir = get_or_train_models(spark, data_folder, settings)
    output_dir = new_scratch_path(spark, "risk")
    return with_actions_as_text(
        snapshots.refresh_risk(
            spark, players_path, lines_path, model_dir, output_dir, SNAPSHOT_DATE
        )
    )


def end_to_end_churn_run(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Run the full pipeline: train models from the raw account totals, then score all valid requests."""
    activity_path = table_path(data_folder, "player_activity")
    requests_path = table_path(data_folder, "score_requests")
    output_dir = new_scratch_path(spark, "run")
    predictions = end_to_end.run_all_stages(
        spark,
        activity_path,
        requests_path,
        output_dir,
        SNAPSHOT_DATE,
        REPORTING_TIME,
        settings,
    )
    return with_actions_as_text(predictions)


def train_without_leakage(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Train and save both models without the inputs that cause target leakage, and return their test scores."""
    _train(spark, data_folder, LEAKING_INPUTS, settings)
    scores = training.read_holdout_scores(
        spark, get_or_train_models(spark, data_folder, settings, LEAKING_INPUTS)
    )
    return scores.select("player_id", "horizon", "churned", "score")


def boosting_loss_curve(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return the train and test loss of the leak-free 7-day model after each boosting iteration."""
    model = _load_leak_free_7day_model(spark, data_folder, settings)
    return diagnostics.loss_curve(model, spread(table(spark, data_folder, "players")))


def permutation_importance(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return the drop in the leak-free 7-day model's test ROC AUC when each input is permuted."""
    model = _load_leak_free_7day_model(spark, data_folder, settings)
    return diagnostics.permutation_importance(
        model, _read_player_split(spark, data_folder, TEST)
    )


def explain_player_risk(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return each measure's effect on each test player's leak-free 7-day score, relative to a typical value."""
    model = _load_leak_free_7day_model(spark, data_folder, settings)
    return diagnostics.explain_scores(
        model,
        _read_player_split(spark, data_folder, TRAIN),
        _read_player_split(spark, data_folder, TEST),
    )


def forecast_churn(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Forecast each test player's churn probability from their latest request as of a week before the snapshot."""
    players = table(spark, data_folder, "players")
    requests = table(spark, data_folder, "score_requests")
    return forecast.forecast_scores(players, requests, SNAPSHOT_DATE, settings=settings)


def cross_validate_model(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return the leak-free 7-day model's out-of-fold score for each player in the training split."""
    players_path = table_path(data_folder, "players")
    return experiments.cross_validate(
        spark, players_path, new_scratch_path(spark, "folds"), settings
    )


def tune_model_settings(
    spark: SparkSession,
    data_folder: str,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return the validation ROC AUC for each depth and learning rate, plus the test AUC of the best combination."""
    return experiments.tune(
        spark,
        table_path(data_folder, "players"),
        new_scratch_path(spark, "tuning"),
        settings,
    )


def logistic_baseline(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a logistic regression baseline for 7-day churn and return each measure's coefficient."""
    return linear.logistic_coefficients(_read_player_split(spark, data_folder, TRAIN))
