"""Train the churn models and save them with their holdout evaluation reports."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.functions.literals import string_array
from holdfast.models.boosting import STANDARD_SETTINGS, BoostingSettings
from holdfast.models.churn_models import ChurnModels
from holdfast.operators.curves import roc_curve
from holdfast.operators.quantiles import summarize_columns
from holdfast.operators.splits import filter_by_split
from holdfast.plans import reports
from holdfast.plans.feature_tables import (
    METADATA_FILE,
    build_feature_tables,
    read_metadata,
)
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.players import read_players
from holdfast.sources.tables import (
    create_local_dataframe,
    publish,
    read_table,
    write_table,
)

HOLDOUT_SCORES = "holdout_scores"
ROC_POINTS = "roc_points"
FEATURES, MODELS = "features", "models"

_log = logging.getLogger(__name__)


def train_models(
    spark: SparkSession,
    players_path: str,
    model_folder: str,
    metadata_path: str | None = None,
    exclude: Sequence[str] = (),
    settings: BoostingSettings = STANDARD_SETTINGS,
    run_id: int = 1,
    horizons: Sequence[str] = schema.HORIZONS,
) -> DataFrame:
    """Fit a model per horizon on the training split and return one row of test metrics per horizon.

    Features are taken in order from the feature metadata, omitting those in ``exclude``. The metadata is read from
    ``players_path`` by default. The holdout scores, evaluation report, ROC points and feature importances are
    tagged with ``run_id`` and written to ``model_folder`` alongside the models.
    """
    players = read_players(spark, players_path)
    all_features = (
        read_metadata(
            spark, metadata_path or files.join_path(players_path, METADATA_FILE)
        )
        .first()
        .feature_names
    )
    feature_cols = [name for name in all_features if name not in exclude]
    _log.info(
        "training %d trees per horizon on %d inputs", settings.trees, len(feature_cols)
    )
    models = ChurnModels.fit(
        filter_by_split(players, schema.TRAIN), feature_cols, horizons, settings
    ).save(model_folder)

    run_id_expr = f"{int(run_id)}L AS run_id"
    holdout = models.holdout_scores(filter_by_split(players, schema.TEST)).selectExpr(
        run_id_expr, "*"
    )
    scores = publish(holdout, files.join_path(model_folder, HOLDOUT_SCORES))
    evaluation, *_ = run_concurrently(
        spark,
        partial(reports.publish_evaluation, scores, model_folder),
        partial(
            reports.publish_importances,
            models.importances().selectExpr(run_id_expr, "*"),
            model_folder,
        ),
        lambda: write_table(
            roc_curve(scores), files.join_path(model_folder, ROC_POINTS)
        ),
    )
    _log.info("saved the models and their reports to %s", model_folder)
    return _build_training_summary(spark, models, evaluation)


def train_from_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_folder: str,
    exclude: Sequence[str] = (),
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Build ``features/`` and ``models/`` from the given train and test tables and return the model metrics.

    Any numeric column outside the snapshot schema also becomes a feature, so it is required at scoring time.
    """
    feature_folder = files.join_path(output_folder, FEATURES)
    model_folder = files.join_path(output_folder, MODELS)
    build_feature_tables(spark, train_path, feature_folder, test_path)
    return train_models(
        spark, feature_folder, model_folder, exclude=exclude, settings=settings
    )


def read_holdout_scores(spark: SparkSession, model_folder: str) -> DataFrame:
    """Read the holdout scores saved with the models."""
    return read_table(
        spark, files.join_path(model_folder, HOLDOUT_SCORES), schema.HOLDOUT_SCORES
    )


def top_model_features(
    spark: SparkSession, model_folder: str, horizon: str, top: int = 30
) -> DataFrame:
    """The inputs that one horizon's saved model relies on most. An unknown horizon raises ``ValueError``."""
    return (
        ChurnModels.load(spark, model_folder, [horizon])
        .importances()
        .filter(f"place <= {top}")
        .orderBy("place")
    )


def describe_inputs(
    spark: SparkSession, players_path: str, model_folder: str
) -> DataFrame:
    """List each saved model's features with their position, importance and training-set mean absolute value.

    Each row also includes the train and test set sizes and the model's ROC AUC from its saved reports.
    """
    models = ChurnModels.load(spark, model_folder)
    feature_cols = models.statistics.inputs
    feature_matrix = models.statistics.model_inputs(
        filter_by_split(read_players(spark, players_path), schema.TRAIN)
    )
    feature_stats = summarize_columns(
        feature_matrix, feature_cols, mean_abs_value="avg(abs(value))"
    )
    metrics = _build_training_summary(
        spark,
        models,
        reports.read_evaluation(
            spark, files.join_path(model_folder, reports.EVALUATION)
        ),
    )
    summary = (
        models.importances()
        .join(feature_stats, F.expr("feature = column_name"))
        .join(metrics, "horizon")
    )
    ordinal_expr = (
        f"int(array_position({string_array(feature_cols)}, feature)) AS ordinal"
    )
    return summary.selectExpr(
        "horizon",
        "feature",
        ordinal_expr,
        "train_rows",
        "test_rows",
        "mean_abs_value",
        "importance",
        "roc_auc",
    )


def _build_training_summary(
    spark: SparkSession, models: ChurnModels, evaluation: DataFrame
) -> DataFrame:
    train_stats = create_local_dataframe(
        spark,
        [
            (horizon, sum(counts), counts.positive_weight)
            for horizon, counts in models.class_counts.items()
        ],
        "horizon string, train_rows bigint, positive_weight double",
    )
    count_cols = ["tn", "fp", "fn", "tp"]
    metric_cols = ["precision", "recall", "f1_score"]
    roi_cols = ["net_value", "roi_percent"]
    # The evaluation has one row per horizon, or none if the test set is empty.
    summary = train_stats.join(F.broadcast(evaluation), "horizon", "left").fillna(
        0, count_cols + metric_cols + roi_cols
    )
    size_exprs = [
        "train_rows",
        "tn + fp + fn + tp AS test_rows",
        "tp + fn AS test_churned",
        "positive_weight",
    ]
    return summary.selectExpr(
        "horizon", *size_exprs, *count_cols, *metric_cols, "roc_auc", *roi_cols
    )
