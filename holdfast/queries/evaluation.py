"""Evaluation metrics and campaign economics for holdout scores, logged predictions and the rule-based baseline."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.economics import DEFAULT_CAMPAIGN
from holdfast.operators import audits, calibration, curves, evaluation
from holdfast.operators.evaluation import MODEL_KEYS
from holdfast.operators.splits import filter_by_split
from holdfast.operators.statistics import FeatureStatistics
from holdfast.plans import reports
from holdfast.queries.catalog import SNAPSHOT_DATE, table, table_path
from holdfast.schema import LABELS, TRAIN
from holdfast.sources.files import join_path
from holdfast.sources.tables import spread
from holdfast.sources.workspace import checkpoint, new_scratch_path


def _read_valid_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    return evaluation.filter_valid_scores(table(spark, data_folder, "holdout_scores"))


def classification_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each holdout set."""
    return evaluation.with_quality(
        evaluation.confusion_counts(_read_valid_scores(spark, data_folder))
    )


def confusion_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each holdout set's confusion matrix, with actual classes as rows and predicted classes as columns."""
    return evaluation.label_confusion_matrix(
        evaluation.confusion_counts(_read_valid_scores(spark, data_folder))
    )


def campaign_economics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the cost and return of contacting all of each model's predicted churners."""
    economics = evaluation.with_economics(
        evaluation.confusion_counts(_read_valid_scores(spark, data_folder))
    )
    return economics.selectExpr(*MODEL_KEYS, *DEFAULT_CAMPAIGN.figures())


def roc_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the exact ROC curve for each holdout set, dropping redundant points."""
    return curves.roc_curve(_read_valid_scores(spark, data_folder))


def roc_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each holdout set."""
    return evaluation.roc_auc(_read_valid_scores(spark, data_folder))


def roc_auc_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Approximate the ROC AUC for each holdout set to within 0.005."""
    return evaluation.approximate_roc_auc(_read_valid_scores(spark, data_folder))


def precision_recall_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute precision and recall at each threshold, which is more informative than ROC for the rare 30-day class."""
    return curves.precision_recall_curve(_read_valid_scores(spark, data_folder))


def best_campaign_threshold(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the threshold that maximizes each model's campaign net value, and include the net value at the default."""
    return curves.best_campaign_threshold(_read_valid_scores(spark, data_folder))


def score_reliability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare predicted and observed churn by score band to assess probability calibration."""
    return evaluation.score_reliability(_read_valid_scores(spark, data_folder))


def calibrate_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a sigmoid that maps each model's scores to calibrated probabilities."""
    return calibration.fit_calibration(_read_valid_scores(spark, data_folder))


def calibrated_reliability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare predicted and observed churn by band after out-of-fold calibration to check if a sigmoid suffices."""
    return evaluation.score_reliability(
        calibration.cross_calibrate(_read_valid_scores(spark, data_folder))
    )


def evaluation_by_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute confusion counts, campaign net value and ROC AUC by model and player segment."""
    scores = evaluation.with_player_segment(
        _read_valid_scores(spark, data_folder), table(spark, data_folder, "players")
    )
    group_cols = [*MODEL_KEYS, "segment"]
    metrics = evaluation.evaluate(
        checkpoint(scores.select(*group_cols, "churned", "score")), group_cols
    )
    return metrics.selectExpr(
        *group_cols, "tn", "fp", "fn", "tp", "net_value", "roc_auc"
    )


def evaluation_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the nested JSON report for each run, then read it back and flatten it."""
    return reports.evaluate_runs(
        spark,
        table_path(data_folder, "holdout_scores"),
        new_scratch_path(spark, "evaluation"),
    )


def model_comparison_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare the metrics of each run's two horizons using its saved evaluation report."""
    report_folder = new_scratch_path(spark, "comparison")
    reports.evaluate_runs(
        spark, table_path(data_folder, "holdout_scores"), report_folder
    )
    return reports.compare_models(
        spark, join_path(report_folder, reports.EVALUATION), report_folder
    )


def heuristic_baseline_evaluation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate the rule-based churn score for each horizon."""
    return audits.heuristic_baseline(table(spark, data_folder, "player_activity"))


def backtest_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backtest predictions available a full horizon before the snapshot date against the snapshot labels."""
    prediction_log = table(spark, data_folder, "prediction_log")
    players = table(spark, data_folder, "players")
    return audits.backtest(prediction_log, players, SNAPSHOT_DATE)


def leakage_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC on the training set and flag suspected target leakage."""
    train_df = filter_by_split(table(spark, data_folder, "players"), TRAIN)
    statistics = FeatureStatistics.fit(train_df)
    feature_matrix = statistics.model_inputs(
        spread(train_df), keep=list(LABELS.values())
    )
    return audits.leakage_audit(feature_matrix, statistics.inputs)
