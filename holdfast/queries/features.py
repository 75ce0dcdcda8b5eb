"""Feature engineering and model input preparation for snapshot players and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import feature_formulas as formulas
from holdfast.operators import documents, features, preparation
from holdfast.operators.splits import filter_by_split
from holdfast.operators.statistics import FeatureStatistics, compute_statistics_shift
from holdfast.operators.validation import passing
from holdfast.plans import feature_tables
from holdfast.queries.catalog import table, table_path
from holdfast.schema import LABELS, MEASURES, TEST, TRAIN
from holdfast.sources.tables import spread
from holdfast.sources.workspace import new_scratch_path


def engagement_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's engagement features, including play intensity, consistency and recency."""
    players = features.engagement_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.ENGAGEMENT_FORMULAS)


def spending_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's spending rates and tier."""
    players = features.spending_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.SPENDING_FORMULAS)


def social_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's social features, derived from friend and chat message counts."""
    players = features.social_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.SOCIAL_FORMULAS)


def progression_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's progression features, flagging the top quartile by leveling speed."""
    players = features.progression_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.PROGRESSION_FORMULAS)


def time_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's lifecycle stage, inactivity features and overdue login flag."""
    players = features.time_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.TIME_FORMULAS)


def behavioral_change_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return ratios that capture imbalances between a player's engagement, spending, playtime and progression."""
    players = features.behavioral_change_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.BEHAVIORAL_CHANGE_FORMULAS)


def risk_indicators(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's six risk flags, their sum and the resulting high-risk indicator."""
    players = features.risk_indicators(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.RISK_FORMULAS)


def segment_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's encoded segment and features relative to the segment averages."""
    players = features.segment_features(table(spark, data_folder, "players"))
    return players.selectExpr("player_id", *formulas.SEGMENT_FORMULAS)


def engineer_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the snapshot with all 39 features, using statistics computed over the full table."""
    return features.engineer_features(table(spark, data_folder, "players"))


def fast_progressor_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag the top quartile of players by leveling speed, using a single-pass approximate percentile."""
    players = features.approximate_fast_progressors(
        table(spark, data_folder, "players")
    )
    return players.selectExpr(
        "player_id", "leveling_speed", "speed_cutoff", "fast_progressor"
    )


def build_feature_tables(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the train and test feature tables to CSV using per-split statistics, and read them back."""
    output_dir = new_scratch_path(spark, "features")
    feature_tables.build_feature_tables(
        spark, table_path(data_folder, "players"), output_dir
    )
    return feature_tables.read_feature_tables(spark, output_dir)


def feature_metadata(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish feature metadata and return one row per model input, with its groups and the training churn rates."""
    path = feature_tables.publish_metadata(
        table(spark, data_folder, "players"), new_scratch_path(spark, "metadata")
    )
    return documents.feature_metadata_rows(feature_tables.read_metadata(spark, path))


def fit_training_statistics(spark: SparkSession, data_folder: str) -> FeatureStatistics:
    """Fit population statistics on the snapshot's training split."""
    return FeatureStatistics.fit(
        filter_by_split(table(spark, data_folder, "players"), TRAIN)
    )


def fit_feature_statistics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit, save and reload the training statistics, returning one row per segment."""
    statistics_dir = new_scratch_path(spark, "statistics")
    fit_training_statistics(spark, data_folder).save(statistics_dir)
    return FeatureStatistics.load(spark, statistics_dir).as_table()


def model_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's labels and 47 model inputs, using training statistics and filling nulls with 0."""
    passthrough_cols = ["player_id", "source_file", *LABELS.values()]
    return fit_training_statistics(spark, data_folder).model_inputs(
        table(spark, data_folder, "players"), passthrough_cols
    )


def serving_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the 47 model inputs for each valid request, derived exactly as in training."""
    valid_requests = passing(table(spark, data_folder, "score_requests")).selectExpr(
        "request_id", "segment", *MEASURES
    )
    statistics = fit_training_statistics(spark, data_folder).for_valid_requests()
    return statistics.model_inputs(valid_requests.distinct(), keep=["request_id"])


def impute_median(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the model inputs with nulls imputed using the exact median per source file."""
    group_cols = ["source_file"]
    features_df = features.engineer_features(
        spread(table(spark, data_folder, "players")), group_cols
    )
    inputs_df = features_df.selectExpr("player_id", *group_cols, *formulas.MODEL_INPUTS)
    return preparation.impute_median(inputs_df, formulas.MODEL_INPUTS, group_cols)


def impute_median_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute model inputs with approximate medians per source file, returning the medians and imputed value counts."""
    players_path = table_path(data_folder, "players")
    output_dir = new_scratch_path(spark, "filled")
    return feature_tables.build_filled_inputs(
        spark, players_path, output_dir
    ).withColumnRenamed("column_name", "feature")


def class_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return training row weights that balance the churned and active classes for each horizon."""
    return preparation.class_weights(
        filter_by_split(table(spark, data_folder, "players"), TRAIN)
    )


def frozen_statistics_shift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the change in test features when statistics are refitted instead of frozen from training."""
    players = table(spark, data_folder, "players")
    return compute_statistics_shift(
        filter_by_split(players, TRAIN), filter_by_split(players, TEST)
    )
