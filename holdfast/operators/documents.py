"""Schemas, builders and flattening functions for the JSON documents that the jobs publish.

Each document is a single row. Its arrays and maps are bounded by the number of columns, features or horizons.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import text, string_array
from holdfast.functions.times import timestamp_literal
from holdfast.operators.importance import GROUP_KEYWORDS, matches_feature_group
from holdfast.schema import HORIZON_DAYS, LABELS, MAX_ACHIEVEMENTS, MAX_LEVEL

COLUMN_DESCRIPTIONS = {
    "player_id": "Identifies the player; no two rows share one",
    "registration_date": "The day on which the account was opened",
    "days_since_registration": "Age of the account, in whole days",
    "segment": "The kind of player; see the segment definitions",
    "total_playtime_hours": "Hours in the game over the life of the account",
    "session_frequency_per_week": "How many sessions the player starts in a usual week",
    "avg_session_duration_min": "How many minutes a usual session lasts",
    "total_spending_usd": "US dollars paid over the life of the account, less refunds",
    "days_since_last_login": "Whole days without a login; the churn labels follow from it",
    "achievement_count": f"Achievements won, out of {MAX_ACHIEVEMENTS}",
    "friend_count": "Size of the player's friend list",
    "chat_messages_sent": "Messages that the player has written in chat",
    "in_game_purchases_count": "How many times the player has bought something",
    "level_reached": f"The highest level so far, up to {MAX_LEVEL}",
    "churn_probability": "Rule-based churn score from 0 to 0.95; not a model output and never a model input",
    **{
        LABELS[horizon]: f"1 after {days} or more idle days, else 0"
        for horizon, days in HORIZON_DAYS.items()
    },
    "source_file": "Whether the row is for training or for testing",
}

SEGMENT_DEFINITIONS = {
    "Casual": "Plays now and then and seldom pays; about two players in five",
    "Regular": "Plays most weeks and sometimes pays; about a third of players",
    "Hardcore": "Plays a great deal and pays steadily; about one player in five",
    "Whale": "Plays a lot and pays far more than anyone else; about one player in twenty",
}

BUSINESS_METRICS = (
    "churners_saved",
    "value_saved",
    "total_retention_cost",
    "net_value",
    "roi_percent",
)
_QUALITY_METRICS = ("roc_auc", "f1_score", "precision", "recall")
_TRAINING_RATES = {
    f"target_{horizon}_churn_rate": label for horizon, label in LABELS.items()
}


def _double_fields(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


DICTIONARY_SCHEMA = """
    dataset_info struct<name string, rows bigint, created timestamp>,
    columns array<struct<name string, data_type string, description string>>,
    segment_definitions map<string, string>"""

FEATURE_METADATA_SCHEMA = f"""
    total_features int, feature_names array<string>, feature_groups map<string, array<string>>,
    {_double_fields(_TRAINING_RATES)}"""

# Value types of the ``horizons`` map in the per-run documents.
EVALUATION_TYPE = f"""
    struct<{_double_fields(_QUALITY_METRICS)}, confusion_matrix array<array<bigint>>,
           business_metrics struct<{_double_fields(BUSINESS_METRICS)}>>"""
IMPORTANCES_TYPE = "array<struct<feature string, importance double>>"


def _map_expr(entries: Mapping[str, str]) -> str:
    return (
        f"map({', '.join(f'{text(key)}, {value}' for key, value in entries.items())})"
    )


def _collect_by_horizon(df: DataFrame, value_expr: str) -> DataFrame:
    entries = f"array_sort(collect_list(struct(horizon, {value_expr})))"
    return df.groupBy("run_id").agg(F.expr(f"map_from_entries({entries}) AS horizons"))


def dictionary_document(
    df: DataFrame, name: str, row_count: int, created: datetime
) -> DataFrame:
    """Build a table's data dictionary: row count, creation time, column descriptions and segment definitions."""
    columns = ", ".join(
        f"struct({text(column)} AS name, {text(data_type)} AS data_type,"
        f" {text(COLUMN_DESCRIPTIONS.get(column, column.replace('_', ' ').capitalize()))} AS description)"
        for column, data_type in df.dtypes
    )
    segments = _map_expr(
        {
            segment: text(definition)
            for segment, definition in SEGMENT_DEFINITIONS.items()
        }
    )
    return df.sparkSession.sql("SELECT 1").selectExpr(
        f"struct({text(name)} AS name, {row_count}L AS rows, {timestamp_literal(created)} AS created) AS dataset_info",
        f"array({columns}) AS columns",
        f"{segments} AS segment_definitions",
    )


def dictionary_rows(document: DataFrame) -> DataFrame:
    """Flatten a data dictionary to one row per column."""
    return document.selectExpr(
        "dataset_info", "posexplode(columns) AS (position, entry)"
    ).selectExpr(
        "entry.name AS column_name",
        "position + 1 AS ordinal",
        "entry.data_type",
        "entry.description",
        "dataset_info.name AS dataset_name",
        "dataset_info.rows AS row_count",
        "dataset_info.created",
    )


def feature_metadata_document(
    train: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Build the feature metadata: ordered feature names, members of each keyword group and training churn rates."""
    names = string_array(feature_cols)
    groups = _map_expr(
        {
            group: f"filter({names}, name -> {matches_feature_group('name', group)})"
            for group in GROUP_KEYWORDS
        }
    )
    churn_rates = train.selectExpr(
        *(f"avg({label}) AS {name}" for name, label in _TRAINING_RATES.items())
    )
    return churn_rates.selectExpr(
        f"{len(feature_cols)} AS total_features",
        f"{names} AS feature_names",
        f"{groups} AS feature_groups",
        "*",
    )


def feature_metadata_rows(document: DataFrame) -> DataFrame:
    """Flatten the feature metadata to one row per feature, with its groups in alphabetical order."""
    groups = "map_keys(map_filter(feature_groups, (name, members) -> array_contains(members, feature)))"
    return document.selectExpr(
        "*", "posexplode(feature_names) AS (position, feature)"
    ).selectExpr(
        "feature",
        "position + 1 AS ordinal",
        f"array_join(array_sort({groups}), ',') AS group_names",
        "total_features",
        *_TRAINING_RATES,
    )


def evaluation_documents(evaluation: DataFrame) -> DataFrame:
    """Build one document per run from ``evaluation.evaluate`` output. Confusion matrix rows are the true classes."""
    report = f"""struct({", ".join(_QUALITY_METRICS)}, array(array(tn, fp), array(fn, tp)) AS confusion_matrix,
                        struct({", ".join(BUSINESS_METRICS)}) AS business_metrics)"""
    return _collect_by_horizon(evaluation, report)


def evaluation_rows(documents: DataFrame) -> DataFrame:
    """Flatten evaluation documents to one row per run and horizon."""
    matrix_indices = {"tn": "[0][0]", "fp": "[0][1]", "fn": "[1][0]", "tp": "[1][1]"}
    return documents.selectExpr(
        "run_id", "explode(horizons) AS (horizon, report)"
    ).selectExpr(
        "run_id",
        "horizon",
        *(f"report.{metric}" for metric in _QUALITY_METRICS),
        *(
            f"report.confusion_matrix{index} AS {name}"
            for name, index in matrix_indices.items()
        ),
        "report.business_metrics.*",
    )


def importance_documents(importances: DataFrame) -> DataFrame:
    """Build one document per run, listing each horizon's features by descending importance, then by name."""
    sort_expr = "array_sort(collect_list(struct(-importance, feature, importance)))"
    feature_lists = importances.groupBy("run_id", "horizon").agg(
        F.expr(
            f"transform({sort_expr}, e -> struct(e.feature AS feature, e.importance AS importance)) AS features"
        )
    )
    return _collect_by_horizon(feature_lists, "features")


def importance_rows(documents: DataFrame) -> DataFrame:
    """Flatten importance documents to one row per run, horizon and feature, with its rank in ``place``."""
    feature_lists = documents.selectExpr(
        "run_id", "explode(horizons) AS (horizon, features)"
    )
    return feature_lists.selectExpr(
        "run_id", "horizon", "posexplode(features) AS (position, entry)"
    ).selectExpr(
        "run_id",
        "horizon",
        "entry.feature",
        "position + 1 AS place",
        "entry.importance",
    )
