"""Publish the train and test feature tables, along with the metadata required for training."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from holdfast import schema
from holdfast.functions.feature_formulas import (
    BUCKET_FEATURES,
    FORMULAS,
    INTEGER_FEATURES,
    MODEL_INPUTS,
)
from holdfast.operators import documents
from holdfast.operators.churn import LABEL_TOTALS, rates_from_totals
from holdfast.operators.features import engineer_features
from holdfast.operators.preparation import (
    approximate_medians,
    fill_missing_values,
    model_feature_names,
)
from holdfast.operators.splits import filter_by_split
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.players import FEATURE_TABLES, read_players
from holdfast.sources.tables import (
    create_local_dataframe,
    publish,
    read_document,
    read_table,
    spread,
    write_with_metrics,
    write_table,
)

METADATA_FILE = "feature_metadata.json"
LABEL_SHARES = "label_shares"
FILL_VALUES = "fill_values"
FILLED_INPUTS = "filled_inputs"

_log = logging.getLogger(__name__)


def _feature_type(name: str) -> DataType:
    if name in BUCKET_FEATURES:
        return StringType()
    return IntegerType() if name in INTEGER_FEATURES else DoubleType()


ENGINEERED_SCHEMA = StructType(
    schema.PLAYERS.fields
    + [StructField(name, _feature_type(name)) for name in FORMULAS]
)


def read_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the train and test feature tables. Columns outside ``ENGINEERED_SCHEMA`` are read as strings."""
    paths = (files.join_path(folder, name) for name in FEATURE_TABLES.values())
    train_df, test_df = (
        read_table(spark, path, ENGINEERED_SCHEMA, keep_others=True, multi_line=True)
        for path in paths
    )
    return train_df.unionByName(test_df)


def publish_metadata(
    players: DataFrame, output_folder: str, inputs: Sequence[str] = MODEL_INPUTS
) -> str:
    """Write the feature metadata, with churn rates from the train rows, and return its path."""
    path = files.join_path(output_folder, METADATA_FILE)
    write_table(
        documents.feature_metadata_document(
            filter_by_split(players, schema.TRAIN), inputs
        ),
        path,
    )
    return path


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``publish_metadata``, or a file with the same schema, such as one edited to select inputs."""
    return read_document(spark, path, documents.FEATURE_METADATA_SCHEMA)


def build_feature_tables(
    spark: SparkSession,
    players_path: str,
    output_folder: str,
    test_path: str | None = None,
) -> DataFrame:
    """Write the train and test feature tables as CSV, using per-split statistics, and return the label distribution.

    If ``test_path`` is given, ``players_path`` contains only the train rows. All rows and extra columns are preserved.
    Numeric extra columns, except the rule-based ``churn_probability``, are listed in the metadata as model inputs.
    """
    features_df = engineer_features(
        spread(read_players(spark, players_path, test_path)), by=["source_file"]
    )

    def write_split(split: str) -> list:
        path = files.join_path(output_folder, FEATURE_TABLES[split])
        metrics = write_with_metrics(
            filter_by_split(features_df, split), path, **LABEL_TOTALS
        )
        return [split, *(metrics[name] for name in LABEL_TOTALS)]

    split_totals = run_concurrently(
        spark, *(partial(write_split, split) for split in FEATURE_TABLES)
    )
    totals_df = create_local_dataframe(
        spark,
        split_totals,
        ", ".join(["source_file string", *(f"{name} long" for name in LABEL_TOTALS)]),
    )
    totals_df = totals_df.filter("player_count > 0")
    label_means_df = totals_df.selectExpr(
        "source_file",
        *(f"{name} / player_count AS {name}" for name in schema.LABELS.values()),
    )
    label_shares_df, _ = run_concurrently(
        spark,
        partial(
            publish,
            rates_from_totals(totals_df),
            files.join_path(output_folder, LABEL_SHARES),
        ),
        partial(
            publish_metadata,
            label_means_df,
            output_folder,
            model_feature_names(features_df),
        ),
    )
    _log.info(
        "wrote the feature tables, their metadata and their label shares to %s",
        output_folder,
    )
    return label_shares_df


def build_filled_inputs(
    spark: SparkSession, players_path: str, output_folder: str
) -> DataFrame:
    """Write the model inputs, imputing missing values with approximate medians per source file. Return the medians."""
    group_keys = ["source_file"]
    features_df = engineer_features(
        spread(read_players(spark, players_path)), group_keys
    )
    inputs_df = features_df.selectExpr("player_id", *group_keys, *MODEL_INPUTS)
    medians_df = publish(
        approximate_medians(inputs_df, MODEL_INPUTS, group_keys),
        files.join_path(output_folder, FILL_VALUES),
    )
    write_table(
        fill_missing_values(inputs_df, MODEL_INPUTS, medians_df, group_keys),
        files.join_path(output_folder, FILLED_INPUTS),
    )
    return medians_df
