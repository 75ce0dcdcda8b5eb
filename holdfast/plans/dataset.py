"""Build the labelled dataset from raw account totals."""

import logging
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import schema
from holdfast.functions.literals import text
from holdfast.operators import documents
from holdfast.operators.accounts import labelled_players
from holdfast.operators.splits import stratified_split
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.players import SPLIT_SETS
from holdfast.sources.tables import read_trusted_table, write_counted, write_table

FULL_DATASET_FILE = "dataset.csv"
DATA_DICTIONARY_FILE = "data_dictionary.json"

_log = logging.getLogger(__name__)


def publish_dictionary(
    df: DataFrame,
    name: str,
    output_folder: str,
    created_at: datetime | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Write a table's data dictionary, then read it back and return it. Pass ``row_count`` to avoid a scan."""
    path = files.join_path(output_folder, DATA_DICTIONARY_FILE)
    row_count = df.count() if row_count is None else row_count
    write_table(
        documents.dictionary_document(
            df, name, row_count, created_at or datetime.now(UTC)
        ),
        path,
    )
    return read_trusted_table(df.sparkSession, path, documents.DICTIONARY_SCHEMA)


def build_dataset(
    spark: SparkSession, activity_path: str, output_folder: str, snapshot_date: date
) -> dict[str, int]:
    """Write the full, train and test sets as CSV, with a data dictionary, and return the row count of each set."""
    accounts_df = read_trusted_table(spark, activity_path, schema.PLAYER_ACTIVITY)
    full_df = labelled_players(accounts_df, snapshot_date).selectExpr(
        *schema.DATASET.names
    )
    split_df = labelled_players(
        stratified_split(accounts_df, "player_key"), snapshot_date
    )
    datasets = {FULL_DATASET_FILE: full_df}
    for split, name in SPLIT_SETS.items():
        datasets[name] = split_df.filter(f"data_split = {text(split)}").selectExpr(
            *schema.DATASET.names
        )

    counts = run_concurrently(
        spark,
        *(
            partial(write_counted, df, files.join_path(output_folder, name))
            for name, df in datasets.items()
        ),
    )
    if missing_files := [
        name
        for name in datasets
        if not files.exists(spark, files.join_path(output_folder, name))
    ]:
        raise FileNotFoundError(
            f"{', '.join(missing_files)} did not arrive in {output_folder}"
        )
    row_counts = dict(zip(datasets, counts, strict=True))
    publish_dictionary(
        full_df,
        "player churn dataset",
        output_folder,
        row_count=row_counts[FULL_DATASET_FILE],
    )
    _log.info(
        "wrote the dataset to %s, with these row counts: %s", output_folder, row_counts
    )
    return row_counts


def read_split_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the saved train and test sets, adding a ``data_split`` column to identify each."""
    train_df, test_df = (
        read_trusted_table(
            spark, files.join_path(folder, name), schema.DATASET
        ).selectExpr("*", f"{text(split)} AS data_split")
        for split, name in SPLIT_SETS.items()
    )
    return train_df.unionByName(test_df)
