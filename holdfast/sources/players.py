"""Read labelled player data from any supported input layout, preserving extra columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.functions.feature_formulas import FORMULAS
from holdfast.functions.literals import identifier, is_in
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.tables import is_csv, publish, read_table
from holdfast.sources.workspace import new_scratch_path

SIDES = (schema.TRAIN, schema.TEST)

# Names of the train and test tables in a published dataset and in a folder of engineered features.
SPLIT_SETS = {split: f"{split}.csv" for split in SIDES}
FEATURE_TABLES = {split: f"{split}_features.csv" for split in SIDES}


def _infer_column_type(rows: DataFrame, name: str) -> str:
    """Return the first of ``bigint`` and ``double`` that every value of a string column casts to, or else ``string``.

    Failed casts are far more expensive than successful ones, so each task stops at its first failure.
    """
    values_df = rows.selectExpr(f"{identifier(name)} AS value").filter(
        "value IS NOT NULL"
    )
    valid_types = (
        dtype
        for dtype in ("bigint", "double")
        if values_df.filter(f"try_cast(value AS {dtype}) IS NULL").isEmpty()
    )
    return next(valid_types, "string")


def _materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize parsed CSV as Parquet, so that a job's repeated scans benefit from column pruning.

    Undeclared columns are cast to ``bigint``, or failing that ``double``, if all their values allow it.
    """
    spark = rows.sparkSession
    parquet_df = publish(rows, new_scratch_path(spark, "parsed"))
    untyped_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in schema.PLAYERS.names
    ]
    if not untyped_cols:
        return parquet_df
    inference_actions = (
        partial(_infer_column_type, parquet_df, name) for name in untyped_cols
    )
    dtypes = run_concurrently(
        spark, *inference_actions, at_once=spark.sparkContext.defaultParallelism
    )
    return parquet_df.withColumns(
        {
            name: F.col(identifier(name)).cast(dtype)
            for name, dtype in zip(untyped_cols, dtypes)
        }
    )


def _read(spark: SparkSession, multi_line: bool | None, path: str) -> DataFrame:
    """Read a player table and drop any stored feature columns, since features are always recomputed."""
    return read_table(
        spark, path, schema.SNAPSHOT, keep_others=True, multi_line=multi_line
    ).drop(*FORMULAS)


def read_labelled(
    spark: SparkSession, path: str, test_path: str | None = None
) -> DataFrame:
    """Read players from a table, a train/test pair, or a ``build_dataset`` or ``build_feature_tables`` output folder.

    Train and test tables are unioned, with ``source_file`` identifying each row's split. Raises ``ValueError`` if a
    table is missing a snapshot column or the two tables have different columns.
    """
    read = partial(_read, spark, None)
    for table_names in (FEATURE_TABLES, SPLIT_SETS):
        if test_path is None and files.contains(spark, path, table_names[schema.TRAIN]):
            path, test_path = (
                files.join_path(path, name) for name in table_names.values()
            )
            # Files written by this library are small enough for one task, so skip the scan for multiline records.
            read = partial(_read, spark, True)
    if test_path is None:
        players_df = read(path)
    else:
        split_dfs = run_concurrently(
            spark, partial(read, path), partial(read, test_path)
        )
        train_df, test_df = (
            df.withColumn("source_file", F.lit(split))
            for df, split in zip(split_dfs, SIDES)
        )
        if mismatched_cols := sorted(set(train_df.columns) ^ set(test_df.columns)):
            raise ValueError(
                f"only one of {path} and {test_path} has the columns {', '.join(mismatched_cols)}"
            )
        players_df = train_df.unionByName(test_df)
    return (
        _materialize_as_parquet(players_df)
        if is_csv(path) or is_csv(test_path or path)
        else players_df
    )


def read_players(
    spark: SparkSession, path: str, test_path: str | None = None
) -> DataFrame:
    """Like ``read_labelled``, but require every row to be in the train or test split. Extra columns come last."""
    players_df = read_labelled(spark, path, test_path)
    if "source_file" not in players_df.columns:
        raise ValueError(
            f"{path} lacks the column source_file; without it, give a train and a test table"
        )
    invalid_df = players_df.select("source_file").filter(
        f"source_file IS NULL OR NOT {is_in('source_file', SIDES)}"
    )
    if invalid_row := invalid_df.first():
        raise ValueError(
            f"source_file must be train or test, but {path} has {invalid_row.source_file!r}"
        )
    extra_cols = [
        name for name in players_df.columns if name not in schema.PLAYERS.names
    ]
    return players_df.selectExpr(*map(identifier, [*schema.PLAYERS.names, *extra_cols]))
