"""Staging tables in the shared folder, which truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import set_if_unset
from holdfast.sources.files import OwnedFolder, join_path
from holdfast.sources.workspace import new_scratch_path

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, so that disk usage does not accumulate across a job's steps."""
    applied_keys = set_if_unset(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def write_new_parquet(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write Parquet to a path that must not exist yet and return a DataFrame that reads it back."""
    with releasing_shuffles(df.sparkSession):
        df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist_to_shared_folder(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder, where its files remain for downstream consumers."""
    return write_new_parquet(df, new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``persist_to_shared_folder`` that writes to a temporary folder, deleted on exit."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "steps"))
    try:
        yield lambda df: write_new_parquet(df, join_path(folder.path, uuid.uuid4().hex))
    finally:
        folder.remove()
