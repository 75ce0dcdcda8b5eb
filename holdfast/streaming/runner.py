"""Shared streaming utilities: trigger configuration, deduplication and output sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.ordering import get_latest_records
from holdfast.operators.upserts import KeyedTable
from holdfast.session import run_concurrently, set_if_unset
from holdfast.sources.files import join_path, exists
from holdfast.sources.tables import (
    create_local_dataframe,
    read_trusted_table,
    read_table_stream,
    write_table,
)
from holdfast.sources.workspace import reused

CHECKPOINT_FOLDER = "_progress"
MICRO_BATCH = "micro_batch"

# Deduplication state is unbounded, so keep it on disk in RocksDB and upload only the changelog for each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a second lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``interval``, the query processes the available files and stops; with one, such as ``"1 minute"``, it
    keeps polling for new files. ``bytes_per_core`` splits a backlog into micro-batches that scale with cluster size.
    """

    interval: str | None = None
    bytes_per_core: int = 256 * 1024**2

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the files under a path as a streaming DataFrame."""
        return read_table_stream(
            spark,
            path,
            schema,
            self.bytes_per_core * spark.sparkContext.defaultParallelism,
        )


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key across all micro-batches.

    Streaming ``dropDuplicates`` shuffles every duplicate to the one task that holds the key's state. To limit skew,
    each task first deduplicates within each Arrow batch, which reduces the rows for a hot key some thousandfold.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query. It copies the session config on startup, so state store settings are only set temporarily."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    temporary_keys = set_if_unset(spark, _STATE_STORE_SETTINGS)
    try:
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )
    finally:
        for key in temporary_keys:
            spark.conf.unset(key)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_folder: str,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Run a query until it terminates, stopping it if the caller is interrupted."""
    query = _start_query(
        spark, writer, join_path(output_folder, CHECKPOINT_FOLDER, name), trigger
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, output_folder: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table when the query ends."""
    spark = stream_df.sparkSession
    path = join_path(output_folder, name)
    _run_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        output_folder,
        name,
        trigger,
    )
    return read_trusted_table(spark, path, stream_df.schema.toNullable())


def split_into_tables(
    stream_df: DataFrame,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    output_folder: str,
    trigger: TriggerConfig,
) -> dict[str, DataFrame]:
    """Read a stream once, append each transform's output to the table of the same name, and return the tables.

    Each micro-batch is written to its own partition of each table. A batch replayed after a restart overwrites that
    partition, so no rows are lost or duplicated.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(name: str) -> None:
            write_table(
                transforms[name](batch_df),
                join_path(output_folder, name, f"{MICRO_BATCH}={batch_id}"),
            )

        with reused(batch_df):
            # Materialize the batch first: a single job must update the state store before the writes share its result.
            batch_df.count()
            run_concurrently(
                spark, *(partial(write_partition, name) for name in transforms)
            )

    def read_output(name: str) -> DataFrame:
        if exists(spark, join_path(output_folder, name)):
            return spark.read.parquet(join_path(output_folder, name)).drop(MICRO_BATCH)
        return transforms[name](create_local_dataframe(spark, [], stream_df.schema))

    _run_query(
        spark,
        stream_df.writeStream.foreachBatch(write_batch),
        output_folder,
        "-".join(transforms),
        trigger,
    )
    return {name: read_output(name) for name in transforms}


def upsert_into_table(
    stream_df: DataFrame,
    output_folder: str,
    name: str,
    keys: Sequence[str],
    version_cols: Sequence[str],
    trigger: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Upsert the highest-version row per key into a ``KeyedTable``, and return the table when the query ends.

    ``transform`` is applied to the latest records of each micro-batch before they are written. Upserts are
    idempotent: a batch replayed after a restart has the same versions and leaves the table unchanged.
    """
    spark = stream_df.sparkSession
    target_schema = transform(
        create_local_dataframe(spark, [], stream_df.schema)
    ).schema
    table = KeyedTable(
        spark, join_path(output_folder, name), target_schema, keys, version_cols
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(transform(get_latest_records(batch_df, keys, version_cols)))

    _run_query(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_folder,
        name,
        trigger,
    )
    table.clean_up()
    return table.read()
