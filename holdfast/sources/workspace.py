"""Scratch space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import join_path, qualify_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_folder_lock = threading.Lock()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="holdfast-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder. If none is set, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(_get_local_temp_folder().name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so that downstream actions and retries all see the same rows."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache an expensive DataFrame while several outputs are written from it. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
