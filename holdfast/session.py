"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job compiles several hundred small classes and reuses many of them; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that the library's query plans rely on. These are runtime configs, so they can be applied to any session.
_SQL_SETTINGS = {
    # The JVM does not JIT-compile methods over 8000 bytes, and whole-stage codegen for all features is twice that.
    # With this limit Spark falls back to small generated methods, which run about three times as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value for duplicate keys in a JSON body. By default, duplicates make the whole body fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the library relies on. Called automatically by the readers in ``sources``."""
    set_if_unset(spark, _SQL_SETTINGS)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for the CLI. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def cache_capacity(spark: SparkSession) -> int:
    """Return the current executors' total storage memory in bytes, or the driver's if there are no executors."""
    memory_status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus()
    memory = dict(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(memory_status)
    )
    driver_address = (
        spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().hostPort()
    )
    return sum(
        sizes._1()
        for address, sizes in memory.items()
        if address != driver_address or len(memory) == 1
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent actions concurrently, at most ``at_once`` at a time if set, and return their results in order.

    Many steps are sequences of short Spark jobs that leave most of the cluster idle. The threads inherit the caller's
    job group, so cancelling the group cancels their jobs. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
