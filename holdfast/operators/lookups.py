"""Join per-group aggregates back to their source rows.

Grouping columns such as segment usually have low cardinality, but they come from free text, so their cardinality is
checked at runtime.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.functions.literals import identifier
from holdfast.sources.tables import create_local_dataframe
from holdfast.sources.workspace import checkpoint

SMALL_ROWS = 10_000
SMALL_BYTES = 8 * 1024 * 1024
HOT_KEYS = 2_000
SAMPLED_SHARE = 0.01
# Keys with fewer sampled rows than this do not cause significant task skew.
HOT_SAMPLED_ROWS = 20


def materialize(df: DataFrame) -> DataFrame:
    """Materialize an aggregated DataFrame so that it is computed only once.

    A result within ``SMALL_ROWS`` and ``SMALL_BYTES`` becomes a local relation, and ``isLocal()`` tells downstream
    steps that it is safe to broadcast. Larger results remain distributed in their checkpoint. The size is measured
    on the executors, before any rows are collected to the driver.
    """
    if df.isLocal():
        return df
    observation = Observation()
    metrics = F.expr("count(*) AS rows"), F.expr(
        "coalesce(sum(octet_length(string(struct(*)))), 0) AS bytes"
    )
    checkpointed = checkpoint(df.observe(observation, *metrics))
    if (
        observation.get["rows"] <= SMALL_ROWS
        and observation.get["bytes"] <= SMALL_BYTES
    ):
        return df.sparkSession.createDataFrame(checkpointed.toArrow(), df.schema)
    return checkpointed


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    return F.broadcast(materialized) if materialized.isLocal() else materialized


def join_groups(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, consistent with how ``groupBy`` treats null keys."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for key, alias in key_aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``HOT_KEYS`` of the most frequent keys in a sample, with a broadcast hint if small enough."""
    sample_counts = (
        df.select(*keys)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
    )
    hot_keys = (
        sample_counts.filter(f"_rows >= {HOT_SAMPLED_ROWS}")
        .orderBy(F.desc("_rows"))
        .limit(HOT_KEYS)
    )
    return _broadcast_if_small(hot_keys.select(*keys))


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with few rows per key.

    Lookup rows for the keys from ``find_hot_keys`` are broadcast if small enough, which avoids shuffling the skewed
    rows. The choice of hot keys does not affect the result.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.isEmpty():
        return join_groups(df, lookup, keys, how)
    hot_lookup = _broadcast_if_small(join_groups(lookup, hot_keys, keys, "semi"))
    hot_joined = join_groups(
        join_groups(df, hot_keys, keys, "semi"), hot_lookup, keys, how
    )
    return hot_joined.unionByName(
        join_groups(join_groups(df, hot_keys, keys, "anti"), lookup, keys, how)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. Suits wide tables with few duplicates, where only keys and duplicate rows are shuffled."""
    duplicate_keys = materialize(
        df.groupBy(key).agg(F.expr("count(*) AS _rows")).filter("_rows > 1").select(key)
    )
    if not duplicate_keys.isLocal():
        return df.dropDuplicates([key])
    duplicate_rows, unique_rows = (
        join_groups(df, F.broadcast(duplicate_keys), [key], how)
        for how in ("semi", "anti")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates([key]))


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table from ``materialize``, using a broadcast join if it is small or a skew join otherwise."""
    if lookup.isLocal():
        return join_groups(df, F.broadcast(lookup), keys)
    return join_skewed(df, lookup, keys)


def fill_missing_keys(
    summary: DataFrame, keys: Mapping[str, Sequence[str]], zeros: Sequence[str] = ()
) -> DataFrame:
    """Return a row for every combination of key values. Added rows have 0 in the ``zeros`` columns and null elsewhere.

    The summary must have at most one row per combination, which bounds the broadcast size.
    """
    schema = ", ".join(f"{key} string" for key in keys)
    expected_keys = create_local_dataframe(
        summary.sparkSession, itertools.product(*keys.values()), schema
    )
    return expected_keys.join(F.broadcast(summary), list(keys), "left").fillna(
        0, list(zeros)
    )
