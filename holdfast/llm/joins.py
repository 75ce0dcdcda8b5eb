"""Join helpers for skewed keys and tables too large to broadcast."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 5_000
ROWS_PER_SALT = 128
# Each hot key uses the smallest sufficient salt count, falling back to the largest.
SALT_COUNTS = (8, 64, 512, 8_192)
BROADCAST_IDS = 1_000_000


def count_by_key(df: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Return one row per key, with its row count as ``size`` and any additional SQL aggregates."""
    return df.groupBy(key).agg(F.expr("count(*) AS size"), *map(F.expr, aggregates))


def join_salted(
    df: DataFrame, key_counts: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a persisted ``count_by_key`` result, salting hot keys to reduce skew.

    Rows of the ``HOT_KEYS`` most frequent keys are distributed across tasks by a hash of ``spread_by``. Only hashes of
    those keys are collected to the driver, and no other key can account for more than ``1 / HOT_KEYS`` of the rows.
    """
    hot_keys = (
        key_counts.filter(f"size > {ROWS_PER_SALT}")
        .selectExpr(f"xxhash64({key})", "size")
        .orderBy(F.desc("size"))
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, size in hot_keys.take(HOT_KEYS):
        salt_count = next(
            (count for count in SALT_COUNTS if count * ROWS_PER_SALT >= size),
            SALT_COUNTS[-1],
        )
        hashes_by_salt_count[salt_count].append(f"{key_hash}L")
    cases = (
        f"WHEN xxhash64({key}) IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    salt_count = f"CASE {' '.join(cases)} ELSE 1 END" if hashes_by_salt_count else "1"
    salted = df.withColumn("_salt", F.expr(f"pmod(hash({spread_by}), {salt_count})"))
    replicated = key_counts.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count} - 1))")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def anti_join(df: DataFrame, excluded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows of ``df`` whose key is neither null nor in the persisted ``excluded`` table, with all columns.

    Up to ``BROADCAST_IDS`` excluded ids are broadcast to avoid shuffling ``df``. Larger sets use a regular join.
    """
    ids = excluded.select(key)
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return (
        df.alias("rows")
        .join(ids.alias("ids"), F.expr(f"rows.{key} = ids.{key}"), "anti")
        .dropna(subset=key)
    )
