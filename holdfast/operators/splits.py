"""Train/test splits and cross-validation folds.

Assignments are based on a hash of the seed and the player's key, so they are deterministic across runs and task
retries, regardless of input order or partitioning.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import identifier, text
from holdfast.operators.lookups import join_lookup, materialize
from holdfast.operators.ordering import with_running_totals, with_row_number
from holdfast.operators.quantiles import values_at_ranks
from holdfast.schema import TEST, TRAIN

SEED = 42
TEST_FRACTION = 0.2


def filter_by_split(players_df: DataFrame, split: str) -> DataFrame:
    """Return the players whose ``source_file`` matches the given split, ``train`` or ``test``."""
    return players_df.filter(f"source_file = {text(split)}")


def draw(key: str, seed: int, salt: str) -> str:
    """Build a SQL expression that hashes the key to a pseudo-random bigint. Different salts give independent values."""
    return f"xxhash64({text(salt)}, {int(seed)}L, {identifier(key)})"


def _to_exact_fraction(test_fraction: float) -> Fraction:
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    return Fraction(str(test_fraction))


def _side(is_test: str) -> str:
    return f"if({is_test}, {text(TEST)}, {text(TRAIN)}) AS data_split"


def stable_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``data_split`` by hashing the key. Sizes are approximate, but assignments are stable as the table changes."""
    threshold = math.floor(_to_exact_fraction(test_fraction) * 2**64) - 2**63
    return df.selectExpr(
        "*", _side(f"{draw(key, seed, 'stable split')} < {threshold}L")
    )


def _allocate_test_quotas(df: DataFrame, by: str, test_fraction: Fraction) -> DataFrame:
    """Allocate test rows across strata by the largest remainder method, using exact integer arithmetic."""
    strata_df = materialize(df.groupBy(by).agg(F.expr("count(*) AS stratum_rows")))
    total_count = strata_df.selectExpr("sum(stratum_rows)").first()[0] or 0
    test_count = math.ceil(total_count * test_fraction)
    numerator = f"CAST(stratum_rows AS decimal(19, 0)) * {test_count}"
    base_quotas_df = materialize(
        strata_df.selectExpr(
            "*",
            f"{numerator} div {total_count} AS _floor",
            f"mod({numerator}, {total_count}) AS _rest",
        )
    )
    unallocated = test_count - (
        base_quotas_df.selectExpr("sum(_floor)").first()[0] or 0
    )
    ranked_df = with_row_number(base_quotas_df, [F.desc("_rest"), by])
    return materialize(
        ranked_df.selectExpr(
            identifier(by),
            "stratum_rows",
            f"_floor + int(place <= {unallocated}) AS _quota",
        )
    )


def stratified_split(
    df: DataFrame,
    key: str,
    by: str = "segment",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``stratum_rows`` and ``data_split``, allocating an exact number of test rows proportionally across strata.

    The rows with the lowest hashes in each stratum form the test set. Only the hash at the quota cutoff is needed, so
    the rows are never sorted or shuffled. ``key`` must be unique. Hashes of distinct integer keys never collide; for
    other types, the probability of a collision at the cutoff is the stratum size divided by 2**64.
    """
    quotas_df = _allocate_test_quotas(df, by, _to_exact_fraction(test_fraction))
    hashed_df = join_lookup(df, quotas_df, [by]).selectExpr(
        "*", f"{draw(key, seed, 'stratified split')} AS _draw"
    )
    cutoffs_df = values_at_ranks(
        hashed_df, ["_draw"], {"_last_test_draw": "_quota"}, by=[by, "_quota"]
    )
    joined_df = join_lookup(
        hashed_df, materialize(cutoffs_df.select(by, "_last_test_draw")), [by]
    )
    return joined_df.selectExpr(
        *map(identifier, df.columns), "stratum_rows", _side("_draw <= _last_test_draw")
    )


def stratified_folds(
    df: DataFrame, key: str, by: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign a 1-based ``fold`` round-robin in random order. Within a stratum, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")
    ranked_df = with_running_totals(
        df.selectExpr("*", f"{draw(key, seed, 'folds')} AS _draw"), [by, "_draw", key]
    )
    return ranked_df.selectExpr(
        *map(identifier, df.columns), f"int(mod(place - 1, {num_folds})) + 1 AS fold"
    )
