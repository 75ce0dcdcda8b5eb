"""Sample a corpus to match target token shares across several attributes at once.

Spark aggregates token counts by cell, which is a combination of one category per attribute. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), fits that contingency table to the targets, and each document is then
sampled with its cell's probability. Up to ``LOCAL_CELLS`` cells are raked on the driver and broadcast. Larger tables,
such as those with one source per web domain, are raked with salted joins and give the same result.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.joins import count_by_key, join_salted
from holdfast.llm.staging import scratch_tables, persist_to_shared_folder

LOCAL_CELLS = 1_000_000
SWEEPS, TOLERANCE = 2_000, 1e-10

# Bounds that keep weights finite when a target is infeasible or a category is empty.
_HEAVIEST, _FEWEST_TOKENS = 1e100, 1e-100


@dataclass(frozen=True)
class Margin:
    """Target token shares for one column. Null is treated as a regular value.

    With ``shares``, unlisted values split the remaining share in proportion to their size. Otherwise, each value's
    share is proportional to its size raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.shares and (
            min(self.shares.values()) < 0 or math.fsum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative or add up to more than 1"
            )

    def _named_share(self, value: Column) -> Column:
        cases = (
            F.when(value.eqNullSafe(name), float(share))
            for name, share in self.shares.items()
        )
        return F.coalesce(*cases, F.lit(None).cast("double"))

    def category(self) -> Column:
        """Build a row's category struct. Values not listed in explicit ``shares`` are nulled and ``is_remainder``."""
        value = F.col(self.column).cast("string")
        is_remainder = (
            F.lit(False) if self.shares is None else self._named_share(value).isNull()
        )
        return F.struct(
            F.when(~is_remainder, value).alias("value"),
            is_remainder.alias("is_remainder"),
        )

    def with_targets(self, categories: DataFrame, budget: float) -> DataFrame:
        """Add each category's ``target``, capped at ``available``, and redistribute any shortfall to the others."""
        available = F.col("available")
        if self.shares is None:
            share = available**self.exponent
        else:
            remaining_share = round(max(1 - math.fsum(self.shares.values()), 0.0), 9)
            share = F.when(F.col("is_remainder"), remaining_share).otherwise(
                self._named_share(F.col("value"))
            )
        tokens_per_share = 0.0
        while True:
            has_capacity = available > tokens_per_share * share
            capped_tokens, uncapped_share, next_cap = categories.agg(
                F.sum(F.when(has_capacity, 0).otherwise(available)),
                F.sum(F.when(has_capacity, share)),
                F.min(F.when(has_capacity, F.try_divide(available, share))),
            ).first()
            previous = tokens_per_share
            tokens_per_share = (
                (budget - capped_tokens) / uncapped_share if uncapped_share else 0.0
            )
            if tokens_per_share <= previous or tokens_per_share <= next_cap:
                return categories.withColumn(
                    "target",
                    F.least(available, max(previous, tokens_per_share) * share),
                )


class Mixture(NamedTuple):
    """The result of ``sample_mixture``.

    ``documents``: the input columns that were used, plus ``probability`` and ``selected``.

    ``margins``: available, target and expected token counts per category, which reveal any infeasible targets.
    """

    documents: DataFrame
    margins: DataFrame


def rake(
    tokens: np.ndarray,
    categories: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    sweeps: int = SWEEPS,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Compute each cell's sampling probability as a product of one factor per margin, capped at 1.

    Each sweep rescales the cells to every margin in turn. If the targets conflict, the last margin is matched most
    closely.
    """
    weights = np.ones(len(tokens))
    for _ in range(sweeps):
        prev_weights = weights
        for category, target in zip(categories, targets):
            expected = np.bincount(
                category, tokens * np.minimum(weights, 1), len(target)
            )
            weights = np.minimum(
                weights * (target / np.maximum(expected, _FEWEST_TOKENS))[category],
                _HEAVIEST,
            )
        if np.allclose(weights, prev_weights, rtol=tolerance, atol=0):
            break
    return np.minimum(weights, 1)


def _rake_in_memory(
    cells: DataFrame, targets: Mapping[str, DataFrame], sweeps: int, tolerance: float
) -> DataFrame:
    """Run ``rake`` on the driver. Only hashes and counts are collected, so the cell count bounds memory use."""
    table = cells.select("cell", "tokens", *targets).toArrow().sort_by("cell")
    target_tables = {
        key: rows.select(key, "target").toArrow().sort_by(key)
        for key, rows in targets.items()
    }
    categories = [
        np.searchsorted(rows[key].to_numpy(), table[key].to_numpy())
        for key, rows in target_tables.items()
    ]
    target_totals = [rows["target"].to_numpy() for rows in target_tables.values()]
    probabilities = rake(
        table["tokens"].to_numpy(), categories, target_totals, sweeps, tolerance
    )
    raked = pa.table({"cell": table["cell"].to_numpy(), "probability": probabilities})
    return cells.sparkSession.createDataFrame(raked)


def _rake_by_joins(
    cells: DataFrame, targets: Mapping[str, DataFrame], sweeps: int, tolerance: float
) -> DataFrame:
    """Run the ``rake`` algorithm with salted joins. Each sweep's scratch tables are deleted after the next sweep."""
    weights = cells.selectExpr("cell", "tokens", *targets, "1D AS weight")
    factor_sql = f"target / greatest(expected, {_FEWEST_TOKENS}D) AS factor"
    with ExitStack() as stack:
        for _ in range(sweeps):
            with stack.pop_all():
                store = stack.enter_context(scratch_tables(cells.sparkSession))
                weights = weights.withColumn("before", F.col("weight"))
                for key, margin_targets in targets.items():
                    expected = count_by_key(
                        weights, key, "sum(tokens * least(weight, 1)) AS expected"
                    )
                    factors = store(
                        expected.join(margin_targets, key).selectExpr(
                            key, "size", factor_sql
                        )
                    )
                    scaled = join_salted(weights, factors, key, spread_by="cell")
                    scaled = scaled.withColumn(
                        "weight", F.expr(f"least(weight * factor, {_HEAVIEST}D)")
                    )
                    weights = store(scaled.select(weights.columns))
            if weights.filter(
                F.expr("abs(weight - before)") > tolerance * F.col("before")
            ).isEmpty():
                break
        return persist_to_shared_folder(
            weights.selectExpr("cell", "least(weight, 1) AS probability")
        )


def _build_margin_report(
    column: str, key: str, targets: DataFrame, cells: DataFrame
) -> DataFrame:
    report = targets.join(
        cells.groupBy(key).agg(F.expr("sum(tokens * probability) AS expected")), key
    )
    return report.drop(key).select(F.lit(column).alias("column_name"), "*")


def sample_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    seed: int = 0,
    sweeps: int = SWEEPS,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Sample about ``token_share`` of a corpus's ``n_tokens``, matching the target shares in expectation.

    Columns may have any cardinality. Raking stops after ``sweeps`` iterations, or once no weight's relative change
    exceeds ``tolerance``. The input is scanned twice. Sampling hashes ``doc_id``, so it is deterministic across task
    retries and duplicate rows; duplicates count once per occurrence. Null or negative token counts are treated as 0,
    and categories with no tokens are never sampled.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs a margin, and a token share above 0 and at most 1"
        )
    columns = [margin.column for margin in margins]
    keys = {f"key{n}": margin for n, margin in enumerate(margins)}
    rows = documents.filter("doc_id IS NOT NULL").select(
        F.struct("doc_id", *columns, F.expr("greatest(n_tokens, 0) AS n_tokens")).alias(
            "document"
        ),
        *(margin.category().alias(f"{key}_category") for key, margin in keys.items()),
    )
    rows = rows.withColumns(
        {key: F.xxhash64(f"{key}_category") for key in keys}
    ).withColumn("cell", F.xxhash64(*keys))
    aggregates = F.expr("count(*) AS size"), F.expr(
        "double(sum(document.n_tokens)) AS tokens"
    )
    cells = persist_to_shared_folder(
        rows.groupBy(rows.drop("document").columns).agg(*aggregates)
    )
    cell_count, total_tokens = cells.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()

    targets = {}
    for key, margin in keys.items():
        categories = cells.groupBy(key, f"{key}_category").agg(
            F.expr("sum(tokens) AS available")
        )
        categories = categories.select(key, f"{key}_category.*", "available")
        targets[key] = margin.with_targets(categories, token_share * total_tokens)
    if cell_count <= LOCAL_CELLS:
        raked = _rake_in_memory(cells, targets, sweeps, tolerance)
        rows = rows.join(F.broadcast(raked), "cell")
    else:
        targets = {
            key: persist_to_shared_folder(margin_targets)
            for key, margin_targets in targets.items()
        }
        raked = _rake_by_joins(cells, targets, sweeps, tolerance)
        rows = join_salted(
            rows,
            persist_to_shared_folder(cells.select("cell", "size").join(raked, "cell")),
            "cell",
            "document.doc_id",
        )

    uniform_hash = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit("mixture"), F.lit(seed), "document.doc_id"), 11
        )
        / 2.0**53
    )
    reports = (
        _build_margin_report(
            margin.column, key, targets[key], cells.join(raked, "cell")
        )
        for key, margin in keys.items()
    )
    return Mixture(
        rows.select(
            "document.*",
            "probability",
            (uniform_hash < F.col("probability")).alias("selected"),
        ),
        reduce(DataFrame.union, reports),
    )
