"""Range partitioning of scores into slices, so running totals do not need a window over an entire group.

Boundaries are sampled by selecting the distinct scores with low hash values. Slices therefore contain roughly equal
numbers of distinct scores, regardless of ties or skew. A row's slice depends only on its score, so it is
deterministic across tasks and retries.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from holdfast.operators.ordering import SLICE

SLICE_SCORES = 2**17
# Once this limit is reached, slices grow in size instead of in number.
MOST_SLICES = 2**18


def with_score_slice(df: DataFrame) -> DataFrame:
    """Add the ``SLICE`` column, which increases with ``score`` and is 0 for null scores.

    Finding the boundaries requires a scan, so checkpoint scores that are expensive to compute.
    """
    hashed_df = df.selectExpr("double(score) + 0 AS score").selectExpr(
        "score", "xxhash64(score) >>> 1 AS draw"
    )
    sampled_df = hashed_df.filter(
        f"draw <= {(2**63 - 1) // SLICE_SCORES}L AND abs(score) < double('inf')"
    ).distinct()
    boundaries = sorted(
        sampled_df.orderBy("draw").limit(MOST_SLICES).toArrow()["score"].to_pylist()
    )
    if not boundaries:
        return df.selectExpr("*", f"int(isnotnull(score)) AS {SLICE}")
    splits = [-math.inf, *boundaries, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="_bucket", handleInvalid="keep"
    ).transform(df)
    return bucketed_df.selectExpr(
        "* EXCEPT (_bucket)", f"coalesce(int(_bucket) + 1, 0) AS {SLICE}"
    )
