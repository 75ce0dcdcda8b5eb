"""Find near-duplicate embeddings with p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

For unit vectors, cosine similarity maps directly to Euclidean distance. Each hash table quantises several random
Gaussian projections, so similar vectors often collide and distant ones rarely do. Exact duplicates are counted and
collapsed to one representative. Embeddings are shuffled only for vectors that share a bucket, and each candidate
pair's exact cosine similarity is computed once, in the first table where the pair collides.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import identifier
from holdfast.llm import tiles
from holdfast.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    splitmix64,
    local_connected_components,
)
from holdfast.llm.components import connected_components
from holdfast.llm.joins import count_by_key, join_salted, anti_join
from holdfast.llm.staging import Store, scratch_tables, persist_to_shared_folder
from holdfast.llm.tiles import map_pair_batches, deduplicate_candidate_pairs, map_tiles

# Bucket width, as a multiple of the Euclidean distance at the similarity threshold.
_RELATIVE_BUCKET_WIDTH = 5.0
# Target for the expected number of collisions with unrelated vectors, per vector and table.
_RANDOM_COLLISION_BUDGET = 0.05
_HASH_BATCH_ROWS = 1_024


def _collision_probability(relative_width: float) -> float:
    """Return the probability that two points collide in one projection, given bucket width divided by distance."""
    correction = (
        math.sqrt(2 / math.pi) / relative_width * -math.expm1(-(relative_width**2) / 2)
    )
    return math.erf(relative_width / math.sqrt(2)) - correction


@dataclass(frozen=True)
class StableHashing:
    """An LSH scheme with ``tables`` hash tables, each quantising ``projections`` projections into bins of ``width``."""

    width: float
    projections: int
    tables: int

    @classmethod
    def sized_for(
        cls, threshold: float, n_vectors: int, miss_probability: float
    ) -> "StableHashing":
        """Choose enough projections to separate orthogonal vectors and enough tables to find pairs at the threshold."""
        width = _RELATIVE_BUCKET_WIDTH * math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(_RELATIVE_BUCKET_WIDTH)
        p_far = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(_RANDOM_COLLISION_BUDGET / max(n_vectors, 1)) / math.log(p_far)
        )
        return cls(
            width,
            projections,
            math.ceil(math.log(miss_probability) / math.log1p(-(p_near**projections))),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table.

        Directions are sampled one dimension at a time, so trailing zero padding does not change the buckets.
        """
        rng = np.random.default_rng(0)
        total_projections = self.tables * self.projections
        shifts = rng.random(total_projections)
        directions = rng.standard_normal((unit_vectors.shape[1], total_projections))
        bins = (
            np.floor(unit_vectors @ directions / self.width + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        buckets = splitmix64(np.arange(1, self.tables + 1, dtype=np.uint64))
        for projection in np.split(bins, self.projections, axis=1):
            buckets = splitmix64(buckets + projection)
        return buckets


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each vector by a power of two so that squaring cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        False
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )


def _hash_vectors(lsh: StableHashing, rows: pa.RecordBatch) -> pa.RecordBatch:
    matrix = _to_scaled_matrix(rows["embedding"])
    is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    rows = rows.filter(is_valid)
    matrix = matrix[is_valid]
    buckets = lsh.buckets(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    contents = zip(rows["scope"].to_pylist(), rows["embedding"].to_numpy(False))
    fingerprints = [
        hashlib.blake2b(scope + vector.tobytes(), digest_size=16).digest()
        for scope, vector in contents
    ]
    return (
        rows.append_column("fingerprint", pa.array(fingerprints, pa.binary()))
        .append_column(
            "buckets",
            to_list_array(
                buckets.view(np.int64).ravel(), lsh.tables * np.arange(len(rows) + 1)
            ),
        )
        .append_column("short_buckets", to_binary_array(buckets.astype(np.uint32)))
    )


def _compare_vectors(
    threshold: float, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Verify candidate pairs and return each linked vector's link count and the minimum id in its local component."""
    ids, table_ids, copies = (
        rows[name].to_numpy() for name in ("vec_id", "hash_table", "copies")
    )
    scope = rows["scope"].dictionary_encode().indices.to_numpy()
    matrix = _to_scaled_matrix(rows["embedding"])
    bucket_keys = get_string_buffers(rows["short_buckets"])[0].view(np.uint32)
    norms = np.linalg.norm(matrix, axis=1)

    def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (scope[a] == scope[b]) & (
            np.vecdot(matrix[a], matrix[b]) / (norms[a] * norms[b]) >= threshold
        )

    left, right = deduplicate_candidate_pairs(
        bucket_keys.reshape(len(rows), -1), table_ids, left, right
    )
    is_edge = map_pair_batches(is_similar, left, right, 1 + 2**19 // matrix.shape[1])
    left, right = left[is_edge], right[is_edge]
    nodes, component_ids = local_connected_components(ids[left], ids[right])
    degrees = np.bincount(
        np.searchsorted(nodes, ids[np.append(left, right)]),
        copies[np.append(right, left)],
    )
    return pa.record_batch(
        {"vec_id": nodes, "linked_id": component_ids, "links": degrees.astype(np.int64)}
    )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, store: Store
) -> DataFrame:
    members = vectors.selectExpr(
        "vec_id", "scope", "posexplode(buckets) AS (hash_table, bucket)"
    )
    members = members.selectExpr(
        "vec_id", "hash_table", "xxhash64(scope, bucket) AS bucket"
    )
    candidate_buckets = store(count_by_key(members, "bucket").filter("size > 1"))
    blocks = join_salted(
        members, candidate_buckets, "bucket", spread_by="vec_id"
    ).selectExpr(
        *members.columns,
        f"ceil(size / {tiles.BLOCK_ROWS}) AS reach",
        "pmod(xxhash64(vec_id), reach) AS block",
    )
    candidates = blocks.join(vectors.drop("buckets"), "vec_id")
    return store(
        map_tiles(
            candidates,
            partial(_compare_vectors, threshold),
            "vec_id long, linked_id long, links long",
        )
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_probability: float = 1e-7,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (its component's minimum id) and ``kept``.

    Two ``embedding`` values are linked if their cosine similarity is at least ``threshold``, they have the same
    dimension, and their ``within`` column, if given, is equal and not null. A pair exactly at the threshold is missed
    with probability ``miss_probability``, and more similar pairs far less often. Vectors that are null, empty or zero,
    or contain a null or non-finite element, are never linked. Duplicate rows count as one vector.

    Counting every link takes quadratic time in the size of a group of distinct near-duplicates. This work is
    distributed across tiles.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    within_sql = f"string({identifier(within)})" if within else "''"
    rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"binary(array_size(embedding) || ' ' || {within_sql}) AS scope",
        "embedding",
    )
    comparable = rows.filter("scope IS NOT NULL")
    max_scope_size = (
        count_by_key(comparable, "scope").agg(F.max("size")).first()[0] or 0
    )
    lsh = StableHashing.sized_for(threshold, max_scope_size, miss_probability)

    with scratch_tables(embeddings.sparkSession) as store:
        hashed = comparable.dropDuplicates(["vec_id"]).mapInArrow(
            lambda batches: (
                _hash_vectors(lsh, batch[start : start + _HASH_BATCH_ROWS])
                for batch in batches
                for start in range(0, len(batch), _HASH_BATCH_ROWS)
            ),
            f"{rows.schema.toDDL()}, fingerprint binary, buckets array<long>, short_buckets binary",
        )
        hashed = store(hashed)
        fingerprints = hashed.select("fingerprint", "vec_id")
        dup_groups = store(
            count_by_key(fingerprints, "fingerprint", "min(vec_id) AS first_id").filter(
                "size > 1"
            )
        )
        exact_dups = store(
            join_salted(
                fingerprints, dup_groups, "fingerprint", spread_by="vec_id"
            ).drop("fingerprint")
        )
        deduped = anti_join(
            hashed, exact_dups.filter("vec_id != first_id"), "vec_id"
        ).join(exact_dups, "vec_id", "left")
        deduped = deduped.selectExpr(
            "* EXCEPT (fingerprint, first_id, size)", "coalesce(size, 1) AS copies"
        )

        edges = _find_similarity_edges(deduped, threshold, store)
        components = connected_components(
            edges.drop("links").union(exact_dups.drop("size")), store
        )
        degrees = edges.groupBy(F.col("vec_id").alias("first_id")).agg(
            F.expr("sum(links) AS links")
        )
        all_vectors = (
            rows.select("vec_id").distinct().join(exact_dups, "vec_id", "left")
        )
        all_vectors = all_vectors.join(
            components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
        )
        degrees = store(
            degrees.join(dup_groups.drop("fingerprint"), "first_id", "full").fillna(
                {"links": 0, "size": 1}
            )
        )
        all_vectors = all_vectors.selectExpr(
            "vec_id", "coalesce(first_id, vec_id) AS first_id", "component_id"
        )
        return persist_to_shared_folder(
            join_salted(all_vectors, degrees, "first_id", "vec_id", "left").selectExpr(
                "vec_id",
                "coalesce(links + size - 1, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "isnull(component_id) AS kept",
            )
        )
