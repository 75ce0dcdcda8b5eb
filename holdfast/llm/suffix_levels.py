"""Incremental corpus index built from levels of sparse suffix arrays (logarithmic method, Bentley and Saxe, 1980).

Each new batch is sorted into a suffix array and searched against every existing level for suffixes with equal prefixes.
It is then added as a new level, and levels with the same batch count are merged, like carries in a binary counter.
After n batches there are at most log2(n) + 1 levels, which also bounds the number of times a suffix is rewritten.

All arrays are co-partitioned into shards by prefix hash, so one task processes the same shard of every level. Levels
are deduplicated by prefix, which prevents frequent text from skewing shard sizes. The spans of suffixes with equal
prefixes are recorded as *matches*: every occurrence of a duplicate window is contained in a match.
"""

import math
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_binary_array, get_string_buffers, run_start_mask
from holdfast.llm.batches import select_text_bytes
from holdfast.llm.joins import count_by_key, join_salted
from holdfast.llm.staging import releasing_shuffles, persist_to_shared_folder
from holdfast.llm.suffix_sampling import SUFFIX_SCHEMA, prefix_depth, sample_suffixes
from holdfast.sources.files import (
    OwnedFolder,
    join_path,
    list_names,
    read_json_file,
    write_json_file,
)
from holdfast.sources.tables import create_local_dataframe

SUFFIXES_PER_SHARD = 250_000

_LOCATION_COLUMNS = ("doc_id", "start", "end")
_PART_SCHEMAS = {
    "level": "shard long, suffixes binary",
    "matches": "prefix_hash long, doc_id long, start long, end long",
}


def estimate_shard_count(corpus_bytes: int, window_length: int) -> int:
    """Estimate the shard count for a corpus size, assuming about three sampled suffixes per window length."""
    return max(1, math.ceil(3 * corpus_bytes / window_length / SUFFIXES_PER_SHARD))


def _pack(suffixes: np.ndarray) -> bytes:
    """Compress suffix records. Sorted prefixes compress well as is, while integers are byte-shuffled first."""
    location_bytes = (
        np.stack([suffixes[name] for name in _LOCATION_COLUMNS], axis=1)
        .view(np.uint8)
        .T
    )
    return zstandard.compress(
        suffixes["prefix"].tobytes() + location_bytes.tobytes(), 1
    )


def _unpack(packed: bytes, record_dtype: np.dtype) -> np.ndarray:
    data = zstandard.decompress(packed)
    prefixes = np.frombuffer(
        data, record_dtype["prefix"], len(data) // record_dtype.itemsize
    )
    location_bytes = np.frombuffer(data, np.uint8)[prefixes.nbytes :].reshape(
        8 * len(_LOCATION_COLUMNS), -1
    )
    return np.rec.fromarrays(
        [prefixes, *location_bytes.T.copy().view("<i8").T], record_dtype
    )


def _sort_suffix_records(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort records by prefix. NumPy's stable sort merges presorted runs in linear time."""
    return np.argsort(np.ascontiguousarray(suffixes["prefix"]), kind="stable")


def _match_and_merge_shard(
    depth: int, key: tuple[pa.Scalar], sampled: pa.Table, levels: pa.Table
) -> pa.Table:
    """Sort one shard of the batch, match it against that shard of each level, and merge in the ``is_due`` levels."""
    record_dtype = np.dtype(
        [("prefix", f"S{depth}"), *((name, "<i8") for name in _LOCATION_COLUMNS)]
    )
    first_rows = sampled.filter(sampled["is_first"])
    prefixes = get_string_buffers(first_rows["prefix"].combine_chunks())[0].view(
        record_dtype["prefix"]
    )
    suffixes = np.rec.fromarrays(
        [prefixes, *(first_rows[name].to_numpy() for name in _LOCATION_COLUMNS)],
        record_dtype,
    )
    suffixes = suffixes.take(_sort_suffix_records(suffixes))

    is_new = run_start_mask(suffixes["prefix"])
    is_unique = is_new & np.roll(is_new, -1)
    matched, to_merge = [], []
    for packed, should_merge in zip(levels["suffixes"], levels["is_due"].to_pylist()):
        level = _unpack(packed.as_py(), record_dtype)
        candidates = level.take(
            np.searchsorted(level["prefix"], suffixes["prefix"]), mode="clip"
        )
        is_match = candidates["prefix"] == suffixes["prefix"]
        matched.append(candidates[is_match & is_new])
        is_new = is_new & ~is_match
        is_unique = is_unique & ~is_match
        if should_merge:
            to_merge.append(level)

    matched, merged = np.concatenate([*matched, suffixes[~is_unique]]), np.concatenate(
        [*to_merge, suffixes[is_new]]
    )
    parts = [
        sampled.filter(sampled["is_shared"]).select(["prefix", *_LOCATION_COLUMNS]),
        pa.table(
            {
                "prefix": to_binary_array(matched["prefix"]),
                **{name: matched[name] for name in _LOCATION_COLUMNS},
            }
        ),
        pa.table(
            {
                "shard": [key[0].as_py()],
                "suffixes": [_pack(merged.take(_sort_suffix_records(merged)))],
            }
        )[: len(merged)],
    ]
    return pa.concat_tables(parts, promote_options="permissive")


class SuffixLevels:
    """A single-writer suffix index stored in a folder. A batch is committed once its manifest is written."""

    def __init__(self, spark: SparkSession, folder: str):
        """Open an existing index."""
        self._spark, self._folder = spark, folder
        self._own_levels: dict[str, OwnedFolder] = {}
        manifest_dir = join_path(folder, "manifests")
        manifests = (
            read_json_file(spark, join_path(manifest_dir, name))
            for name in reversed(list_names(spark, manifest_dir))
        )
        self._state = next(filter(None, manifests), None)
        if self._state is None:
            raise FileNotFoundError(f"{folder} holds no suffix index")

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, window_length: int, shards: int
    ) -> "SuffixLevels":
        """Create an index for duplicate substrings of ``window_length`` bytes.

        Choose ``shards`` by calling ``estimate_shard_count`` with the final corpus size.
        """
        if list_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        cls._save(
            spark,
            folder,
            {
                "length": window_length,
                "shards": shards,
                "last_id": None,
                "batches": [],
                "levels": {},
            },
        )
        return cls(spark, folder)

    @staticmethod
    def _save(spark: SparkSession, folder: str, state: dict) -> None:
        write_json_file(
            spark,
            join_path(folder, "manifests", f"{len(state['batches']):08}.json"),
            state,
        )

    @property
    def length(self) -> int:
        return self._state["length"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return list(self._state["levels"].values())

    def _read(self, part: str, batches: list[str]) -> DataFrame:
        paths = [join_path(self._folder, batch, f"part={part}") for batch in batches]
        schema = _PART_SCHEMAS[part]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], schema)
        )

    def _scan_and_merge(
        self, texts: DataFrame, levels_to_merge: list[str], retained_levels: list[str]
    ) -> DataFrame:
        # Each task routes only a few suffixes per prefix to that prefix's shard. The rest are already known matches.
        shard_expr = f"pmod(if(is_first, xxhash64(prefix), xxhash64(doc_id, start)), {self._state['shards']}) AS shard"
        # That selection depends on row order, so sort to keep it deterministic across task retries.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        sampled = sorted_texts.mapInArrow(
            partial(sample_suffixes, self.length), SUFFIX_SCHEMA
        ).selectExpr("*", shard_expr)
        levels = self._read("level", levels_to_merge).selectExpr("*", "true AS is_due")
        levels = levels.union(
            self._read("level", retained_levels).selectExpr("*", "false")
        )
        shard_results = (
            sampled.groupBy("shard")
            .cogroup(levels.groupBy("shard"))
            .applyInArrow(
                partial(_match_and_merge_shard, prefix_depth(self.length)),
                "prefix binary, doc_id long, start long, end long, shard long, suffixes binary",
            )
        )
        return shard_results.selectExpr(
            "* EXCEPT (prefix)",
            "if(isnull(prefix), NULL, xxhash64(prefix)) AS prefix_hash",
            "if(isnull(suffixes), 'matches', 'level') AS part",
        )

    def add(self, documents: DataFrame) -> None:
        """Index a batch whose ids are all greater than those already indexed. An empty batch is a no-op.

        Merged levels are deleted if this instance wrote them. Those from earlier runs remain but are no longer read.
        """
        texts = select_text_bytes(documents)
        state = self._state
        first_id, last_id = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
        if first_id is None:
            return
        if state["last_id"] is not None and first_id <= state["last_id"]:
            raise ValueError(
                f"the index already reaches doc_id {state['last_id']}, and the batch has {first_id}"
            )

        retained_levels = dict(state["levels"])
        levels_to_merge = []
        size = 1
        while size in retained_levels.values():
            levels_to_merge.append(retained_levels.popitem()[0])
            size *= 2
        name = f"batch-{uuid.uuid4().hex}"
        parts = {
            part: OwnedFolder(
                self._spark, join_path(self._folder, name, f"part={part}")
            )
            for part in _PART_SCHEMAS
        }
        with releasing_shuffles(self._spark):
            writer = self._scan_and_merge(
                texts, levels_to_merge, list(retained_levels)
            ).write
            writer.parquet(
                join_path(self._folder, name),
                mode="append",
                partitionBy="part",
                compression="zstd",
            )

        state = state | {
            "last_id": last_id,
            "batches": [*state["batches"], name],
            "levels": retained_levels | {name: size},
        }
        self._save(self._spark, self._folder, state)
        self._state, self._own_levels[name] = state, parts["level"]
        for merged_level in self._own_levels.keys() & levels_to_merge:
            self._own_levels.pop(merged_level).remove()

    def matches(self, min_doc_id: int | None = None) -> DataFrame:
        """Return the matches relevant to documents with an id of at least ``min_doc_id``.

        The columns are ``prefix_hash``, ``doc_id``, ``start`` and ``end``. Identical windows fall in spans with the
        same hash, and a span with a null hash is entirely duplicate text. The result may contain duplicate rows.
        """
        matches = self._read("matches", self._state["batches"])
        if min_doc_id is None:
            return matches
        recent = matches.filter(F.col("doc_id") >= min_doc_id)
        earlier = matches.filter(F.col("doc_id") < min_doc_id)
        prefix_counts = count_by_key(matches, "prefix_hash", "max(doc_id) AS last_id")
        recent_prefixes = persist_to_shared_folder(
            prefix_counts.filter(F.col("last_id") >= min_doc_id)
        )
        return recent.union(
            join_salted(
                earlier, recent_prefixes, "prefix_hash", "doc_id, start"
            ).select(recent.columns)
        )
