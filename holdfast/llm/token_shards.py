"""Storage for a tokenized corpus as wavelet matrices, with one compressed file per shard.

``shards/`` holds single-row, Zstandard-compressed Parquet files containing the bit planes, their rank directories, and
the shard's document ids and lengths. ``manifest/`` records each shard's offset in the global token stream. Shards are
written through Spark's commit protocol, so task retries do not create duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from holdfast.llm.batches import Batches, iter_text_chunks, select_text_bytes
from holdfast.llm.staging import write_new_parquet
from holdfast.llm.tokenization import TextEncoder, WordEncoder
from holdfast.llm.wavelet import BitPlane, WaveletMatrix
from holdfast.operators.ordering import with_running_totals
from holdfast.sources.files import join_path

SHARD_BYTES = 2**22

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "planes array<struct<bits: binary, ranks: binary>>"
)


class _Shard(NamedTuple):
    number: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: WaveletMatrix


def _build_shards(
    kind: type[TextEncoder],
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as shards. Shard ids increase across and within partitions, following ``doc_id`` order."""
    # Workers reuse broadcast values across tasks, so store the encoder there to preserve its word cache.
    encoder = tokenizer.value.pop("encoder", None) or kind(
        tokenizer.value["definition"]
    )
    for shard_id, chunk in enumerate(
        iter_text_chunks(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        tokens = WaveletMatrix.of(ids.astype(np.min_scalar_type(ids.max())))
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "n_tokens": [tokens.length],
                "doc_ids": to_list_array(chunk["doc_id"], [0, len(chunk)]),
                "doc_lengths": to_list_array(np.diff(offsets) + 1, [0, len(chunk)]),
                "planes": [[plane.to_bytes() for plane in tokens.planes]],
            }
        )
    tokenizer.value["encoder"] = encoder


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard and prepend the shard id to the columns it returns."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            planes = [BitPlane.from_bytes(**plane) for plane in row["planes"].as_py()]
            doc_ids = row["doc_ids"].values.to_numpy()
            lengths = row["doc_lengths"].values.to_numpy()
            shard = _Shard(
                row["shard"].as_py(),
                doc_ids,
                lengths_to_offsets(lengths),
                WaveletMatrix(lengths.sum(), planes),
            )
            result = pa.record_batch(func(shard))
            yield result.add_column(
                0, "shard", pa.array(np.full(len(result), shard.number))
            )

    return shards.mapInArrow(process_partition, f"shard long, {schema}")


class TokenShards:
    """Reads and searches a stored corpus. Positions are global token offsets in ``doc_id`` order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = spark.read.schema(_SHARD_SCHEMA).parquet(
            join_path(folder, "shards")
        )
        self._manifest = spark.read.parquet(join_path(folder, "manifest"))

    def documents(self, *derived_exprs: str) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes`` (token ids as little-endian uint32).

        SQL expressions in ``derived_exprs`` replace ``token_bytes`` and are computed from it before any shuffle.
        """

        def unpack_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "offset": shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "token_bytes": to_binary_array(
                    shard.tokens.values().astype("<u4"), shard.offsets
                ),
            }

        docs = _map_shards(
            self._files,
            unpack_documents,
            "doc_id long, offset long, n_tokens long, token_bytes binary",
        )
        docs = docs.selectExpr(
            "* EXCEPT (token_bytes)",
            f"struct({', '.join(derived_exprs) or 'token_bytes'}) AS content",
        )
        joined = docs.join(self._manifest, "shard")
        return joined.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "content.*"
        )

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token."""
        counts = _map_shards(
            self._files, lambda shard: {"n": [shard.tokens.count(token_id)]}, "n long"
        )
        return counts.agg(F.sum("n")).first()[0] or 0

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of a token."""

        def find_occurrences(shard: _Shard) -> dict:
            offsets = shard.tokens.occurrences(token_id)
            return {
                "offset": offsets,
                "doc_id": shard.doc_ids[
                    np.searchsorted(shard.offsets, offsets, "right") - 1
                ],
            }

        joined = _map_shards(
            self._files, find_occurrences, "offset long, doc_id long"
        ).join(self._manifest, "shard")
        return joined.selectExpr("shard_start + offset AS position", "doc_id")

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``[start, stop)``, reading only overlapping shards."""
        overlapping = self._manifest.filter(
            (F.col("shard_start") < stop) & (F.col("shard_end") > start)
        )
        bounds = overlapping.selectExpr(
            "min(shard)", "min(shard_start)", "max(shard)", "max(shard_start)"
        )
        first, first_start, last, last_start = bounds.first()

        def read_range(shard: _Shard) -> dict:
            low = max(start - first_start, 0) if shard.number == first else 0
            high = (
                min(stop - last_start, shard.tokens.length)
                if shard.number == last
                else shard.tokens.length
            )
            return {
                "offset": np.arange(low, high),
                "token_id": shard.tokens.access(np.arange(low, high)),
            }

        tokens = _map_shards(
            self._files.filter(F.col("shard").between(first, last)),
            read_range,
            "offset long, token_id long",
        )
        return tokens.join(self._manifest, "shard").selectExpr(
            "shard_start + offset AS position", "token_id"
        )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> TokenShards:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    Each shard holds about ``shard_bytes`` of text. Documents are never split, so a very long one produces a larger
    shard. Null or empty text is encoded as ``end_id`` alone. Duplicate rows are preserved to support upsampling.
    Set ``word_by_word`` for a tokenizer that discards whitespace.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    build_shards = partial(
        _build_shards,
        WordEncoder if word_by_word else TextEncoder,
        tokenizer,
        end_id,
        shard_bytes,
    )
    sorted_texts = (
        select_text_bytes(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = sorted_texts.mapInArrow(build_shards, _SHARD_SCHEMA)
    shard_sizes = write_new_parquet(
        shards, join_path(folder, "shards"), maxRecordsPerFile=1
    ).select("shard", "n_tokens")
    manifest = with_running_totals(
        shard_sizes, ["shard"], sums=["n_tokens"]
    ).selectExpr(
        "shard",
        "running_n_tokens - n_tokens AS shard_start",
        "running_n_tokens AS shard_end",
    )
    write_new_parquet(manifest, join_path(folder, "manifest"))
    return TokenShards(documents.sparkSession, folder)
