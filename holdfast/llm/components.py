"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import local_connected_components
from holdfast.llm.batches import Batches
from holdfast.llm.joins import count_by_key, join_salted
from holdfast.llm.staging import Store

CHUNK_LINKS = 500_000


def _iter_overlapping_chunks(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks that overlap by one edge, so a node's neighbours stay connected across chunk boundaries."""
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= size:
            yield pa.concat_batches(buffer)
            buffer = [buffer[-1][-1:]]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _small_stars(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node reachable within their chunk of edges.

    The contraction also runs before the shuffle, leaving each node one parent edge per chunk regardless of its degree.
    Edges are sorted first so that a retried task produces the same chunks and the same shuffle output.
    """
    chunk_size = CHUNK_LINKS
    schema = "node long, parent long"

    def contract(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_overlapping_chunks(batches, chunk_size):
            nodes, parents = local_connected_components(
                chunk[0].to_numpy(), chunk[1].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "parent": parents}).filter(
                nodes != parents
            )

    contracted_df = links.sortWithinPartitions(*links.columns).mapInArrow(
        contract, schema
    )
    return (
        contracted_df.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract, schema)
    )


def connected_components(links: DataFrame, materialize: Store) -> DataFrame:
    """Return ``node`` and ``component_id`` (the smallest id in its component) for a two-column edge list.

    The smallest node of each component is omitted from the result.
    """
    while True:
        links = materialize(_small_stars(links))
        bidirectional_df = links.selectExpr(
            "stack(2, node, parent, parent, node) AS (node, other)"
        )
        node_stats_df = materialize(
            count_by_key(
                bidirectional_df,
                "node",
                "min(other) AS smallest",
                "max(other) AS largest",
            )
        )
        leaves_df = node_stats_df.filter("smallest < node")
        if leaves_df.filter("smallest != largest").isEmpty():
            return leaves_df.selectExpr("node", "smallest AS component_id")
        joined_df = join_salted(
            links,
            node_stats_df.withColumnRenamed("node", "parent"),
            "parent",
            spread_by="node",
        )
        links = joined_df.selectExpr("node", "least(parent, smallest) AS parent")
