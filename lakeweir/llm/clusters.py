"""Shared helpers for near-duplicate detection: tiling large buckets and finding connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from lakeweir.llm.corpus import places
from lakeweir.operators.joins import lookup_join
from lakeweir.storage import LoopCheckpointer


def tile_pairs(tile: Column, num_tiles: Column) -> Column:
    """Pair ``tile`` with each tile index below ``num_tiles``, generating one ``(low_tile, high_tile)`` row per pair.

    Each tile pair is a bounded unit of work, so a bucket of any size can be distributed across tasks.
    """

    def make_pair(other: Column) -> Column:
        return struct(
            least(tile, other).alias("low_tile"),
            greatest(tile, other).alias("high_tile"),
        )

    return inline(transform(places(num_tiles.cast("int")), make_pair))


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` edges with the smallest node in its ``component``, omitting those roots.

    Each task contracts its partition of the edges into stars, then pointer jumping moves each node to its grandparent.
    This repeats until the stars are disjoint. Local contraction saves most of the iterations that joins alone need.
    """
    checkpointer = LoopCheckpointer(edges.sparkSession)
    edges = checkpointer.save(
        edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    )
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            # Only a very high-degree node skews a partition this much. It keeps one edge per chunk.
            if num_edges > 4 * links_per_task:
                yield _contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield _contract_to_stars(buffer)

    while True:
        partitioned = edges.repartition(
            num_partitions, pmod(xxhash64("a"), lit(num_partitions**2))
        )
        edges = checkpointer.save(
            partitioned.mapInArrow(contract_partition, "a long, b long")
        )
        if _are_stars_disjoint(edges):
            return edges.toDF("node", "component")
        parents = edges.groupBy(col("a").alias("b")).agg(F.min("b").alias("centre"))
        edges = lookup_join(edges, parents, ["b"]).select(
            "a", coalesce("centre", "b").alias("b")
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from ``src`` to ``dst``."""
    parents = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in "ab" for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _are_stars_disjoint(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("b", "a")).alias("is_greater", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_greater").alias("is_greater"), count("*").alias("links")
    )
    return degrees.filter((col("is_greater") == 1) & (col("links") > 1)).count() == 0
