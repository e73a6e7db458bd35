"""Cluster near-duplicate embeddings with p-stable locality-sensitive hashing (Datar et al., 2004).

Unit vectors with high cosine similarity are close in Euclidean distance, so their quantized Gaussian
projections are likely to match. Vectors that match on all projections of a hash table share a bucket, and
similarity is computed only within buckets. Candidate pairs are never shuffled: each task emits only a
neighbour count and one edge per vector, which is enough to preserve connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from lakeweir.llm.arrays import odd_multiplier, mix64, iter_sorted_groups
from lakeweir.llm.clusters import connected_components, find_component_roots, tile_pairs
from lakeweir.llm.corpus import join_annotations, materialize_stage
from lakeweir.operators.joins import lookup_join

_CELL_KEY_COLUMNS = ["dimensions", "table", "bucket", "low_tile", "high_tile"]
# Quantized values multiply and add without rounding error, so hashes do not depend on the batch shape.
_QUANTIZATION_SCALE = 2.0**20


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each keyed by ``projections`` random projections with bin size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, bucket_size: int
    ) -> PStableLSH:
        """Choose enough projections for ``bucket_size`` unrelated vectors per bucket, and tables for ``miss_rate``."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = 4 * radius
        random_collision_prob = _collision_probability(width / math.sqrt(2))
        projections = max(
            math.ceil(
                math.log(bucket_size / max(num_vectors, 1), random_collision_prob)
            ),
            4,
        )
        tables = math.ceil(
            math.log(
                miss_rate, 1 - _collision_probability(width / radius) ** projections
            )
        )
        return cls(tables, projections, width)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector (row) in each hash table (column)."""
        directions, offsets, weights = self._draw(vectors.shape[1])
        unit_vectors = _quantize(vectors / _norms(vectors)[:, None])
        bins = (
            np.floor(unit_vectors @ directions / self.width + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        return mix64(
            bins.reshape(len(vectors), self.tables, self.projections) @ weights
        ).view(np.int64)

    def _draw(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.tables * self.projections
            weights = np.array([odd_multiplier(i) for i in range(self.projections)])
            self._drawn[dimensions] = (
                _quantize(rng.normal(size=(dimensions, count))),
                rng.random(count),
                weights,
            )
        return self._drawn[dimensions]


def cluster_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    miss_rate: float = 1e-3,
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, adding ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. A pair exactly
    at the threshold is missed with probability ``miss_rate``, and more similar pairs far less often.
    ``component_id`` is the minimum ``vec_id`` in the connected component, and that vector is marked ``kept``.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null ID are never linked.
    Neither are vectors of different dimensions. Rows that share an ID count as one vector, represented by
    their minimum valid embedding.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("The cosine and the miss rate must lie between 0 and 1")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    vectors = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors = materialize_stage(vectors.agg(F.min("embedding").alias("embedding")))
    unique_vectors = materialize_stage(
        vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    lsh = PStableLSH.sized_for(
        unique_vectors.count(), min_cosine, miss_rate, bucket_size
    )
    matches = materialize_stage(
        _search(_assign_cells(unique_vectors, lsh, 4 * bucket_size), lsh, min_cosine)
    )
    neighbour_counts = matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    components = connected_components(
        matches.select(col("node").alias("a"), col("centre").alias("b")).distinct()
    )

    node_stats = unique_vectors.join(neighbour_counts, "node", "left").join(
        components, "node", "left"
    )
    results = lookup_join(vectors, node_stats, ["embedding"]).select(
        "vec_id",
        (col("copies") - 1 + coalesce("neighbours", lit(0))).alias("n_links"),
        coalesce("component", "node").alias("component_id"),
    )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "vec_id"),
    }
    clustered = join_annotations(embeddings, results, "vec_id").withColumns(defaults)
    return clustered.withColumn("kept", expr("vec_id <=> component_id"))


def _assign_cells(
    unique_vectors: DataFrame, lsh: PStableLSH, tile_size: int
) -> DataFrame:
    """Emit one row per vector and hash table, replicated per tile pair in buckets larger than ``tile_size``."""

    @arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        buckets = np.empty((len(embeddings), lsh.tables), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for batch_indices in np.array_split(indices, math.ceil(len(indices) / 256)):
                buckets[batch_indices] = lsh.buckets(
                    _to_scaled_matrix(embeddings.take(batch_indices))
                )
        return pa.array(list(buckets), pa.list_(pa.int64()))

    hashed = materialize_stage(
        unique_vectors.withColumns(
            {"buckets": compute_buckets("embedding"), "dimensions": size("embedding")}
        )
    )
    bucket_members = hashed.select(
        "node",
        "copies",
        "embedding",
        "dimensions",
        posexplode("buckets").alias("table", "bucket"),
    )
    tile_counts = bucket_members.groupBy("table", "bucket").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    num_tiles = coalesce("tiles", lit(1))
    return (
        bucket_members.join(
            materialize_stage(tile_counts.filter(col("tiles") > 1)),
            ["table", "bucket"],
            "left",
        )
        .withColumn("tile", pmod(xxhash64("node"), num_tiles))
        .select("*", tile_pairs(col("tile"), num_tiles))
        .drop("tiles")
    )


def _search(cells: DataFrame, lsh: PStableLSH, min_cosine: float) -> DataFrame:
    """Return each linked ``node`` per cell with its local ``neighbours`` count and component root (``centre``)."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, table_index, _, low_tile, high_tile), rows in iter_sorted_groups(
            batches, _CELL_KEY_COLUMNS
        ):
            if len(rows) == 1:
                continue
            vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
            tiles = rows["tile"].to_numpy()
            left = np.flatnonzero(tiles == low_tile)
            right = np.flatnonzero(tiles == high_tile)
            a, b = _find_similar_pairs(vectors, left, right, min_cosine)
            if low_tile == high_tile:
                a, b = a[a < b], b[a < b]
            a, b = _filter_first_collisions(table_index, lsh, vectors, a, b)
            if len(a):
                nodes = rows["node"].to_numpy()
                copies = rows["copies"].to_numpy()
                neighbour_counts = np.bincount(
                    np.r_[a, b], copies[np.r_[b, a]], len(nodes)
                ).astype(np.int64)
                columns = {
                    "node": nodes,
                    "neighbours": neighbour_counts,
                    "centre": nodes[find_component_roots(len(nodes), a, b)],
                }
                yield pa.record_batch(columns).filter(neighbour_counts > 0)

    sorted_cells = cells.repartition(*_CELL_KEY_COLUMNS).sortWithinPartitions(
        _CELL_KEY_COLUMNS
    )
    return sorted_cells.mapInArrow(
        search_partition, "node long, neighbours long, centre long"
    )


def _find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    norms = _norms(vectors)
    cosines = vectors[left] @ vectors[right].T
    cosines /= np.outer(norms[left], norms[right])
    a, b = np.divmod(np.flatnonzero(cosines >= min_cosine), max(len(right), 1))
    return left[a], right[b]


def _filter_first_collisions(
    table_index: int, lsh: PStableLSH, vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier hash table, so that each edge is counted exactly once."""
    if len(a) == 0:
        return a, b
    is_linked = np.zeros(len(vectors), bool)
    is_linked[a] = is_linked[b] = True
    buckets = np.zeros((lsh.tables, len(vectors)), np.int64)
    buckets[:, is_linked] = lsh.buckets(vectors[is_linked]).T
    for table_buckets in buckets[:table_index]:
        no_collision = table_buckets[a] != table_buckets[b]
        a, b = a[no_collision], b[no_collision]
        if len(a) == 0:
            break
    return a, b


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two so that squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where ``ratio`` is bin width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
