"""Group near-duplicate documents by word-shingle similarity, using LSH banding over HyperMinHash sketches.

Documents that match on all registers of a band share a bucket. Candidate pairs from a bucket are filtered by
estimated Jaccard similarity and then verified on the full shingle sets. Bucket sizes are not capped, but the
cost of a large duplicate cluster stays roughly linear in its size, because the search has three stages:

1. Deduplicate documents with identical shingle sets, keeping the lowest ``doc_id`` as the representative.
2. Compare each bucket's members with its leader (the lowest ``doc_id``). This connects nearly every cluster.
3. If a bucket still spans several components, compare the members outside its largest component with all
   other members, one pair of tiles at a time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from lakeweir.llm.arrays import mix64, iter_sorted_groups, rolling_hashes, hash_words
from lakeweir.llm.clusters import connected_components, tile_pairs
from lakeweir.llm.corpus import (
    join_annotations,
    hint_shuffle_join,
    select_non_null_texts,
    materialize_stage,
)
from lakeweir.llm.hyperminhash import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    estimate_jaccard,
    build_sketch,
)
from lakeweir.operators.joins import lookup_join

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "sketch": pa.binary(),
    }
)
_CELL_KEY_COLUMNS = ["band", "bucket", "low_tile", "high_tile"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    With the default 51 bands of five registers, the false negative rate at exactly 75 percent is one in a million.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_registers: int = 5

    @property
    def bands(self) -> int:
        return NUM_REGISTERS // self.band_registers

    @property
    def min_estimate(self) -> float:
        """Prefilter cutoff, five standard errors below the threshold so that it only prunes clear non-matches."""
        threshold = self.min_percent / 100
        return threshold - 5 * math.sqrt(
            max(threshold * (1 - threshold), 0.01) / NUM_REGISTERS
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            mix64(
                rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
            )
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            a.take(a.searchsorted(b), mode="clip") == b
        )
        return 100 * intersection_size >= self.min_percent * (
            len(a) + len(b) - intersection_size
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in the connected component) and ``kept``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as
    one shingle. A text without words has no shingles and matches nothing, not even other empty texts.
    A row with a null ``doc_id`` is not compared: it is kept, with 0 shingles and a null component.
    """
    texts = select_non_null_texts(docs).withColumn("text", col("text").cast("binary"))
    sketches = materialize_stage(_compute_sketches(texts, similarity))
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "sketch")]
    distinct_sketches = materialize_stage(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    followers = materialize_stage(_get_bucket_followers(distinct_sketches, similarity))

    # Shuffle the corpus only once, to materialize the few documents that share a bucket with another.
    candidate_ids = followers.select(
        explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    candidate_docs = materialize_stage(
        texts.join(
            hint_shuffle_join(
                distinct_sketches.join(hint_shuffle_join(candidate_ids), "doc_id")
            ),
            "doc_id",
        )
    )
    texts = hint_shuffle_join(candidate_docs.select("doc_id", "text"))
    candidate_sketches = hint_shuffle_join(
        candidate_docs.select("doc_id", "n_shingles", "sketch")
    )

    edges = materialize_stage(
        _verify_candidates(
            _build_leader_candidates(
                followers, candidate_sketches, similarity, tile_size
            ),
            texts,
            similarity,
        )
    )
    components = connected_components(edges)
    remaining_candidates = materialize_stage(
        _build_cross_component_candidates(
            followers, components, candidate_sketches, similarity, tile_size
        )
    )
    if not remaining_candidates.isEmpty():
        components = connected_components(
            components.toDF("a", "b").union(
                _verify_candidates(remaining_candidates, texts, similarity)
            )
        )

    representatives = distinct_sketches.select("digest", col("doc_id").alias("first"))
    results = (
        sketches.join(representatives, "digest")
        .join(components, col("first") == col("node"), "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("component", "first")).alias("component_id"),
        )
    )
    defaults = {
        "n_shingles": coalesce("n_shingles", lit(0)),
        "component_id": coalesce("component_id", "doc_id"),
    }
    return (
        join_annotations(docs, results)
        .withColumns(defaults)
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, ``digest`` and ``sketch`` of each document's shingle set, skipping empty sets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (
                    doc_id,
                    len(shingles),
                    xxh3_128_digest(shingles),
                    build_sketch(shingles).tobytes(),
                )
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                if len(shingles := similarity.shingles(text.as_py()))
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_SKETCH_SCHEMA)

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, sketch binary"
    )


def _get_bucket_followers(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the non-leader members of each LSH ``bucket``, with the bucket's ``leader`` and ``size``."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    members = sketches.select(
        "doc_id", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_bucket_members = lookup_join(
        members, buckets.filter(col("size") > 1), ["bucket"], "inner"
    )
    return shared_bucket_members.filter(col("doc_id") != col("leader"))


def _build_leader_candidates(
    followers: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Build candidates for :func:`_verify_candidates` that pair each follower with its bucket leaders."""

    @arrow_udf("double")
    def estimate_similarity(
        a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        return pa.array(
            estimate_jaccard(
                _decode_registers(a),
                _decode_registers(b),
                size_a.to_numpy(),
                size_b.to_numpy(),
            )
        )

    pairs = followers.groupBy("doc_id", "leader").agg(
        ceil(F.max("size") / tile_size).alias("tiles")
    )
    leader_sketches = sketches.select(
        col("doc_id").alias("leader"), struct("sketch", "n_shingles").alias("theirs")
    )
    filtered_pairs = (
        pairs.join(leader_sketches, "leader")
        .join(sketches, "doc_id")
        .filter(
            estimate_similarity(
                "sketch", "theirs.sketch", "n_shingles", "theirs.n_shingles"
            )
            >= similarity.min_estimate
        )
    )

    def build_candidate(id_col: str, *partner_cols: str) -> Column:
        return struct(
            col(id_col).alias("doc_id"),
            array(*partner_cols).cast("array<long>").alias("partners"),
        )

    cell_key = concat_ws("/", "leader", pmod(xxhash64("doc_id"), "tiles")).alias("cell")
    candidates = filtered_pairs.select(
        cell_key,
        inline(array(build_candidate("leader"), build_candidate("doc_id", "leader"))),
    ).distinct()
    return materialize_stage(
        candidates.withColumns(
            {"component": col("doc_id"), "is_partner": size("partners") == 0}
        )
    )


def _build_cross_component_candidates(
    followers: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Build candidates for :func:`_verify_candidates` from followers in the same bucket but different components."""
    members = followers.filter(col("size") > 2).join(
        components, col("doc_id") == col("node"), "left"
    )
    members = materialize_stage(
        members.select(
            "band",
            "bucket",
            "doc_id",
            coalesce("component", "doc_id").alias("component"),
        )
    )
    multi_component_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(F.max("count") / tile_size).alias("inner_tiles"),
            ceil((F.sum("count") - F.max("count")) / tile_size).alias("outer_tiles"),
        )
        .filter(col("outer_tiles") > 0)
    )
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    outer_tiles = col("outer_tiles")
    inner_tiles = col("inner_tiles")
    cells = (
        lookup_join(members, multi_component_buckets, ["bucket"], "inner")
        .join(sketches, "doc_id")
        .withColumn(
            "tile",
            when(in_largest, outer_tiles + pmod(doc_hash, inner_tiles)).otherwise(
                pmod(doc_hash, outer_tiles)
            ),
        )
        .select(
            "*",
            tile_pairs(
                col("tile"),
                when(in_largest, outer_tiles).otherwise(outer_tiles + inner_tiles),
            ),
        )
        .drop("largest", "inner_tiles", "outer_tiles")
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_key, rows in iter_sorted_groups(batches, _CELL_KEY_COLUMNS):
            if partners := _find_candidate_matches(rows, cell_key, similarity):
                component_by_doc = dict(
                    zip(rows["doc_id"].to_pylist(), rows["component"].to_pylist())
                )
                partner_ids = set().union(*partners.values())
                doc_ids = sorted({*partners, *partner_ids})
                yield pa.record_batch(
                    {
                        "cell": ["/".join(map(str, cell_key))] * len(doc_ids),
                        "doc_id": doc_ids,
                        "partners": pa.array(
                            [partners[doc_id] for doc_id in doc_ids],
                            pa.list_(pa.int64()),
                        ),
                        "component": [component_by_doc[doc_id] for doc_id in doc_ids],
                        "is_partner": [doc_id in partner_ids for doc_id in doc_ids],
                    }
                )

    sorted_cells = cells.repartition(*_CELL_KEY_COLUMNS).sortWithinPartitions(
        *_CELL_KEY_COLUMNS, "doc_id"
    )
    return sorted_cells.mapInArrow(
        generate_candidates,
        "cell string, doc_id long, partners array<long>, component long, is_partner boolean",
    )


def _find_candidate_matches(
    rows: pa.Table, cell_key: tuple, similarity: SimilarityConfig
) -> dict[int, list[int]]:
    """Map each document in a tile pair to earlier documents in other components that pass the sketch prefilter.

    Pairs that also match on an earlier band are skipped, since that band handles them.
    """
    band, _, low_tile, high_tile = cell_key
    doc_ids, components, tiles, sizes = (
        rows[name].to_numpy() for name in ("doc_id", "component", "tile", "n_shingles")
    )
    registers = _decode_registers(rows["sketch"])
    partners = defaultdict(list)
    pair_mask = (components[:, None] != components) & (
        (tiles[:, None] != tiles) | (low_tile == high_tile)
    )
    pairs = np.argwhere(np.tril(pair_mask))
    for offset in range(0, len(pairs), 1024):
        later_idx, earlier_idx = pairs[offset : offset + 1024].T
        estimates = estimate_jaccard(
            registers[later_idx],
            registers[earlier_idx],
            sizes[later_idx],
            sizes[earlier_idx],
        )
        is_candidate = estimates >= similarity.min_estimate
        later_idx = later_idx[is_candidate]
        earlier_idx = earlier_idx[is_candidate]
        register_matches = (registers[later_idx] == registers[earlier_idx])[
            :, : band * similarity.band_registers
        ]
        is_new_pair = (
            ~register_matches.reshape(len(later_idx), band, similarity.band_registers)
            .all(axis=2)
            .any(axis=1)
        )
        for doc_id, partner_id in zip(
            doc_ids[later_idx[is_new_pair]].tolist(),
            doc_ids[earlier_idx[is_new_pair]].tolist(),
        ):
            partners[doc_id].append(partner_id)
    return partners


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return the ``(a, b)`` edges between components.

    Each candidate row has a ``doc_id``, its ``component``, the earlier ``partners`` to compare it with, and an
    ``is_partner`` flag set if a later row references it. Partners are in the same ``cell``, so each text is
    shuffled once per cell rather than once per pair. Pairs that are already connected are skipped.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, cell_rows in groupby(rows, itemgetter("cell")):
            partner_cache, parents = {}, {}
            for row in cell_rows:
                shingles = similarity.shingles(row["text"])
                for component, partner_shingles in map(
                    partner_cache.__getitem__, row["partners"]
                ):
                    a, b = sorted(
                        (_root(parents, component), _root(parents, row["component"]))
                    )
                    if (
                        a != b
                        and len(shingles)
                        and len(partner_shingles)
                        and similarity.holds(shingles, partner_shingles)
                    ):
                        parents[b] = a
                if row["is_partner"]:
                    partner_cache[row["doc_id"]] = row["component"], shingles
            if parents:
                yield pa.record_batch({"a": list(parents), "b": list(parents.values())})

    sorted_candidates = (
        candidates.join(texts, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id", "text")
    )
    return sorted_candidates.mapInArrow(verify_batches, "a long, b long")


def _root(parents: dict[int, int], component: int) -> int:
    while component in parents:
        component = parents[component]
    return component


def _decode_registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), REGISTER_DTYPE).reshape(
        -1, NUM_REGISTERS
    )
