import random
from itertools import combinations

import numpy as np
import pytest

from lakeweir.llm import hyperminhash
from lakeweir.llm.clusters import connected_components
from lakeweir.llm.embedding_dedup import PStableLSH, cluster_similar_vectors
from lakeweir.llm.minhash_dedup import group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def min_reachable_nodes(n_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(component) for component in components]


def brute_force(texts: list) -> dict:
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    shingle_sets = [
        {words[start : start + 5] for start in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    component_ids = min_reachable_nodes(
        len(shingle_sets),
        [
            (a, b)
            for a, b in pairs
            if 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    return {
        doc_id: (len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    }


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[150], leaf) for leaf in nodes[150:280]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=60
    )
    component_ids = min_reachable_nodes(300, edges)
    assert rows(components_df) == [
        (node, component_ids[node])
        for node in range(300)
        if component_ids[node] != node
    ]


@pytest.mark.parametrize(
    "size, shared", [(4, 3), (100, 80), (50_000, 40_000), (50_000, 0)]
)
def test_jaccard_estimate_is_unbiased(size, shared):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 2 * size - shared, np.uint64)
        a, b = (
            hyperminhash.build_sketch(np.sort(subset))
            for subset in (hashes[:size], hashes[-size:])
        )
        estimates.append(hyperminhash.estimate_jaccard(a, b, size, size))
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=0.01 if shared else 0.0002
    )


def test_jaccard_threshold_of_75_percent_is_inclusive(spark):
    texts = [
        "a b c d e f g h",
        "A\tB C D E F G",
        "p q r s t u v",
        "p q r s t u",
        "one two",
        "ONE  two",
        "É",
        "é",
    ]
    component_ids = collect_by_id(
        group_near_duplicates(make_documents(spark, texts)), "component_id"
    )
    assert component_ids == dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7]))


def test_document_clusters_match_brute_force(spark, many_tasks):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length, n_copies in [
        (150, 200),
        (60, 60),
        (12, 20),
        *[(rng.randint(30, 300), 5) for _ in range(30)],
    ]:
        variants = [random_words(rng, length)]
        for _ in range(n_copies):
            variant = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 2, 4, 5])):
                variant[rng.randrange(length)] = random_words(rng, 1)[0]
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    result_df = group_near_duplicates(make_documents(spark, texts), tile_size=8)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts)


def test_vector_clusters_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 24))[
        rng.choice(150, 600, p=[0.4] + [0.6 / 149] * 149)
    ]
    noise = rng.normal(size=centres.shape) * rng.uniform(0, 0.5, (600, 1))
    vectors = (centres + noise) * rng.uniform(1, 9, (600, 1))
    vectors = vectors[rng.choice(600, 800)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(800, dtype=bool)
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )

    high_recall_result = collect_by_id(
        cluster_similar_vectors(embeddings_df, miss_rate=1e-9, bucket_size=16),
        "n_links",
        "component_id",
        key="vec_id",
    )
    assert high_recall_result == dict(
        enumerate(
            zip(adjacency.sum(axis=1), min_reachable_nodes(800, np.argwhere(adjacency)))
        )
    )
    default_result = collect_by_id(
        cluster_similar_vectors(embeddings_df), "n_links", key="vec_id"
    )
    assert all(
        default_result[vec_id] <= degree
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    )
    assert sum(default_result.values()) >= 0.995 * adjacency.sum()


@pytest.mark.parametrize("corpus_size", [10**3, 10**7])
def test_lsh_maintains_recall_at_threshold_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(0)
    lsh = PStableLSH.sized_for(corpus_size, 0.9, 1e-3, 256)
    planes = np.linalg.qr(rng.normal(size=(2000, 64, 2))).Q
    has_collision = (
        lsh.buckets(planes[..., 0]) == lsh.buckets(planes @ [0.9, 0.19**0.5])
    ).any(axis=1)
    assert has_collision.mean() >= 0.99


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    valid_vector_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors * 2), *valid_vector_rows], VECTORS_SCHEMA
        ),
        "kept",
        "node",
    )
    assert rows(
        cluster_similar_vectors(embeddings_df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    assert cluster_similar_vectors(embeddings_df.limit(0)).count() == 0
