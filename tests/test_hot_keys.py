"""Tests for the skew-resistant operators, checked against brute-force reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from lakeweir.operators import graphs, sequences
from lakeweir.operators.joins import lookup_join
from lakeweir.session import default_settings
from tests.support import get_executed_plan, rows, values


def test_running_aggregates_match_sequential_scan_per_key(spark, many_tasks):
    rng = random.Random(1)
    keys = ["hot"] * 9 + [None, "a", "z"]
    data = [
        (rng.choice(keys), n, n // 40, rng.choice([None] * 8 + [-n, n]))
        for n in range(400)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "key string, n int, part int, value int"
    )
    result = sequences.Sequences.of(df, ["key"], ["n"]).add(
        total=sequences.running_sum("value"),
        in_part=sequences.running_sum("value", within=["part"]),
        to_come=sequences.remaining_sum("value"),
        greatest=sequences.running_max("value"),
        latest=sequences.forward_fill("value"),
        previous=sequences.previous_non_null("value"),
        following=sequences.next_non_null("value"),
    )

    def compute_expected_row(key, n, part):
        non_null_rows = [
            (m, p, value) for k, m, p, value in data if k == key and value is not None
        ]
        up_to_current, before, after = (
            [v for m, _, v in non_null_rows if predicate(m)]
            for predicate in (n.__ge__, n.__gt__, n.__lt__)
        )
        part_sum = sum(value for m, p, value in non_null_rows if m <= n and p == part)
        nearest_values = [
            next(iter(window), None)
            for window in (up_to_current[::-1], before[::-1], after)
        ]
        return (
            n,
            sum(up_to_current),
            part_sum,
            sum(after),
            max(up_to_current, default=None),
            *nearest_values,
        )

    columns = [
        "n",
        "total",
        "in_part",
        "to_come",
        "greatest",
        "latest",
        "previous",
        "following",
    ]
    assert rows(result.rows, *columns) == [
        compute_expected_row(*row[:3]) for row in data
    ]


def test_hot_key_is_distributed_across_all_partitions(spark, many_tasks):
    partitioned = sequences.Sequences.of(
        spark.range(8000).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    partition_sizes = values(partitioned.rows.groupBy("_slice").count(), "count")
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 2000


def test_lookup_join_allows_aqe_skew_join_against_own_aggregate(spark):
    facts_df = spark.range(0, 60_000, 1, 12).withColumn(
        "key", when(col("id") % 20 == 0, col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with default_settings(spark, skew_join_conf):
        joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
    assert rows(joined_df.groupBy(col("count").alias("size")).count()) == [
        (1, 3000),
        (57_000, 57_000),
    ]


def test_follow_links_matches_sequential_traversal(spark):
    rng = random.Random(2)
    links = {n: n + 1 for n in range(70)} | {
        n: rng.randrange(100, 260) for n in range(100, 250)
    }
    links |= {300: 301, 301: 302, 302: 300, 303: 300, 304: 304}

    def traverse(start):
        node, hops = start, 0
        while node in links and hops <= len(links):
            node, hops = links[node], hops + 1
        return (
            (start, None, None, True) if node in links else (start, node, hops, False)
        )

    result_df = graphs.follow_links(
        spark.createDataFrame(list(links.items()), "node int, target int")
    )
    assert rows(result_df) == [traverse(start) for start in sorted(links)]


def test_finds_nodes_reachable_from_seed_nodes(spark):
    links = [(n, n + 3 if n < 97 else None, n in (1, 90)) for n in range(100)]
    reachable_df = graphs.find_reachable_nodes(
        spark.createDataFrame(links, "node int, target int, reached boolean")
    )
    assert values(reachable_df, "node") == sorted([*range(1, 100, 3), 90, 93, 96, 99])


@pytest.mark.parametrize(
    "shape", ["shuffled path", "star on the greatest node", "random"]
)
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(4)
    nodes = rng.sample(range(60), 60)
    edges = {
        "shuffled path": list(zip(nodes, nodes[1:])),
        "star on the greatest node": [(99, node) for node in nodes],
        "random": [tuple(rng.sample(nodes, 2)) for _ in range(35)],
    }[shape]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))

    result_df = graphs.find_connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert rows(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )
