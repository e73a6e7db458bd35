"""Chain resolution and connected components for paths of any length, in a logarithmic number of joins.

Pointer jumping doubles the distance covered in each iteration. The state is checkpointed after every
iteration, so query plans stay short and losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from lakeweir.operators.joins import lookup_join
from lakeweir.storage import LoopCheckpointer, materialize


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links, one per node, to their terminal nodes.

    Returns ``node``, its terminal node ``end``, the number of ``hops``, and a ``loops`` flag. For a node
    that is on a cycle or leads into one, ``loops`` is true and ``end`` and ``hops`` are null.
    """
    checkpointer = LoopCheckpointer(links.sparkSession)
    paths = checkpointer.save(
        links.select(
            "node",
            "target",
            lit(1).cast("long").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    # Each iteration resolves at least one remaining acyclic path. Once progress stops, the rest are cyclic.
    prev_unresolved_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, prev_unresolved_count):
        next_hops = paths.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        extended = lookup_join(
            paths.filter(~col("ended")), next_hops, ["target"]
        ).select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        paths = checkpointer.save(paths.filter("ended").unionByName(extended))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter(~col("ended")).count()
    return paths.select(
        "node",
        when(col("ended"), col("target")).alias("end"),
        when(col("ended"), col("hops")).alias("hops"),
        (~col("ended")).alias("loops"),
    )


def find_reachable_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes marked ``reached`` and all nodes reachable from them.

    ``links`` has one row ``(node, target, reached)`` per node and no cycles; a null target ends a path.
    """
    checkpointer = LoopCheckpointer(links.sparkSession)
    has_target = col("target").isNotNull()
    is_reached = col("reached")
    nodes = links.select("node", "target", "reached")
    while True:
        nodes = checkpointer.save(nodes.filter(has_target | is_reached))
        frontier = nodes.filter(has_target & is_reached).select(
            col("target").alias("node"), "reached"
        )
        if frontier.isEmpty():
            return nodes.filter(is_reached).select("node")
        pointers = nodes.filter(has_target).select("node", "target")
        two_hop_pointers = lookup_join(
            pointers, pointers.toDF("target", "onward"), ["target"], "inner"
        )
        nodes = (
            two_hop_pointers.select("node", "onward")
            .unionByName(
                nodes.filter(is_reached).drop("target").unionByName(frontier),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                F.max("onward").alias("target"),
                F.max(is_reached).isNotNull().alias("reached"),
            )
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edges with the smallest node of its component, as ``group``.

    Self-loops are ignored. Each iteration links every node to its smallest neighbour and contracts the
    resulting trees to their roots, until no edges remain between trees.
    """
    checkpointer = LoopCheckpointer(edges.sparkSession)
    edges = checkpointer.save(_canonicalize_edges(edges))
    components = edges.select(col("a").alias("node"), col("b").alias("group")).limit(0)
    while not edges.isEmpty():
        min_neighbours = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = follow_links(min_neighbours).select("node", col("end").alias("group"))
        components = materialize(
            _replace_with_roots(components, "group", roots).unionByName(roots)
        )
        edges = checkpointer.save(
            _canonicalize_edges(
                _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
            )
        )
    return components.unionByName(
        components.select(col("group").alias("node"), "group").distinct()
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(node_col, "_root"), [node_col])
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")
