"""Connected components of an edge table, in few rounds at any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.session import stored


def _nearest_minimum(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the smallest of u and all its neighbours.

    The minima are stored first, so the join reads two plain shuffles and
    adaptive execution can split a node with very many edges.
    """
    minima = stored(edges.groupBy("u").agg(F.min("v").alias("m"))
                    .select(F.col("u"), F.least("u", "m").alias("m")), "component-minima")
    return edges.join(minima, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_nearest_minimum(both).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _nearest_minimum(edges)
    moved = near.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(near.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns).

    ``component`` is the smallest node reachable. Alternates two steps that
    pull neighbours towards the smallest node around them; both keep the graph
    connected and halve long chains, so even a chain of thousands of nodes
    needs few rounds. Each round is written to the shared folder, which cuts
    the lineage. Self-loops keep their node, edges with a null end are ignored.
    """
    first, second = edges.columns[:2]
    pairs = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    start = stored(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-edges")
    current, seen = start.where("u != v"), None
    while True:
        current = stored(_small_star(stored(_large_star(current), "component-edges")),
                         "component-edges")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = start.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (roots.join(current.withColumnsRenamed({"u": "node", "v": "root"}), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))
