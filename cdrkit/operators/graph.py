"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a star
around its smallest vertex in O(log^2 n) rounds. Each round is one grouped
minimum and one join, so a vertex of huge degree is handled by partial
aggregation rather than by collecting its neighbours. Edge sets are
checkpointed every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrkit.session import checkpoint_root
from cdrkit.sinks.scratch import stored, temporary_tables


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _stored(minima: DataFrame) -> DataFrame:
    """Minima as a stored table: joined straight after their grouping, they would tie all edges of a hub to one task."""
    return stored(minima, "minima")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's closed neighbourhood."""
    sym = _both_ways(edges)
    m = _stored(sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    out = sym.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = _stored(oriented.groupBy("u").agg(F.min("v").alias("m")))
    linked = oriented.join(m, "u")
    out = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(linked.select("u", F.col("m").alias("v"))))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _normalise(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """True when two (distinct) edge sets differ: one full outer join, stopped at the first mismatch."""
    both = a.withColumn("_a", F.lit(1)).join(b.withColumn("_b", F.lit(1)), ["u", "v"], "full_outer")
    return both.filter(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component) where component is the smallest vertex reachable from it.

    ``vertices`` has a column ``vertex``; ``edges`` has ``u`` and ``v`` (any order,
    self-loops ignored). Vertices without edges are their own component.
    """
    checkpoint_root(edges.sparkSession)
    current = _normalise(edges.filter(F.col("u") != F.col("v"))).checkpoint()
    for _ in range(max_rounds):
        with temporary_tables(edges.sparkSession):
            small = _normalise(_small_star(_normalise(_large_star(current)))).checkpoint()
        if not _differ(small, current):
            current = small
            break
        current = small
    else:
        raise RuntimeError("connected components did not converge")
    # at convergence each edge joins a vertex to its component's smallest vertex
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return (vertices.select("vertex").distinct()
            .join(labels.withColumnRenamed("u", "vertex"), "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
