"""Connected components of an undirected graph, as DataFrame rounds.

Alternating *large-star* and *small-star* steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) shrink every
component to a star around its smallest vertex in O(log^2 n) rounds, each
round being a few aggregations and joins over the edge table.  A chain of
any length converges.  A hub vertex with millions of neighbours is combined by
partial aggregation; the minima are written before they are joined back, since
adaptive execution splits a hot key only if neither side of the join is still
being aggregated by it.

Each round's edges are written once under the shared checkpoint folder
(``session.cut_lineage``), so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.session import cut_lineage, ensure_checkpoint_dir


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .where(F.col("lo") != F.col("hi"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
            .unionByName(edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's neighbourhood."""
    sym = _both_ways(edges)
    low = cut_lineage(sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return _canonical(sym.where(F.col("v") > F.col("u")).join(low, "u")
                      .select("v", "m"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of those."""
    low = cut_lineage(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    to_min = edges.join(low, "hi").select(F.col("lo").alias("x"), "m")
    own = low.select(F.col("hi").alias("x"), "m")
    return _canonical(to_min.unionByName(own), "x", "m")


def _violations(edges: DataFrame) -> int:
    """Vertices that keep the graph from being stars around their minima:
    a leaf with two centres, or a centre that is itself a leaf.  One
    aggregation over the roles each vertex plays, combined map-side."""
    roles = (edges.select(F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down"))
             .unionByName(edges.select(F.col("lo").alias("v"), F.lit(0).alias("up"),
                                       F.lit(1).alias("down"))))
    per_vertex = roles.groupBy("v").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    bad = (F.col("up") > 1) | ((F.col("up") >= 1) & (F.col("down") >= 1))
    return per_vertex.where(bad).limit(1).count()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         vertex_col: str = "id", src: str = "src",
                         dst: str = "dst", component_col: str = "component") -> DataFrame:
    """One row per vertex with the smallest vertex id of its component.

    ``vertices`` holds every vertex (isolated ones included) in
    ``vertex_col``; ``edges`` holds undirected edges ``(src, dst)``.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    # A round leaves a forest of stars unchanged, so the first round runs
    # before the first convergence check.
    current = cut_lineage(_small_star(_large_star(_canonical(edges, src, dst))))
    while _violations(current) > 0:
        current = cut_lineage(_small_star(_large_star(current)))
    leaf_to_centre = current.select(F.col("hi").alias(vertex_col),
                                    F.col("lo").alias(component_col))
    return (vertices.select(vertex_col)
            .join(leaf_to_centre, vertex_col, "left")
            .select(vertex_col,
                    F.coalesce(F.col(component_col), F.col(vertex_col))
                    .alias(component_col)))
