"""Dense communities: the connected parts of a graph's k-truss.

The k-truss is the largest set of edges in which every edge lies in at least
``k - 2`` triangles of the set.  Its vertices have ``k - 1`` neighbours there at
least, so the sparse parts of the graph are removed first.  The triangles of
the rest are listed once; then the edges
with too few of them go, with every triangle that they belong to, until none
is left to remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.components import components
from trisketch.operators.cores import thinned
from trisketch.operators.graph import GRAPH_KEYS
from trisketch.operators.triangles import list_triangles
from trisketch.workspace import stored

SIDES = (("a", "b"), ("a", "c"), ("b", "c"))


def _edges_of(triangles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, src, dst, triangles)``: the edges of ``triangles (*keys, a < b < c)`` and how many each lies in."""
    sides = F.array(*[F.struct(F.col(s).alias("src"), F.col(d).alias("dst")) for s, d in SIDES])
    edges = triangles.select(*keys, F.explode(sides).alias("e")).select(*keys, "e.src", "e.dst")
    return edges.groupBy(*keys, "src", "dst").agg(F.count("*").alias("triangles"))


def truss_triangles(edges: DataFrame, k: int, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """The triangles ``(*keys, a < b < c)`` of the k-truss of canonical edges; ``k`` is at least 3."""
    if k < 3:
        raise ValueError(f"a truss with triangles needs k of at least 3, got {k}")
    corners = F.array_sort(F.array("u", "w", "x"))
    triangles = stored(
        list_triangles(thinned(edges, k - 1, keys), keys).select(*keys, *[corners[i].alias(name) for i, name in enumerate("abc")]), "triangles")
    while True:
        weak = stored(_edges_of(triangles, keys).where(F.col("triangles") < k - 2).drop("triangles"), "weak_edges")
        if weak.isEmpty():
            return triangles
        for s, d in SIDES:
            triangles = triangles.join(weak.select(*keys, F.col("src").alias(s), F.col("dst").alias(d)), [*keys, s, d], "left_anti")
        triangles = stored(triangles.select(*keys, "a", "b", "c"), "triangles")


def dense_communities(edges: DataFrame, k: int = 8, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, id, community, n_vertices, n_edges, n_triangles)`` for every vertex of the k-truss.

    ``community`` is the smallest vertex that paths of truss edges lead to.
    """
    triangles = truss_triangles(edges, k, keys)
    truss = stored(_edges_of(triangles, keys), "truss_edges")
    members = components(truss.select(*keys, F.col("src").alias("a"), F.col("dst").alias("b")), keys)
    members = stored(members.withColumnRenamed("component", "community"), "communities")
    per_edge = truss.join(members.withColumnRenamed("id", "src"), [*keys, "src"])
    # Each triangle counts at its three edges.
    inside = per_edge.groupBy(*keys, "community").agg(
        F.count("*").alias("n_edges"), (F.sum("triangles") / 3).cast("bigint").alias("n_triangles"))
    sizes = members.groupBy(*keys, "community").agg(F.count("*").alias("n_vertices")).join(inside, [*keys, "community"])
    return members.join(sizes, [*keys, "community"]).select(
        *keys, "id", "community", "n_vertices", "n_edges", "n_triangles")
