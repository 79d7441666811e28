"""Graph preparation operators: simple graphs, degrees, colourings and edge layouts.

A graph is a DataFrame of edges ``(*keys, src, dst)``; the key columns (by
default ``graph_id``) let one table hold many graphs, and every operator works
per key.  :func:`canonical_edges` turns raw rows into a simple undirected
graph; the other operators assume canonical input unless they say otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import Coloring, edge_bucket
from trisketch.workspace import stored

GRAPH_KEYS = ("graph_id",)


def canonical_edges(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS, src: str = "src", dst: str = "dst") -> DataFrame:
    """Simple undirected graph ``(*keys, src, dst)`` with ``src < dst``.

    Rows with a NULL end and self-loops are dropped, each edge becomes
    ``(least, greatest)`` as signed 64-bit integers, and repeats collapse, so
    direction and repetition never matter.
    """
    s, d = F.col(src), F.col(dst)
    return (
        edges.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(*keys, F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"))
        .distinct()
    )


def edge_count(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Rows with both ends present per key: repeats, reversed copies and self-loops count."""
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return edges.groupBy(*keys).agg(F.count_if(both).alias("n_edges"))


def vertex_ends(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, id, nbr)``: each edge seen from both of its ends."""
    return edges.select(
        *keys, F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr")),
                                 F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr")))).alias("e")
    ).select(*keys, "e.id", "e.nbr")


def vertex_degrees(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Degree ``(*keys, id, degree)`` of every vertex of a canonical graph."""
    ends = edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy(*keys, "id").agg(F.count("*").alias("degree"))


def adjacency_lists(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Sorted neighbour list ``(*keys, id, nbrs, degree)`` of every vertex of a canonical graph.

    A vertex's list holds all its neighbours, so its size is the vertex
    degree; use it for inspection, not inside the triangle kernel, which only
    gathers the bounded out-neighbourhoods of a degree orientation.
    """
    return (
        vertex_ends(edges, keys)
        .groupBy(*keys, "id")
        .agg(F.array_sort(F.collect_list("nbr")).alias("nbrs"))
        .select(*keys, "id", "nbrs", F.size("nbrs").cast("bigint").alias("degree"))
    )


def vertices(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Distinct vertices ``(*keys, id)`` of a graph."""
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("id")).distinct()


def number_vertices(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, id, number)``: the vertices of each graph numbered from 0 in the order of their ids.

    They are sorted over all tasks and numbered within each one, so a large
    graph has no task of its own.
    """
    order = vertices(edges, keys).repartitionByRange(*keys, "id").sortWithinPartitions(*keys, "id")
    found = stored(order.select("*", F.monotonically_increasing_id().alias("at")), "vertex_order").withColumn("task", F.shiftright("at", 33))
    earlier = Window.partitionBy(*keys).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy(*keys, "task").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        *keys, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return found.join(spans, [*keys, "task"]).select(*keys, "id", (F.col("at") + F.col("shift")).alias("number"))


def color_vertices(edges: DataFrame, coloring: Coloring, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Colour ``(*keys, id, color)`` of every vertex of a graph."""
    return vertices(edges, keys).select(*keys, "id", coloring(F.col("id")).alias("color"))


def monochromatic_edges(edges: DataFrame, coloring: Coloring, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Edges whose two ends share a colour, keyed by it: ``(*keys, color, src, dst)``.

    The colour is a function of the vertex id, so this is a narrow filter with
    no join and no shuffle.
    """
    cs, cd = coloring(F.col("src")), coloring(F.col("dst"))
    return edges.where(cs == cd).select(*keys, cs.alias("color"), "src", "dst")


def random_edge_buckets(edges: DataFrame, buckets: int, seed: int, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Each canonical edge in one of ``buckets`` uniform buckets: ``(*keys, bucket, src, dst)``.

    The bucket is a seeded hash of the key columns and both ends, so it does
    not depend on row order, repeats, direction or layout.
    """
    return edges.select(*keys, edge_bucket(seed, buckets, *keys, "src", "dst").alias("bucket"), "src", "dst")


def color_triple_edges(edges: DataFrame, coloring: Coloring, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """The replicated layout: each edge copied to the ``C`` colour triples it can belong to.

    Edge ``(u, v)`` goes, for each ``i`` in ``0 .. C-1``, to the triple
    ``sort(colour(u), colour(v), i)``: ``C * m`` rows over at most
    ``C(C+1)(C+2)/6`` triples.
    """
    tri = F.array_sort(F.array(coloring(F.col("src")), coloring(F.col("dst")), F.col("i")))
    return (
        edges.select(*keys, "src", "dst", F.explode(F.sequence(F.lit(0), F.lit(coloring.colors - 1))).alias("i"))
        .select(*keys, tri[0].alias("c1"), tri[1].alias("c2"), tri[2].alias("c3"), "src", "dst")
    )


def color_triple_load(edges: DataFrame, coloring: Coloring, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Edge copies sent to each colour triple ``(*keys, c1, c2, c3, copies)``."""
    return color_triple_edges(edges, coloring, keys).groupBy(*keys, "c1", "c2", "c3").agg(F.count("*").alias("copies"))


def color_triples(colors: int) -> list[tuple[int, int, int]]:
    """All sorted colour triples ``c1 <= c2 <= c3`` of ``colors`` colours."""
    return [(a, b, c) for a in range(colors) for b in range(a, colors) for c in range(b, colors)]


def expand_keys(keys_df: DataFrame, name: str, values: Sequence, dtype: str = "int") -> DataFrame:
    """Every row of ``keys_df`` repeated once per value, as a new column ``name``.

    A per-row ``explode`` of a literal array, so the grid is built without a join.
    """
    return keys_df.select("*", F.explode(F.array(*[F.lit(v).cast(dtype) for v in values])).alias(name))
