"""The clustering coefficient of a graph from sampled wedges, with an error bar.

A wedge is a path of two edges; the coefficient is the share of wedges whose
ends are joined too.  The error depends on the number of sampled wedges, not on
the size of the graph, and the edges are only read, never joined with each
other, so this pays off where a graph has too many wedges to list its triangles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH_KEYS, vertex_degrees, vertex_ends
from trisketch.workspace import stored

SAMPLES = 10_000
"""Expected number of sampled wedges per graph; the 95 % bar is then at most 0.01 to either side."""


def _uniform(name: str, seed: int, *cols: str) -> Column:
    """A number from 0 to below 1 that depends on the columns' values alone."""
    return F.pmod(F.xxhash64(F.lit(name), F.lit(seed), *cols), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _draw_wedges(edges: DataFrame, samples: int, seed: int, keys: Sequence[str]) -> DataFrame:
    """``(*keys, id, width, draw, a, b)``: wedges as a middle vertex and the places of two of its neighbours.

    A vertex gets its share of the samples by the wedges that it is the middle
    of, rounded up or down at random, so every wedge is equally likely.
    """
    degrees = vertex_degrees(edges, keys).where("degree > 1").withColumn("wedges", F.col("degree") * (F.col("degree") - 1.0))
    share = samples * F.col("wedges") / F.col("total")
    draws = F.floor(share + _uniform("draws", seed, *keys, "id"))
    drawn = (
        degrees.join(degrees.groupBy(*keys).agg(F.sum("wedges").alias("total")), [*keys])
        .withColumn("draws", draws).where("draws > 0")
        .select(*keys, "id", "degree", F.explode(F.sequence(F.lit(1).cast("long"), "draws")).alias("draw"))
    )
    a = F.floor(_uniform("a", seed, *keys, "id", "draw") * F.col("degree"))
    b = F.floor(_uniform("b", seed, *keys, "id", "draw") * (F.col("degree") - 1))
    return drawn.select(*keys, "id", F.ceil(F.sqrt("degree")).alias("width"), "draw", a.alias("a"), b.alias("b")).withColumn(
        "b", F.col("b") + (F.col("b") >= F.col("a")).cast("long"))


def _neighbours_at(ends: DataFrame, places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``places (*keys, id, width, draw, place)`` with ``nbr``, the neighbour of ``id`` at that place.

    The neighbours of a vertex stand in ``width`` parts by hash.  Only parts that
    hold a wanted place are put in order, so no task sorts all neighbours of a hub.
    """
    vertices = places.select(*keys, "id", "width").distinct()
    parts = ends.join(vertices, [*keys, "id"]).withColumn("part", F.pmod(F.xxhash64("nbr"), F.col("width")))
    earlier = Window.partitionBy(*keys, "id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(*keys, "id", "width", "part").agg(F.count("*").alias("n")).withColumn(
        "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # Blocks of places turn the search for the part that holds a place into a join on equal keys.
    first, last = F.floor(F.col("start") / F.col("width")), F.floor((F.col("start") + F.col("n") - 1) / F.col("width"))
    blocks = sizes.select(*keys, "id", "part", "start", "n", F.explode(F.sequence(first, last)).alias("block"))
    wanted = stored(
        places.withColumn("block", F.floor(F.col("place") / F.col("width"))).join(blocks, [*keys, "id", "block"])
        .where((F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + F.col("n")))
        .select(*keys, "id", "draw", "part", (F.col("place") - F.col("start")).alias("place")), "wanted_neighbours")
    within = Window.partitionBy(*keys, "id", "part").orderBy("nbr")
    ordered = parts.join(wanted.select(*keys, "id", "part").distinct(), [*keys, "id", "part"], "left_semi").select(
        *keys, "id", "part", "nbr", (F.row_number().over(within) - 1).cast("long").alias("place"))
    return wanted.join(ordered, [*keys, "id", "part", "place"]).select(*keys, "id", "draw", "nbr")


def clustering_estimate(
    edges: DataFrame, groups: DataFrame, samples: int = SAMPLES, seed: int = 0, deviations: float = 1.96, keys: Sequence[str] = GRAPH_KEYS,
) -> DataFrame:
    """``(*keys, n_sampled, clustering, low, high)`` for each of ``groups`` from its canonical edges.

    The true coefficient lies from ``low`` to ``high`` (Wilson's interval) in at
    least 95 % of graphs, or as many as ``deviations`` of a normal distribution
    hold.  A graph without wedges has 0 samples and NULLs.
    """
    if samples < 1:
        raise ValueError(f"at least one wedge must be sampled, got {samples}")
    wedges = stored(_draw_wedges(edges, samples, seed, keys), "sampled_wedges")
    places = wedges.select(*keys, "id", "width", "draw", F.explode(F.array("a", "b")).alias("place"))
    ends = _neighbours_at(vertex_ends(edges, keys), places, keys).groupBy(*keys, "id", "draw").agg(
        F.min("nbr").alias("src"), F.max("nbr").alias("dst"))
    joined = edges.select(*keys, "src", "dst", F.lit(1).alias("closed"))
    found = ends.join(joined, [*keys, "src", "dst"], "left").groupBy(*keys).agg(F.count("*").alias("n"), F.count("closed").alias("closed"))
    n, p, z2 = F.col("n"), F.col("closed") / F.col("n"), deviations**2
    middle, reach = p + z2 / (2 * n), deviations * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    # Rounding must not push the bar past the share itself, which may be exactly 0 or 1.
    low = F.least(p, F.greatest(F.lit(0.0), (middle - reach) / (1 + z2 / n)))
    high = F.greatest(p, F.least(F.lit(1.0), (middle + reach) / (1 + z2 / n)))
    bars = found.select(*keys, n.alias("n_sampled"), p.alias("clustering"), low.alias("low"), high.alias("high"))
    return groups.select(*keys).join(bars, [*keys], "left").select(
        *keys, F.coalesce("n_sampled", F.lit(0)).alias("n_sampled"), "clustering", "low", "high")
