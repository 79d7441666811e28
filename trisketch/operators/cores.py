"""Core numbers: how deep each vertex lies in the dense centre of its graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trisketch.operators.graph import GRAPH_KEYS, vertex_degrees, vertex_ends
from trisketch.workspace import run_dir, stored


SWEEPS = 6
"""How often all core numbers are improved before only those near a change are."""


def _h_index(levels: Column) -> Column:
    """The greatest ``k`` with ``k`` neighbours of at least ``k``, from ``(-core, n)`` in ascending order."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("k"))
    return F.aggregate(levels, start, lambda s, x: F.struct(
        (s["seen"] + x["n"]).alias("seen"), F.greatest(s["k"], F.least(-x["level"], s["seen"] + x["n"])).alias("k")))["k"]


def _by_level(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, id, levels)``: the neighbours of each vertex counted by level, in the order that :func:`_h_index` takes."""
    return levels.groupBy(*keys, "id").agg(F.array_sort(F.collect_list(F.struct("level", "n"))).alias("levels"))


def _neighbour_levels(ends: DataFrame, cores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, id, level, n)``: how many neighbours of ``id`` have the core number ``-level``."""
    near = ends.join(cores.select(*keys, F.col("id").alias("nbr"), (-F.col("core")).alias("level")), [*keys, "nbr"])
    return near.groupBy(*keys, "id", "level").agg(F.count("*").alias("n"))


def _moves(ends: DataFrame, fallen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, id, level, n)``: what ``fallen`` vertices ``(*keys, id, before, core)`` change in their neighbours' counts."""
    move = F.explode(F.array(*[
        F.struct((-F.col(core)).alias("level"), F.lit(n).cast("long").alias("n")) for core, n in (("before", -1), ("core", 1))]))
    moves = ends.join(fallen, [*keys, "id"]).select(*keys, F.col("nbr").alias("id"), move.alias("move"))
    return moves.groupBy(*keys, "id", "move.level").agg(F.sum("move.n").alias("n")).where("n != 0")


def core_numbers(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, id, core)`` for every vertex of a canonical graph.

    Every vertex starts with its degree and takes the greatest ``k`` for which
    ``k`` of its neighbours have ``k`` or more, until no vertex changes.  A hub's
    neighbours are counted by level first, so its row stays short.  After a few
    sweeps over the whole graph these counts are stored.  From then on each
    round adds only what the last changes alter in them, and looks again only at
    the vertices concerned.
    """
    spark = edges.sparkSession
    ends = stored(vertex_ends(edges, keys), "graph_ends")
    cores = vertex_degrees(edges, keys).withColumnRenamed("degree", "core")
    for _ in range(SWEEPS):
        cores = _by_level(_neighbour_levels(ends, cores, keys), keys).select(*keys, "id", _h_index(F.col("levels")).alias("core"))
    cores, path, step = stored(cores, "core_numbers"), run_dir(spark, "neighbour_levels"), 0
    levels = _neighbour_levels(ends, cores, keys)
    schema = T.StructType([*levels.schema.fields, T.StructField("step", T.IntegerType())])
    levels.write.parquet(f"{path}/step=0")
    now = _by_level(spark.read.schema(schema).parquet(path), keys).select(*keys, "id", _h_index(F.col("levels")).alias("now"))
    fallen = cores.join(now, [*keys, "id"]).where("now < core").select(*keys, "id", F.col("core").alias("before"), F.col("now").alias("core"))
    while not (fallen := stored(fallen, "fallen_cores")).isEmpty():
        step += 1
        _moves(ends, fallen, keys).write.parquet(f"{path}/step={step}")
        levels = spark.read.schema(schema).parquet(path)
        concerned = levels.where(F.col("step") == step).select(*keys, "id").distinct()
        earlier = F.sum(F.when(F.col("step") < step, F.col("n")).otherwise(0))
        counts = levels.join(concerned, [*keys, "id"], "left_semi").groupBy(*keys, "id", "level").agg(
            F.sum("n").alias("n"), earlier.alias("earlier"))
        both = counts.groupBy(*keys, "id").agg(*[
            F.array_sort(F.collect_list(F.struct("level", F.col(n).alias("n")))).alias(n) for n in ("earlier", "n")])
        fallen = both.select(*keys, "id", _h_index(F.col("earlier")).alias("before"), _h_index(F.col("n")).alias("core")).where("core < before")
    counts = spark.read.schema(schema).parquet(path).groupBy(*keys, "id", "level").agg(F.sum("n").alias("n"))
    return _by_level(counts, keys).select(*keys, "id", _h_index(F.col("levels")).alias("core"))


def thinned(edges: DataFrame, degree: int, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """The edges of a canonical graph without most of those outside its ``degree``-core.

    Vertices with fewer neighbours go, then those that have too few without
    them, as long as each pass removes a tenth of the edges.  All edges of the
    core stay.
    """
    left, size = stored(edges, "thinned_edges"), None
    while size is None or 0 < left.count() < 0.9 * size:
        edges, size = left, left.count()
        strong = stored(vertex_degrees(edges, keys).where(F.col("degree") >= degree).drop("degree"), "strong_vertices")
        for end in ("src", "dst"):
            left = left.join(strong.withColumnRenamed("id", end), [*keys, end], "left_semi")
        left = stored(left.select(*keys, "src", "dst"), "thinned_edges")
    return left
