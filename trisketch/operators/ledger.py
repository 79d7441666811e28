"""Triangle counts of growing graphs, kept by the date on which edges arrive.

The state is a folder with two tables: ``edges``, every edge with the first
date on which it was loaded, and ``closings``, the triangles that close per
date.  A load gives a new state from the one before, which stays as it was, so
a failed load can be repeated.  Only triangles around new edges, or edges that
turn out to be older than known, are listed.  A load that holds nothing new
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH_KEYS
from trisketch.operators.triangles import list_triangles


def utc_date(time: F.Column) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def first_loads(rows: DataFrame, keys: Sequence[str] = GRAPH_KEYS, loaded_at: str = "loaded_at") -> DataFrame:
    """``(*keys, src, dst, since)``: the canonical edges of raw rows with the date of their first load."""
    s, d = F.col("src"), F.col("dst")
    return rows.where(s != d).groupBy(*keys, F.least(s, d).alias("src"), F.greatest(s, d).alias("dst")).agg(
        utc_date(F.min(loaded_at)).alias("since"))


def _around(edges: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The edges that touch a vertex of a changed edge: they hold every triangle with a changed edge."""
    ends = changed.select(*keys, F.explode(F.array("src", "dst")).alias("id")).distinct()
    touching = [edges.join(ends.withColumnRenamed("id", end), [*keys, end], "left_semi").select(*edges.columns) for end in ("src", "dst")]
    return touching[0].union(touching[1]).distinct()


def add_load(rows: DataFrame, out: str, previous: str | None = None, keys: Sequence[str] = GRAPH_KEYS) -> None:
    """Write the state after loading ``rows (*keys, src, dst, loaded_at)`` to the new folder ``out``.

    ``previous`` is the folder of the state before, if there is one.
    """
    spark = rows.sparkSession
    loaded = first_loads(rows, keys)
    if previous is None:
        merged = loaded.select("*", F.lit(None).cast("date").alias("before"))
    else:
        known = spark.read.parquet(f"{previous}/edges").select(*keys, "src", "dst", F.col("since").alias("before"))
        merged = known.join(loaded, [*keys, "src", "dst"], "full").select(
            *keys, "src", "dst", F.least("since", "before").alias("since"), "before")
    merged.write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    near = edges if previous is None else _around(edges, edges.where(~F.col("since").eqNullSafe(F.col("before"))), keys)
    found = list_triangles(near.select(*keys, "src", "dst"), keys)
    sides = (("u", "w"), ("u", "x"), ("w", "x"))
    for i, (a, b) in enumerate(sides):
        dates = edges.select(*keys, F.col("src").alias("s"), F.col("dst").alias("d"), F.struct("since", "before").alias(f"side{i}"))
        found = found.withColumns({"s": F.least(a, b), "d": F.greatest(a, b)}).join(dates, [*keys, "s", "d"]).drop("s", "d")
    since, before = ([F.col(f"side{i}.{name}") for i in range(3)] for name in ("since", "before"))
    was_closed = before[0].isNotNull() & before[1].isNotNull() & before[2].isNotNull()
    changes = F.array(
        F.struct(F.greatest(*since).alias("load_date"), F.lit(1).alias("n")),
        F.struct(F.when(was_closed, F.greatest(*before)).alias("load_date"), F.lit(-1).alias("n")))
    closings = found.select(*keys, F.explode(changes).alias("c")).select(*keys, "c.load_date", F.col("c.n").cast("bigint").alias("triangles"))
    closings = closings.where(F.col("load_date").isNotNull())
    if previous is not None:
        closings = closings.union(spark.read.parquet(f"{previous}/closings").select(*closings.columns))
    closings.groupBy(*keys, "load_date").agg(F.sum("triangles").alias("triangles")).write.parquet(f"{out}/closings")


def read_ledger(spark: SparkSession, state: str, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, load_date, new_edges, new_triangles, n_edges, triangles)`` for each date with a new edge."""
    new = spark.read.parquet(f"{state}/edges").groupBy(*keys, F.col("since").alias("load_date")).agg(F.count("*").alias("new_edges"))
    closed = spark.read.parquet(f"{state}/closings").withColumnRenamed("triangles", "new_triangles")
    days = new.join(closed, [*keys, "load_date"], "left").fillna(0, ["new_triangles"])
    so_far = Window.partitionBy(*keys).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        *keys, "load_date", "new_edges", "new_triangles",
        F.sum("new_edges").over(so_far).alias("n_edges"), F.sum("new_triangles").over(so_far).alias("triangles"))
