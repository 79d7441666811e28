"""Connected components of a link table, found by alternating star contraction.

Every round moves each node's links to the smallest node it is linked with,
first for its larger neighbours, then for its smaller ones, until each
component is one star around its smallest id.  This takes a number of rounds
that grows with the logarithm of the component sizes, not with their diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.workspace import stored


def _with_smallest(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``links (*keys, a, b)`` with the smallest ``b`` of each ``a`` as ``low``.

    Both sides of the join are read from files, so Spark can split the rows of
    a node with very many links over several tasks.
    """
    low = stored(links.groupBy(*keys, "a").agg(F.min("b").alias("low")), "lows")
    return links.join(low, [*keys, "a"])


def components(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, id, component)`` for every id in the links ``(*keys, a, b)``: the smallest id it can reach.

    Links with a null end are skipped; an empty table gives an empty result.
    """
    ends = F.array_sort(F.array("a", "b"))
    links = stored(
        links.where(F.col("a") != F.col("b")).select(*keys, ends[1].alias("a"), ends[0].alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64(*keys, "a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stored(links.union(links.select(*keys, "b", "a")), "links")
        large = _with_smallest(both, keys).where(F.col("b") > F.col("a")).select(
            *keys, F.col("b").alias("a"), F.least("a", "low").alias("b"))
        small = _with_smallest(stored(large.distinct(), "links"), keys)
        links = stored(
            small.where(F.col("b") != F.col("low")).select(*keys, F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select(*keys, "a", F.col("low").alias("b"))).distinct(), "links")
    return links.select(*keys, F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(*keys, "b", "b").distinct())
