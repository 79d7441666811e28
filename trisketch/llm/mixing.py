"""Mixing sources to target weights by repeating documents at random.

A source's target weight and size give its repetition rate: how often each of
its documents should appear on average.  A document's number of copies is drawn
from the Poisson distribution with that mean, by inverting the distribution at
a number hashed from the document and a seed.  So every document is decided on
its own, the result can be repeated, and no source is counted or cut in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import unused
from trisketch.workspace import stored

LARGEST_MEAN = 64
"""Larger means are drawn as sums of this many at most, where the distribution can be computed safely."""


def tempered_weights(documents: DataFrame, exponent: float = 0.5, source: str = "source") -> DataFrame:
    """``(source, weight)`` with each source weighted by a power of its document count.

    An exponent of 1 keeps the sources' shares and 0 makes them equal.
    """
    return documents.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _uniform(*keys: Column) -> Column:
    """A number from 0 to below 1, hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson(mean: Column, *keys: Column) -> Column:
    """A Poisson number with this mean, which the keys determine."""

    def draw(part: Column) -> Column:
        u, each = _uniform(*keys, part), mean / parts
        first = F.struct(F.exp(-each).alias("p"), F.exp(-each).alias("below"), F.lit(0).alias("n"))
        steps = F.sequence(F.lit(1), F.ceil(each + 12 * F.sqrt(each) + 12).cast("int"))
        return F.aggregate(steps, first, lambda s, i: F.struct(
            (s["p"] * each / i).alias("p"), (s["below"] + s["p"] * each / i).alias("below"),
            (s["n"] + (u >= s["below"]).cast("int")).alias("n")))["n"]

    parts = F.greatest(F.lit(1), F.ceil(mean / LARGEST_MEAN).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + draw(part))


def repetition_rates(documents: DataFrame, weights: DataFrame, total: int | None = None, source: str = "source") -> DataFrame:
    """``(source, rate)``: the mean number of copies that gives every source its share of ``total`` documents.

    ``total`` defaults to the number of documents from sources with a weight.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("size")).alias("s")
    known = sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).where(F.col("weight") > 0)
    known = stored(known.select("s.source", "size", F.col("weight").cast("double")), "source_sizes")
    sums = known.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = (sums["size"] if total is None else total) / (sums["weight"] or math.inf) if sums["size"] else 0.0
    return known.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mix_sources(
    documents: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 0, source: str = "source",
    copy: str | None = None,
) -> DataFrame:
    """``documents`` repeated so that each source has its share by ``weights (source, weight)``, in random order.

    Sources without a positive weight are left out.  A null source is a source
    like any other.  ``copy`` names an added column that numbers a document's
    copies from 1, in place of a column of that name.  Rows equal in id and text
    get the same number of copies.
    """
    rates = stored(repetition_rates(documents, weights, total, source), "source_rates").alias("r")
    drawn = documents.alias("d").join(rates, F.col(f"d.{source}").eqNullSafe(F.col("r.source")))
    key = [F.lit(seed), F.col("d.doc_id"), F.xxhash64("d.text")]
    hashed, times, number, place = (unused(c, documents) for c in ("_mix_key", "_mix_copies", "_mix_copy", "_mix_place"))
    copies = drawn.select("d.*", F.xxhash64(*key).alias(hashed), poisson(F.col("r.rate"), *key).alias(times)).where(
        F.col(times) > 0).select("*", F.explode(F.sequence(F.lit(1), F.col(times))).alias(number))
    mixed = copies.withColumn(place, F.xxhash64(hashed, number)).repartition(place).sortWithinPartitions(place)
    named = [F.col(number).alias(copy)] if copy else []
    return mixed.select(*[F.col(f"`{c}`") for c in documents.columns if c != copy], *named)
