"""Removal of boilerplate lines: lines that appear on many different sites.

The number of sites of a line is estimated from a HyperLogLog sketch, which
merges across tasks like a sum.  Lines whose estimate lies near the threshold
are counted again exactly.  A line found on enough sites stays in its first
document and goes from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from trisketch.workspace import stored


MIN_SITES = 10
"""Sites from which on a line counts as boilerplate."""

SKETCH_BITS = 10
"""Binary logarithm of the registers in a line's sketch."""

SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
"""Three standard errors of an estimate, relative to it."""


def line_hashes(text: Column) -> Column:
    """Hashes of the lines of a text that hold more than white space, in order, null for the others."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line)))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, first)`` for the lines of ``lines (doc_id, site, line)`` that ``min_sites`` sites or more have.

    ``first`` is the smallest id of a document with the line.  Null sites don't count.
    """
    spread = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first"))
        .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR)),
        "line_spread")
    certain = F.col("sites") > min_sites * (1 + SKETCH_ERROR)
    exact = (
        lines.join(spread.where(~certain).select("line", "first"), "line").groupBy("line", "first")
        .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where(certain).select("line", "first").union(exact.select("line", "first"))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``documents`` with the lines that ``min_sites`` sites or more share removed from ``text``.

    Every such line stays in the document with the smallest ``doc_id`` that has
    it, so each text survives somewhere.  All rows and other columns are
    kept.  A text may become empty; null texts stay null.  Lines are compared
    as they are; lines of white space only are never removed.  Rows without a
    ``doc_id`` count for the spread of their lines, but keep their text.
    """
    hashed = documents.select("doc_id", F.col(site).alias("site"), F.explode(line_hashes(F.col("text"))).alias("line"))
    lines = stored(hashed.where(F.col("line").isNotNull()), "lines")
    widespread = stored(widespread_lines(lines, min_sites), "widespread_lines")
    removed = (
        lines.join(widespread, "line").where(F.col("doc_id") != F.col("first"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    )
    # The lists of removed lines grow with the documents, so both are always shuffled, at small sizes too.
    removed = stored(removed, "removed_lines").hint("merge").alias("removed")
    kept = documents.alias("d").join(removed, F.col("d.doc_id") == F.col("removed.doc_id"), "left")
    text = F.col("d.text")
    line_kept = F.filter(
        F.split(text, "\n"), lambda line: ~F.array_contains(F.col("removed.lines"), F.xxhash64(line)))
    cleaned = F.when(F.col("removed.lines").isNull(), text).otherwise(F.array_join(line_kept, "\n")).alias("text")
    return kept.select(*[cleaned if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])
