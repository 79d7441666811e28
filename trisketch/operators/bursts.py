"""Bursts: stretches of time in which an item keeps arriving without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(
    events: DataFrame, pause: int, least: int, keys: Sequence[str] = ("feed", "item"), at: str = "received_at"
) -> DataFrame:
    """``(*keys, start_at, end_at, freq, peak_freq)``: the bursts of ``least`` events or more.

    A burst ends when no event of its key follows within ``pause`` seconds.
    Times are cut to whole seconds and ``peak_freq`` is the most events in one of
    them.  Events without a time are left out.  They are counted by second
    first, so a key's rows grow with the time it covers, not with its traffic.
    """
    if pause < 0 or least < 1:
        raise ValueError(f"a pause of 0 seconds and 1 event are the least, got {pause} and {least}")
    seconds = events.where(F.col(at).isNotNull()).groupBy(*keys, F.unix_seconds(at).alias("second")).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*keys).orderBy("second")
    starts = F.coalesce(F.col("second") - F.lag("second").over(in_order) > pause, F.lit(False)).cast("int")
    numbered = seconds.select("*", starts.alias("starts")).select("*", F.sum("starts").over(in_order).alias("burst"))
    return numbered.groupBy(*keys, "burst").agg(
        F.timestamp_seconds(F.min("second")).alias("start_at"), F.timestamp_seconds(F.max("second")).alias("end_at"),
        F.sum("n").alias("freq"), F.max("n").alias("peak_freq"),
    ).where(F.col("freq") >= least).drop("burst")
