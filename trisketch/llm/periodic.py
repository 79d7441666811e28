"""Periodic runs: stretches of a text that repeat the same words three times or more.

Periods are searched octave by octave, each from one power of two to the next.
A document is cut into overlapping tiles whose size grows with the octave, so
every tile can be solved on its own, wherever Spark puts it.  Borders are set
within a tile at a distance that no run of the octave can slip between.  At
each border, Z-functions of the words after and before it tell for all periods
at once how far the words go on repeating in both directions.  Runs longer than
a tile come back in pieces, which are stitched together by document and period.

Borders around which no eight words repeat within the octave can't lie in a
run.  They are left out early, so ordinary texts make no tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.batches import row_key, texts, words_of
from trisketch.workspace import stored

LEAST_WORDS = 24
LEAST_PERIODS = 3
"""A run has this many words and this many periods at least."""

SEEN = 8
"""Words that repeat on one side of some border in every run."""

TILE = 1_024
"""Words between the starts of tiles, or the distance of two borders if that is more."""

RUNS = "array<struct<start: long, length: long, period: long>>"


def z_function(word: Sequence[int]) -> list[int]:
    """For each place, how long the text from there on equals its own beginning."""
    n, left, right = len(word), 0, 0
    found = [n] + [0] * (n - 1)
    for i in range(1, n):
        same = min(right - i, found[i - left]) if i < right else 0
        while i + same < n and word[same] == word[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        found[i] = same
    return found


def octaves(words: int) -> Iterator[tuple[int, int, int]]:
    """``(low, high, distance)``: periods from ``low`` to below ``high``, and how far their borders lie apart.

    Words repeat at two periods' length in a run, or at 17 places if its period
    is below 8, so one of the borders lies among them.
    """
    yield 1, SEEN, 2 * SEEN
    low = SEEN
    while LEAST_PERIODS * low <= words:
        yield low, 2 * low, 2 * low
        low *= 2


def borders(words: np.ndarray, low: int, high: int, distance: int, grams: np.ndarray) -> np.ndarray:
    """The borders beside which ``SEEN`` words repeat after some period of the octave; ``grams`` has their hashes."""
    rows = -(-(len(words) + 1) // distance)
    found = np.zeros(rows, dtype=bool)
    for shift in (0, SEEN):  # words after the border, then those before it
        table = np.zeros(rows * distance, dtype=np.uint64)
        table[shift : shift + len(grams)] = grams[: len(table) - shift]
        table = table.reshape(rows, distance)
        real = slice(shift > 0, -(-(len(grams) + shift) // distance))
        found[real] |= (table[real, low:high] == table[real, :1]).any(axis=1)
    return np.flatnonzero(found) * distance


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(octave, start, borders, words)`` of the tiles that may hold a run; borders count from the tile's start."""
    if len(words) < LEAST_WORDS:
        return
    grams = np.zeros(len(words) - SEEN + 1, dtype=np.uint64)
    for i in range(SEEN):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - SEEN + 1 + i].astype(np.uint64) + np.uint64(1)
    for low, high, distance in octaves(len(words)):
        found = borders(words, low, high, distance, grams)
        step = max(TILE, distance)
        for core in np.unique(found // step) * step:
            start = max(0, core - distance)
            own = found[(found >= core) & (found < core + step)] - start
            yield low, start, own, words[start : core + step + distance]


def pieces(words: list[int], border: int, low: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)``: the places around a border whose words come again one period later.

    Only periods of one octave are looked at, and only as far as the next
    borders.  Pieces too short for a run are left out unless they go on there.
    """
    high, distance = (SEEN, 2 * SEEN) if low < SEEN else (2 * low, 2 * low)
    after = z_function(words[border : border + 2 * distance])
    before = words[max(0, border - distance) : border][::-1]
    reach = min(high - 1, len(words) - border)
    behind = z_function([*before, -1, *words[max(0, border - distance) : border + reach][::-1]])
    periods = np.arange(low, min(high, reach + 1))
    if not len(periods):
        return
    right = np.minimum(np.array([*after, 0])[periods], distance)
    left = np.array([*behind, 0])[len(before) + 1 + reach - periods]
    long = left + right >= np.maximum((LEAST_PERIODS - 1) * periods, LEAST_WORDS - periods)
    goes_on = (left == distance) | (right == distance)
    # A period whose words themselves repeat a shorter one belongs to a run of that one.
    ends = np.maximum.accumulate(np.arange(1, len(after)) + after[1:]) if len(after) > 1 else np.zeros(0, dtype=int)
    shortest = np.searchsorted(ends, periods) + 1
    own = (shortest >= periods) | (periods % shortest > 0)
    for i in np.flatnonzero((long | goes_on) & own):
        yield int(periods[i]), border - int(left[i]), border + int(right[i])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(texts(batch.column("text"))):
            first: dict[bytes, int] = {}
            words = words_of(text)
            ids = np.fromiter(map(first.setdefault, words, range(len(words))), dtype=np.int32, count=len(words))
            for octave, start, own, part in tiles(ids):
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(row, 1), pa.array([octave], pa.int64()), pa.array([start], pa.int64()),
                    pa.array([own.tolist()], pa.list_(pa.int64())), pa.array([part.tobytes()], pa.binary())],
                    ["key", "octave", "start", "borders", "words"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words = np.frombuffer(batch.column("words")[row].as_buffer(), dtype=np.int32).tolist()
            octave, start = batch.column("octave")[row].as_py(), batch.column("start")[row].as_py()
            found = [p for border in batch.column("borders")[row].as_py() for p in pieces(words, border, octave)]
            if found:
                period, low, high = np.array(found, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array([row] * len(found))), pa.array(period), pa.array(low + start), pa.array(high + start)],
                    ["key", "period", "low", "high"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with the periodic runs of ``text`` as the column ``runs``, sorted by start and period.

    A run is a stretch of consecutive words in which words one ``period`` apart
    are the same, that no neighbouring word continues, and that holds at least
    24 words and three periods.  ``start`` counts words from 0, ``length`` is in
    words and ``period`` is the smallest one.  Texts without runs, null and
    empty ones included, get an empty list.  Repeated rows get the same runs.
    A column already named ``runs`` is replaced.
    """
    keyed = documents.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    kind = keyed.schema["key"].dataType.simpleString()
    cut = keyed.mapInArrow(
        _cut, f"key {kind}, octave long, start long, borders array<long>, words binary")
    spark = documents.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))  # stated, as tiles are small but take long
    found = cut.repartition(tasks, "key", "octave", "start").mapInArrow(_solve, f"key {kind}, period long, low long, high long")
    order = Window.partitionBy("key", "period").orderBy("low", "high")
    so_far = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = stored(found, "run_pieces").withColumn("new", F.coalesce(F.col("low") > so_far, F.lit(False)).cast("int"))
    stretches = stretches.withColumn("stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = stretches.groupBy("key", "period", "stretch").agg(F.min("low").alias("start"), F.max("high").alias("end"))
    runs = runs.select("key", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    lists = stored(runs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")), "periodic_runs")
    # The lists grow with the documents, so both are always shuffled, at small sizes too.
    both = documents.alias("d").join(lists.hint("merge").alias("r"), row_key(F.col("d.doc_id"), F.col("d.text")) == F.col("r.key"), "left")
    return both.select(
        *[F.col(f"d.`{c}`") for c in documents.columns if c != "runs"], F.coalesce("r.runs", F.array().cast(RUNS)).alias("runs"))


def strongest(runs: Column) -> Column:
    """The run with the most periods, the first of equals; null if there is none."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def collapse(text: Column, runs: Column) -> Column:
    """The words of a text joined by spaces, with only the first period of each run; null gives the empty text."""

    @F.arrow_udf("string")
    def collapsed(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts(column), found):
            words = words_of(text)
            if len(some):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                start, length, period = (some.values.field(c).to_numpy() for c in ("start", "length", "period"))
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return collapsed(text, runs)
