"""Near-duplicate embeddings by an inverted multi-index.

The two halves of a vector have codebooks of their own, whose product is a fine
grid of cells.  Every vector lives in the cell of its nearest codes.  A
multi-sequence traversal then visits other cells, nearest first, until they hold
the wanted share of the places where a neighbour at the threshold can lie.
Vectors that meet in a cell are compared exactly, in tiles.

Copies of vectors make up most of the work, so few are sent: equal vectors
travel as one, cells are large, and of two cells only one sends to the other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import sampled
from trisketch.llm.components import forest
from trisketch.llm.vectors import check_lengths, matrix, usable
from trisketch.operators.components import components
from trisketch.workspace import stored

SIMILARITY = 0.95
RECALL = 0.99
"""Share of neighbours at the threshold that a vector's cells should hold."""

SAMPLE = 10_000
"""About how many vectors the codebooks are fitted on."""

MAX_CODES = 1_024
"""Most codes of a half; the grid has the square of it."""

PER_CELL = 1_024
"""Mean number of vectors in a cell that the number of codes aims at."""

TILE = 8_192
"""Most vectors that one part of a cell is expected to hold, visitors included."""


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how far over cell borders neighbours are looked for.

    ``spreads`` holds for each half and pair of codes twice their distance times
    the spread of vectors along the line between them, the unit of ``reach``.
    """

    books: tuple[np.ndarray, np.ndarray]
    spreads: tuple[np.ndarray, np.ndarray]
    reach: float

    @staticmethod
    def fit(sample: np.ndarray, codes: int, similarity: float, recall: float, rounds: int = 8) -> MultiIndex:
        """k-means on unit vectors, then the reach that finds the wanted share of neighbours at the threshold.

        Vectors often vary mostly along a few directions, and near copies differ
        along the same ones.  So the reach is measured: each vector of the
        sample gets a neighbour in the direction in which two others differ.
        The vectors measured with are kept out of the codebooks if there are
        enough of them, as codes lie nearer to the vectors they were fitted on.
        """
        half = sample.shape[1] // 2
        held_out = len(sample) // 5 if len(sample) >= 5 * codes else 0
        fitted, tried = sample[held_out:], sample[:held_out] if held_out else sample
        books, spreads = [], []
        for part in (fitted[:, :half], fitted[:, half:]):
            centres = part[: min(codes, len(part))].copy()
            for _ in range(rounds):
                near = np.argmin((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1)
                size = np.bincount(near, minlength=len(centres))
                sums = np.stack([np.bincount(near, column, len(centres)) for column in part.T], axis=1) if half else centres
                centres[size > 0] = sums[size > 0] / size[size > 0, None]
            books.append(np.unique(centres, axis=0))
            middle = part - part.mean(axis=0)
            products = books[-1] @ (middle.T @ middle / len(part)) @ books[-1].T
            own = np.diag(products)
            spreads.append(2 * np.sqrt(np.maximum(own[:, None] + own - 2 * products, 1e-24)))
        index = MultiIndex(tuple(books), tuple(spreads), math.inf)
        tried = tried[np.sort(np.unique(tried, axis=0, return_index=True)[1])]  # repeats differ in no direction
        return replace(index, reach=float(np.quantile(index._crossed(tried, similarity), recall, method="higher")))

    def _crossed(self, vectors: np.ndarray, similarity: float) -> np.ndarray:
        """How far from each vector the cell of a made-up neighbour at the threshold is."""
        away = np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0)
        away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        others = similarity * vectors + math.sqrt(max(0.0, 1 - similarity**2)) * away
        half, found = vectors.shape[1] // 2, []
        for start in range(0, len(vectors), 256):
            rows = slice(start, start + 256)
            gaps = []
            for h, columns in enumerate((slice(None, half), slice(half, None))):
                home = self._borders(others[rows, columns], h).argmin(axis=1)
                gaps.append(self._borders(vectors[rows, columns], h)[np.arange(len(home)), home])
            found.append(np.hypot(*gaps))
        return np.concatenate(found)

    def _borders(self, part: np.ndarray, half: int) -> np.ndarray:
        """For each row how far the border to each code's region is; 0 for its own code."""
        away = (self.books[half] ** 2).sum(axis=1) - 2 * part @ self.books[half].T
        own = away.argmin(axis=1)
        return (away - away[np.arange(len(part)), own][:, None]) / self.spreads[half][own]

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells that each unit vector is sent to: its own, then those within reach that its own one sends to.

        Neighbours in two cells need to meet in one of them only, so each pair
        of cells has one sender.  Parity decides, so that no cell gets all.
        """
        half = vectors.shape[1] // 2
        found = []
        for start in range(0, len(vectors), 64):
            block = vectors[start : start + 64]
            away = [self._borders(block[:, :half], 0), self._borders(block[:, half:], 1)]
            codes = [np.argsort(a, axis=1, kind="stable") for a in away]
            away = [np.take_along_axis(a, c, axis=1) for a, c in zip(away, codes)]
            for codes_a, away_a, codes_b, away_b in zip(codes[0], away[0], codes[1], away[1]):
                visited, queue = [], [(0.0, 0, 0)]
                while queue:
                    away, i, j = heappop(queue)
                    if away > self.reach:
                        break
                    cell = int(codes_a[i]) * len(self.books[1]) + int(codes_b[j])
                    if not visited or (cell < visited[0]) == ((cell + visited[0]) % 2 == 0):
                        visited.append(cell)
                    if j + 1 < len(codes_b):
                        heappush(queue, (math.hypot(away_a[i], away_b[j + 1]), i, j + 1))
                    if j == 0 and i + 1 < len(codes_a):
                        heappush(queue, (float(away_a[i + 1]), i + 1, 0))
                found.append(visited)
        return found


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = matrix(column)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares of extreme components overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(similarity: float):
    def links(rows: pa.Table) -> pa.Table:
        """Links between two parts of a cell, or within one; visitors are only compared with vectors that live there.

        ``n`` adds to the links of ``id``.  Rows with another ``b`` hold a
        spanning forest of the links.
        """
        ids, copies, part = (rows.column(c).to_numpy() for c in ("vec_id", "copies", "part"))
        lives = rows.column("lives").to_numpy(zero_copy_only=False)
        exact = _unit(rows.column("vector"))
        rough, margin = exact.astype(np.float32), exact.shape[1] * 2.0**-23
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        if low == high:
            meetings = [(lives, lives), (~lives, lives)]
        else:
            meetings = [(part == low, lives & (part == high)), (~lives & (part == high), lives & (part == low))]
        n = np.zeros(len(ids))
        left = right = np.zeros(0, dtype=np.int64)
        for a, b in meetings:
            a, b = np.flatnonzero(a), np.flatnonzero(b)
            rough_b, exact_b = rough[b], exact[b]
            for start in range(0, len(a) if len(b) else 0, 256):
                at = a[start : start + 256]
                cosine = rough[at] @ rough_b.T
                linked = cosine >= similarity
                unsure = (np.abs(cosine - similarity) <= margin).any(axis=1)
                linked[unsure] = exact[at[unsure]] @ exact_b.T >= similarity
                if low == high and lives[at[0]]:
                    linked &= at[:, None] < b  # each pair once
                i, j = np.nonzero(linked)
                if len(i):
                    i, j = at[i], b[j]
                    n += np.bincount(i, copies[j], len(n)) + np.bincount(j, copies[i], len(n))
                    left, right = forest(np.append(left, ids[i]), np.append(right, ids[j]))
        some = n > 0
        return pa.table({
            "id": np.concatenate([ids[some], left]), "b": np.concatenate([ids[some], right]),
            "n": np.concatenate([n[some].astype(np.int64), np.zeros(len(left), dtype=np.int64)]),
        })

    return links


def _hashes(vector: str) -> Column:
    return F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))


def _repeated(good: DataFrame) -> DataFrame:
    """``(vec_id, hashes, first, copies)`` for the ids that have several rows or share their vector with other ids.

    ``first`` is the smallest id with the same vector and ``copies`` their number.
    """
    one = good.select("vec_id", _hashes("vector").alias("hashes")).groupBy("vec_id").agg(
        F.min("hashes").alias("hashes"), F.count("*").alias("rows"))
    groups = one.groupBy("hashes").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    groups = stored(groups.where(F.col("copies") > 1), "equal_vectors")
    known = one.join(groups, "hashes", "left").where((F.col("rows") > 1) | F.col("first").isNotNull())
    return stored(known.select(
        "vec_id", "hashes", F.coalesce("first", "vec_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies")),
        "repeated_vectors")


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, sample: int = SAMPLE, tile: int = TILE,
    per_cell: int = PER_CELL,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors (vec_id, embedding)``.

    Two vectors are linked if their cosine is ``similarity`` or more and they
    meet in the index.  ``n_links`` counts the other ids that a vector is linked
    with, ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the vector with that id.  Vectors that are null, empty, all zero or
    hold null or non-finite components are linked with nothing.  Rows that
    share an id get the same result; if their vectors differ, one of them, chosen
    by hash, stands for the id.  Rows without an id have no links and a null component.
    """
    spark = vectors.sparkSession
    good = vectors.where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda c: c != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    check_lengths(good, "vector")
    total = good.count()
    ids = vectors.select("vec_id")
    if not total:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                          F.col("vec_id").isNotNull().alias("kept"))
    repeated = _repeated(good)
    leaders = good.join(repeated.where(F.col("vec_id") == F.col("first")), "vec_id").where(_hashes("vector") == F.col("hashes"))
    compared = good.join(repeated, "vec_id", "left_anti").select("*", F.lit(1).cast("long").alias("copies")).union(
        leaders.select("vec_id", "vector", "copies").dropDuplicates(["vec_id"]))

    rows = sampled(good, sample, "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").collect()
    codes = min(MAX_CODES, max(1, math.isqrt(total // per_cell)))
    index = MultiIndex.fit(_unit(pa.array([r["vector"] for r in rows])), codes, similarity, recall)

    @F.arrow_udf("array<long>")
    def visits(column: pa.Array) -> pa.Array:
        return pa.array(index.cells(_unit(column)) if len(column) else [], pa.list_(pa.int64()))

    # The cells are found twice, once to count and once to send, as storing them with the vectors would take more disk.
    sent = compared.select("*", F.posexplode(visits(F.col("vector"))).alias("place", "cell"))
    # Cells that get many vectors are cut into parts, and every two parts meet.
    sizes = stored(sent.groupBy("cell").count().where(F.col("count") > tile).select(
        "cell", F.ceil(F.col("count") / tile).cast("long").alias("parts")), "large_cells")
    parts = F.coalesce("parts", F.lit(1))
    tiles = sent.join(sizes, "cell", "left").select(
        "cell", "vec_id", "vector", "copies", (F.col("place") == 0).alias("lives"),
        F.pmod(F.xxhash64("vec_id"), parts).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"),
    ).select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).drop("other")
    found = stored(tiles.groupBy("cell", "low", "high").applyInArrow(_links(similarity), "id long, b long, n long"), "vector_links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = components(found.where(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b"))
    linked = stored(counts.join(classes, "id", "left"), "vector_classes").withColumnRenamed("id", "first")
    led = ids.join(repeated.select("vec_id", "first", "copies"), "vec_id", "left").select(
        "vec_id", F.coalesce("first", F.col("vec_id").cast("long")).alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))
    component = F.coalesce("component", "first")
    return led.join(linked, "first", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
