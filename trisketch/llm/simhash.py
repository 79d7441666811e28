"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; each is the majority of that bit in the hashes of a
text's word shingles.  Equal fingerprints are merged by an aggregation.  The
distinct ones are sorted by the numbers of bits set in their four quarters and
cut into tiles.  Two fingerprints differ in at least as many bits as these
numbers differ, so a pair of tiles whose numbers lie too far apart is skipped;
every other pair of tiles is compared fully with *exclusive or* and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import texts
from trisketch.llm.components import forest
from trisketch.operators.components import components
from trisketch.workspace import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

TILE = 16_384
"""Most fingerprints of one tile."""

_AT_ONCE = 1 << 16
_ROWS = 32
_QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of other characters than ASCII white space, with A-Z in
    lower case; a shingle is ``words`` of them joined by spaces and hashed
    with XXH64.  A shorter text is one shingle; a text without words gives 0.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*[islice(found, i, None) for i in range(width)]))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total, ones = len(found) - width + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, _AT_ONCE):
        some = np.fromiter(hashes, dtype="<u8", count=min(_AT_ONCE, total - start))
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column as a signed 64-bit number; null counts as the empty text."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, words) for t in texts(column)), dtype=np.uint64, count=len(column))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted fingerprints packed into rows of at most ``TILE``, named by their first one."""
    held: list[np.ndarray] = []

    def tiles(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held
        rows = np.concatenate(held, axis=1) if held else np.zeros((2, 0), dtype=np.int64)
        end = rows.shape[1] if last else rows.shape[1] // TILE * TILE
        for start in range(0, end, TILE):
            prints, ids = rows[:, start : min(start + TILE, end)]
            ones = np.stack([np.bitwise_count(prints.view(np.uint64) & np.uint64(q)) for q in _QUARTERS])
            yield pa.RecordBatch.from_pydict({
                "tile": pa.array([int(prints[0])], pa.int64()),
                "low": pa.array([ones.min(axis=1).tolist()], pa.list_(pa.int32())),
                "high": pa.array([ones.max(axis=1).tolist()], pa.list_(pa.int32())),
                "prints": pa.array([prints.tobytes()], pa.binary()),
                "ids": pa.array([ids.tobytes()], pa.binary()),
            })
        held = [rows[:, end:]]

    for batch in batches:
        held.append(np.stack([batch.column("print").to_numpy(), batch.column("id").to_numpy()]))
        yield from tiles(False)
    yield from tiles(True)


def _links(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(a), _ROWS):
        near = np.bitwise_count(a[start : start + _ROWS, None] ^ b[None, :]) <= radius
        if near.any():
            i, j = np.nonzero(near)
            yield i + start, j


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                prints, ids, others, other_ids = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), dtype=kind)
                    for c, kind in (("prints", np.uint64), ("ids", np.int64), ("prints_b", np.uint64), ("ids_b", np.int64))
                )
                a = b = np.zeros(0, dtype=np.int64)
                for i, j in _links(prints, others, radius):
                    a, b = np.append(a, ids[i]), np.append(b, other_ids[j])
                    if len(a) > 1 << 18:
                        a, b = forest(a, b)
                a, b = forest(a, b)
                if len(a):
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return compare


def linked_fingerprints(distinct: DataFrame, radius: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that join all ids of ``distinct (print, id)`` within ``radius`` bits.

    Each pair of tiles returns a spanning forest of its links, not every pair.
    """
    spark = distinct.sparkSession
    ones = [F.bit_count(F.col("print").bitwiseAND(F.lit(_signed(q)))) for q in _QUARTERS]
    sorted_prints = distinct.repartitionByRange(max(1, -(-distinct.count() // tile)), *ones, "print")
    tiles = stored(
        sorted_prints.sortWithinPartitions(*ones, "print").select("print", "id").mapInArrow(
            _pack, "tile long, low array<int>, high array<int>, prints binary, ids binary"), "simhash_tiles")
    # Two tiles can hold a link only if some number of bits in the first quarter of one is near one of the other.
    bounds = tiles.select("tile", "low", "high")
    a = bounds.select("*", F.explode(F.sequence(F.col("low")[0], F.col("high")[0] + radius)).alias("ones")).alias("a")
    b = bounds.select("*", F.explode(F.sequence(F.col("low")[0], F.col("high")[0] + radius)).alias("ones")).alias("b")
    gap = sum(
        F.greatest(F.lit(0), F.col("a.low")[q] - F.col("b.high")[q], F.col("b.low")[q] - F.col("a.high")[q])
        for q in range(len(_QUARTERS))
    )
    pairs = (
        a.join(b, (F.col("a.ones") == F.col("b.ones")) & (F.col("a.tile") <= F.col("b.tile")) & (gap <= radius))
        .select(F.col("a.tile").alias("tile"), F.col("b.tile").alias("tile_b")).distinct()
    )
    others = tiles.select(F.col("tile").alias("tile_b"), F.col("prints").alias("prints_b"), F.col("ids").alias("ids_b"))
    both = pairs.join(tiles.select("tile", "prints", "ids"), "tile").join(others, "tile_b")
    spread = both.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spread.select("prints", "ids", "prints_b", "ids_b").mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, print, component_id)`` for each row of ``documents (doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  All texts without words share fingerprint 0 and are linked like
    any others.  Rows that share an id count as one document.  A row without
    an id has a fingerprint but links nothing, and gets no component unless
    its fingerprint is that of documents with an id.
    """
    prints = stored(documents.select("doc_id", fingerprint_column(F.col("text"), words).alias("print")), "simhash_prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "simhash_distinct")
    found = components(linked_fingerprints(distinct.where(F.col("id").isNotNull()), radius))
    classes = stored(
        distinct.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component_id")),
        "simhash_classes")
    return prints.join(classes, "print").select("doc_id", "print", "component_id")
