"""Removal of passages that appear more than once anywhere in a corpus.

A window is a fixed number of consecutive words.  Each window has an anchor,
the one of its short word sequences with the smallest hash.  Equal windows have
equal anchors, so windows can be dealt to shards by anchor and still meet all
their copies.  Successive windows with one anchor travel as one segment.

1. Segments whose anchor appears once can't hold a repeated window and go.
2. Segments with the same words are merged, however many documents share them.
3. Each shard puts its segments into a compressed full-text index and searches
   it for all of them from back to front.  The matching statistics tell which
   windows occur again.
4. The windows found are mapped back to all documents that hold them.

If very many different segments share an anchor, such as the borders of a
passage that stands in a large part of all documents, no single shard could
hold them.  Their windows are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import row_key, texts, words_of
from trisketch.llm.fm_index import FmIndex, occurrences
from trisketch.workspace import stored

WINDOW = 35
ANCHOR = 8
"""Words of an anchor."""

SHARD = 1 << 18
"""Mean number of words in a shard's index."""

CROWDED = 1_000
"""Different segments of one anchor up to which they share a shard."""

SPANS = "array<struct<start: long, end: long>>"


def word_hashes(text: str) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def segments(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, windows, anchor)`` of a text's segments; each window lies in one of them."""
    width = min(ANCHOR, window)
    if len(words) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i : len(grams) + i]
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    views = np.lib.stride_tricks.sliding_window_view(grams, window - width + 1)
    anchor = views.argmin(axis=1) + np.arange(len(views))
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return start, np.diff(np.append(start, len(views))), grams[anchor[start]]


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, text in enumerate(texts(batch.column("text"))):
                words = word_hashes(text)
                start, n, anchor = segments(words, window)
                data = words.tobytes()
                hashes = [xxhash.xxh64_intdigest(data[8 * i : 8 * (i + k + window - 1)]) for i, k in zip(start.tolist(), n.tolist())]
                rows.append(np.full(len(start), row))
                columns.append((start, n, anchor.view(np.int64), np.array(hashes, dtype=np.uint64).view(np.int64)))
            start, n, anchor, content = (np.concatenate(c) for c in zip(*columns))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(np.concatenate(rows))), pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(anchor), pa.array(content)],
                ["key", "start", "windows", "anchor", "content"])

    return cut


def _look_up(window: int):
    """The words of wanted segments, from packed texts."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, wanted in zip(batch.column("packed"), batch.column("wanted")):
                words = word_hashes(unpack(packed))
                some = pa.RecordBatch.from_struct_array(wanted.values)
                ends = zip(some.column("start").to_pylist(), some.column("windows").to_pylist())
                passages = [words[i : i + k + window - 1].tobytes() for i, k in ends]
                yield pa.RecordBatch.from_arrays(
                    [*[some.column(c) for c in ("anchor", "content", "copies", "crowded")], pa.array(passages, pa.binary())],
                    ["anchor", "content", "copies", "crowded", "words"])

    return look_up


def pack(text: Column) -> Column:
    """A compressed text, to be shuffled with less data than Spark's own compression leaves."""

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        coded = [t.encode("utf-8", "replace") for t in texts(column)]
        return pa.array([len(t).to_bytes(8, "little") + pa.compress(t, codec="zstd", asbytes=True) for t in coded], pa.binary())

    return packed(text)


def unpack(packed: pa.BinaryScalar) -> str:
    data = packed.as_buffer()
    return pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), codec="zstd", asbytes=True).decode()


def _search(window: int):
    """The repeated windows of a shard's segments, as ranges of their places in a segment."""

    def search(shard: pa.Table) -> pa.Table:
        parts = [np.frombuffer(words.as_buffer(), dtype=np.uint64) for words in shard.column("words")]
        again = np.flatnonzero(shard.column("copies").to_numpy() > 1)  # stands for all further copies
        lengths = np.array([len(p) for p in [*parts, *[parts[i] for i in again]]])
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, dtype=np.int64)
        within = np.ones(len(text), dtype=bool)
        within[ends] = False  # symbol 0 keeps the segments apart
        text[within] = np.unique(np.concatenate([*parts, *[parts[i] for i in again]]), return_inverse=True)[1] + 1
        own = slice(0, len(parts))
        part, place, n = occurrences(FmIndex(text, window), text, (ends - lengths)[own], lengths[own], window)
        part, place = part[n > 1], place[n > 1]
        order = np.lexsort([place, part])
        part, place = part[order], place[order]
        new = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(place) != 1))[: len(part)])
        last = np.append(new[1:], len(part))[: len(new)] - 1
        rows = pa.array(part[new])
        return pa.table({
            "anchor": shard.column("anchor").take(rows), "content": shard.column("content").take(rows),
            "low": pa.array(place[new], pa.int64()), "high": pa.array(place[last] + 1, pa.int64())})

    return search


def _windows(window: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in enumerate(batch.column("words")):
                data = words.as_py()
                hashes = [xxhash.xxh128_digest(data[i : i + 8 * window]) for i in range(0, len(data) - 8 * (window - 1), 8)]
                rows = pa.array([row] * len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(rows) for c in ("anchor", "content", "copies")], pa.array(range(len(hashes)), pa.int64()), pa.array(hashes, pa.binary())],
                    ["anchor", "content", "copies", "low", "hash"])

    return split


def repeated_windows(passages: DataFrame, window: int = WINDOW, shard: int = SHARD) -> DataFrame:
    """``(anchor, content, low, high)``: ranges of windows in ``passages (anchor, content, copies, crowded, words)`` that occur again."""
    apart = passages.where(~F.col("crowded"))
    size = apart.agg(F.sum(F.length("words")) / 8).first()[0] or 0
    number = F.pmod(F.xxhash64("anchor"), F.lit(max(1, round(size / shard))))
    found = apart.select(number.alias("shard"), "anchor", "content", "copies", "words").groupBy("shard").applyInArrow(
        _search(window), "anchor long, content long, low long, high long")
    crowded = stored(passages.where("crowded").select("anchor", "content", "copies", "words").mapInArrow(
        _windows(window), "anchor long, content long, copies long, low long, hash binary"), "crowded_windows")
    again = stored(crowded.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash"), "repeated_hashes")
    return found.union(crowded.join(again, "hash").select("anchor", "content", "low", F.col("low") + 1))


def repeated_passages(documents: DataFrame, window: int = WINDOW, shard: int = SHARD, crowded: int = CROWDED) -> DataFrame:
    """``documents`` with the column ``repeats``: the spans ``(start, end)`` of words in windows that occur more than once.

    A window is ``window`` words in a row; it is repeated if the same words
    start anywhere else, be it in another document or in the same one.  Words are
    numbered from 0, and spans are sorted and may overlap.  Texts without
    repeats, null and short ones included, get an empty list.  Rows that are
    repeated as a whole count as copies of each other.  A column already named
    ``repeats`` is replaced.
    """
    keyed = documents.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    kind = keyed.schema["key"].dataType.simpleString()
    every = keyed.mapInArrow(_cut(window), f"key {kind}, start int, windows int, anchor long, content long")
    shared = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"), "shared_anchors")
    held = stored(every.join(shared, "anchor"), "shared_segments")
    distinct = stored(held.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("at")), "distinct_segments")
    full = stored(distinct.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor", F.lit(True).alias("crowded")), "crowded_anchors")
    wanted = distinct.join(full, "anchor", "left").groupBy("at.key").agg(F.collect_list(F.struct(
        "at.start", "at.windows", "anchor", "content", "copies", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))
    # The lists grow with the documents, so both sides are always shuffled, at small sizes too.
    packed = keyed.select("key", pack(F.col("text")).alias("packed")).join(stored(wanted, "wanted_segments").hint("merge"), "key")
    passages = stored(packed.select("packed", "wanted").mapInArrow(
        _look_up(window), "anchor long, content long, copies long, crowded boolean, words binary"), "passages")
    found = stored(repeated_windows(passages, window, shard), "repeated_windows")
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + (window - 1)).alias("end"))
    spans = held.join(found, ["anchor", "content"]).groupBy("key").agg(F.array_sort(F.collect_set(span)).cast(SPANS).alias("repeats"))
    both = documents.alias("d").join(
        stored(spans, "repeated_spans").hint("merge").alias("r"), row_key(F.col("d.doc_id"), F.col("d.text")) == F.col("r.key"), "left")
    return both.select(
        *[F.col(f"d.`{c}`") for c in documents.columns if c != "repeats"], F.coalesce("r.repeats", F.array().cast(SPANS)).alias("repeats"))


def without_spans(text: Column, spans: Column) -> Column:
    """``(n_words, n_removed, text)``: a text's words outside the spans, joined by spaces; null counts as the empty text."""

    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def cleaned(column: pa.Array, found: pa.Array) -> pa.Array:
        counts, removed, out = [], [], []
        for text, some in zip(texts(column), found):
            words = words_of(text)
            counts.append(len(words))
            if len(some):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, some.values.field("start").to_numpy(), 1)
                np.add.at(depth, some.values.field("end").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            removed.append(counts[-1] - len(words))
            out.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(out, pa.string())], ["n_words", "n_removed", "text"])

    return cleaned(text, spans)
