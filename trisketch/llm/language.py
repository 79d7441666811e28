"""Language identification with bit-sliced Bloom filters of character trigrams.

Each language has a Bloom filter of its most frequent trigrams.  The filters
share their hash functions and are stored sliced: one word per position, whose
bit ``l`` belongs to language ``l``.  Combining the words at a trigram's
positions with *and* gives at once the set of all languages that contain it.
A text's count per language, less the expected false positives of that
language's filter, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import texts

UNDETERMINED = "und"
"""Answer for texts without a letter."""

MAX_PER_LANGUAGE = 2_000
"""Expected number of labelled documents that a language is learned from, if it has more."""

PROFILE = 3_000
"""Most frequent trigrams that represent a language."""

POSITION_BITS = 16
_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
_PIECE = 1 << 16
"""Characters looked at together, which bounds the arrays that a text of any length needs."""


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Packed trigrams of a text in pieces: lower case, other characters than letters as one space.

    A trigram holds three code points of 21 bits.  A text without a letter has none.
    """
    tail = np.array([32], dtype=np.int64)
    for start in range(0, len(text), _PIECE):
        piece = text[start : start + _PIECE].lower().encode("utf-32-le", "replace")
        codes = np.frombuffer(piece, dtype="<u4").astype(np.int64)
        codes = np.concatenate([tail, np.where(_letters()[codes], codes, 32)])
        if start + _PIECE >= len(text):
            codes = np.append(codes, 32)
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        tail = codes[-2:]
        if len(codes) > 2:
            yield codes[:-2] | codes[1:-1] << 21 | codes[2:] << 42


def _positions(grams: np.ndarray) -> np.ndarray:
    return (grams.astype(np.uint64)[None, :] * _HASHES[:, None]) >> np.uint64(64 - POSITION_BITS)


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[w, position]`` holds the bits of languages ``64 w`` to ``64 w + 63``.

    ``typical`` is the share of its trigrams that each language's filter knows in
    an unseen text.  It is near 1 for alphabets, and low for scripts with many characters.
    """

    languages: tuple[str, ...]
    typical: tuple[float, ...]
    slices: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def build(profiles: dict[str, np.ndarray], typical: dict[str, float]) -> LanguageFilters:
        """Filters of packed trigrams by language; on equal counts the first language wins."""
        slices = np.zeros((-(-len(profiles) // 64), 1 << POSITION_BITS), dtype=np.uint64)
        rates = np.zeros(len(profiles))
        for i, grams in enumerate(profiles.values()):
            at = np.unique(_positions(grams))
            slices[i // 64, at] |= np.uint64(1 << i % 64)
            rates[i] = (len(at) / slices.shape[1]) ** len(_HASHES)
        return LanguageFilters(tuple(profiles), tuple(typical[lang] for lang in profiles), slices, rates)

    def identify(self, text: str) -> tuple[str, float]:
        """The language and the share of the text's trigrams that it contains."""
        counts, total = np.zeros(len(self.languages)), 0
        for grams in trigrams(text):
            total += len(grams)
            at = _positions(grams)
            for w, words in enumerate(self.slices):
                found = words[at[0]]
                for p in at[1:]:
                    found &= words[p]
                for i in range(64 * w, min(64 * w + 64, len(counts))):
                    counts[i] += np.count_nonzero(found & np.uint64(1 << i % 64))
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        real = (counts - total * self.false_rate) / (1 - self.false_rate)
        best = int(real.argmax())
        return self.languages[best], float(np.clip(real[best] / total, 0, 1))

    def column(self, text: Column) -> Column:
        """``struct<lang, score>`` for a text column; null counts as the empty text."""

        @F.arrow_udf("lang string, score double")
        def identify(column: pa.Array) -> pa.Array:
            found = [self.identify(t) for t in texts(column)]
            return pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

        return identify(text)


def _merged(grams: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for lang, found in grams.items():
        all_grams, counts = np.concatenate(found, axis=1)
        gram, at = np.unique(all_grams, return_inverse=True)
        n = np.bincount(at, counts).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts ``(lang, gram, n)`` to be summed; they are passed on before they take much memory."""
    grams: dict[str, list[np.ndarray]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text"))):
            for piece in trigrams(text):
                grams.setdefault(lang, []).append(np.stack(np.unique(piece, return_counts=True)))
                held += grams[lang][-1].shape[1]
                if held > 4 * _PIECE:
                    yield from _merged(grams)
                    grams, held = {}, 0
    yield from _merged(grams)


def fit_languages(documents: DataFrame, max_per_language: int = MAX_PER_LANGUAGE, profile: int = PROFILE) -> LanguageFilters:
    """Learn every language in ``documents (doc_id, text, lang)``; rows without a language are skipped.

    Of a language with more than ``max_per_language`` documents about that many
    are used, picked by a hash of their id.  The driver receives the document
    count and at most ``profile`` trigrams of each language.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilters.build({}, {})
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_per_language / sizes[lang]))])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = (
        picked.select("lang", "text").mapInArrow(_count_trigrams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    # The most frequent trigrams of a language, found per hash part first so that no task sorts them all.
    key = F.struct((-F.col("n")).alias("n"), "gram")
    best = counts.groupBy("lang", F.pmod(F.hash("gram"), F.lit(64)).alias("part")).agg(
        F.slice(F.sort_array(F.collect_list(key)), 1, profile).alias("top"), F.sum("n").alias("total"))
    rows = best.groupBy("lang").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, profile).alias("top"), F.sum("total").alias("total"),
    ).select("lang", F.col("top.gram").alias("grams"), F.col("top.n").alias("below"), "total").collect()
    found = {r["lang"]: np.array(r["grams"], dtype=np.int64) for r in rows}
    # A trigram seen once would be unknown if its text had not been seen.
    typical = {r["lang"]: -sum(n for n in r["below"] if n < -1) / r["total"] for r in rows}
    return LanguageFilters.build(
        {lang: found.get(lang, np.zeros(0, dtype=np.int64)) for lang in languages}, {lang: typical.get(lang, 0.0) for lang in languages})
