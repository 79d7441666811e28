"""Byte-pair encoding and decoding with a published vocabulary.

A word starts as a doubly linked list of its characters.  A priority queue
holds the possible merges by rank; merging two neighbours adds the merges with
their new neighbours, and entries that no longer match the list are skipped.
This takes ``n log n`` steps for a word of ``n`` characters.  Words are
encoded once and kept in a cache of bounded size.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from trisketch.llm.batches import texts

ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
PLACE_BITS = 32
PLACE_MASK = (1 << PLACE_BITS) - 1

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""All white space of Unicode, as ranges of a pattern."""

CACHED_WORDS = 400_000
"""Most encoded words that a Python worker keeps per vocabulary."""


class WordCache:
    """The encoded words in use lately: a new half, and an old half that is dropped when the new one is full."""

    def __init__(self, size: int = CACHED_WORDS):
        self.half = size // 2
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def get(self, word: str) -> bytes | None:
        ids = self.new.get(word)
        if ids is None and (ids := self.old.get(word)) is not None:
            self.put(word, ids)
        return ids

    def put(self, word: str, ids: bytes) -> None:
        if len(self.new) >= self.half:
            self.old, self.new = self.new, {}
        if len(word) < 100:
            self.new[word] = ids


_caches: dict[tuple[str, int], WordCache] = {}


def _byte_letters() -> list[str]:
    """The printable stand-in of every byte: itself if printable in Latin-1, else a character from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _characters(kind: str) -> str:
    """Ranges of all characters of a Unicode category, by Python's own tables.

    The regex module knows newer characters, which the vocabulary's own splitter doesn't take for letters.
    """
    ranges: list[list[int]] = []
    for c in range(0x110000):
        if unicodedata.category(chr(c))[0] == kind:
            if ranges and ranges[-1][1] == c - 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


class WordEncoder:
    """A lower-casing BPE vocabulary with word ends, read from a ``tokenizers`` JSON file.

    The file must normalise with NFC and lower case, split by one pattern and
    map bytes to letters; other kinds of tokenizer are refused.  Characters that
    are newer than Python's Unicode tables may be split differently, and marks
    that are newer than the library's own tables may combine in another order.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (model["type"], steps, [s["type"] for s in splits], spec.get("decoder")) != (
            "BPE", ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"], None,
        ):
            raise ValueError(f"{path} isn't a lower-casing byte-level BPE vocabulary with word ends")
        self.key = (path, hash((len(model["vocab"]), str(model["merges"][-100:]))))
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # Two neighbours' ids give the rank of their merge and the id that it makes, each pair packed into a number.
        self.merges = {
            self.ids[a] << ID_BITS | self.ids[b]: rank << ID_BITS | self.ids[a + b] for rank, (a, b) in enumerate(pairs)
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        pattern = splits[0]["pattern"]["Regex"]
        self.letters_are_words = r"|[\p{L}]+|" in pattern
        for name, characters in ((r"\p{L}", _characters("L")), (r"\p{N}", _characters("N")), (r"\s", WHITE_SPACE)):
            pattern = pattern.replace(name, characters)
        self.pattern = re.compile(pattern)  # unlike regex, re looks characters up in a bitmap
        self.letters = _byte_letters()

    def merge(self, word: str) -> list[int]:
        """Ids of one word, given as letters that stand for bytes."""
        # The list ends in a symbol that merges with nothing; as the last item it also stands before the first.
        symbols = [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.suffix], -1]
        n, merge_of = len(word), self.merges.get
        before, after = list(range(-1, n)), list(range(1, n + 1))
        # The merge of each symbol with its right neighbour, if there is one.
        possible = [merge_of(a << ID_BITS | b) for a, b in pairwise(symbols)]
        # An entry is a merge and the place of its left symbol, so the lowest rank comes first, then the leftmost.
        queue = [m << PLACE_BITS | i for i, m in enumerate(possible) if m]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, merge = entry & PLACE_MASK, entry >> PLACE_BITS
            if possible[i] != merge:
                continue  # an earlier merge took one of the two
            j = after[i]
            made = symbols[i] = merge & ID_MASK
            symbols[j] = -1
            possible[j] = None
            k = after[i] = after[j]
            before[k], h = i, before[i]
            m = possible[i] = merge_of(made << ID_BITS | symbols[k])
            if m:
                heappush(queue, m << PLACE_BITS | i)
            m = possible[h] = merge_of(symbols[h] << ID_BITS | made)
            if m:
                heappush(queue, m << PLACE_BITS | h)
        return [s for s in symbols if s >= 0]

    def _chunk(self, chunk: str, cache: WordCache) -> bytes:
        """Ids of a run of other characters than white space, which may hold several words."""
        if self.letters_are_words and chunk.isalpha():
            words = [chunk]
        else:
            words = self.pattern.findall(chunk)
        found = []
        for word in words:
            ids = cache.new.get(word) or cache.get(word)
            if ids is None:
                plain = word.isascii() and word.isprintable()
                ids = array("I", self.merge(word if plain else "".join([self.letters[b] for b in word.encode("utf-8")])))
                ids = ids.tobytes() if sys.byteorder == "little" else np.array(ids, dtype="<u4").tobytes()
                cache.put(word, ids)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        Special tokens written out in the text get their own ids.
        """
        cache = _caches.setdefault(self.key, WordCache())
        found = []
        special = "|".join(map(regex.escape, self.special))
        for part in regex.split(f"({special})", text) if special and any(s in text for s in self.special) else [text]:
            if part in self.special:
                found.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            if not part.isascii():
                # A capital sigma becomes the same small letter everywhere, also at a word's end.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # str.split would also cut at U+001C to U+001F, which aren't white space to the vocabulary.
            chunks = regex.split(r"\p{White_Space}+", part) if regex.search("[\x1c-\x1f]", part) else part.split()
            for chunk in chunks:
                ids = cache.new.get(chunk) or cache.get(chunk)
                found.append(self._chunk(chunk, cache) if ids is None else ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of encoded ids, joined by spaces as this vocabulary has no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encoded(self, text: Column) -> Column:
        """``binary`` column of :meth:`encode`; null counts as the empty text."""

        @F.arrow_udf("binary")
        def encode(column: pa.Array) -> pa.Array:
            return pa.array([self.encode(t) for t in texts(column)], pa.binary())

        return encode(text)

    def round_trip(self, text: Column) -> Column:
        """``struct<tokens, decoded>``: the encoded ids and the text decoded from them, in one pass."""

        @F.arrow_udf("tokens binary, decoded string")
        def round_trip(column: pa.Array) -> pa.Array:
            tokens = [self.encode(t) for t in texts(column)]
            return pa.StructArray.from_arrays(
                [pa.array(tokens, pa.binary()), pa.array([self.decode(t) for t in tokens], pa.string())],
                ["tokens", "decoded"],
            )

        return round_trip(text)
