import random

import xxhash

from trisketch.llm.simhash import fingerprint, linked_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_definition():
    rnd = random.Random(3)
    for text in ["", " \n", "One", "one TWO", "É É é é x y a", *(" ".join(rnd.choices("AbcdÉfg", k=n)) for n in (3, 9, 300))]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_tiles_find_all_links(spark):
    rnd = random.Random(4)
    prints = [rnd.getrandbits(64) for _ in range(150)]
    prints += [p ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for p in prints[:90]]
    prints += [p ^ 0xF << rnd.randrange(60) for p in prints[:40]]
    prints = list(dict.fromkeys(prints))
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    found = linked_fingerprints(spark.createDataFrame(signed, "print long, id long"), tile=16)
    group = list(range(len(prints)))

    def join(a, b):
        old, new = group[a], group[b]
        group[:] = [new if g == old else g for g in group]

    for r in found.collect():
        assert r["a"] != r["b"]
        join(r["a"], r["b"])
    got = {frozenset(i for i, g in enumerate(group) if g == x) for x in group}
    group[:] = range(len(prints))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                join(i, j)
    assert got == {frozenset(i for i, g in enumerate(group) if g == x) for x in group}


def test_groups_of_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text.upper()), (9, text + " more"), (5, "something else entirely"), (1, None), (2, ""), (4, " \t"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == {7: 3, 3: 3, 9: 3, 5: 5, 1: 1, 2: 1, 4: 1, None: 3}
    assert near_duplicates(docs.limit(0)).count() == 0
