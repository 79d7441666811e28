"""Repeated passages against a plain search. All texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trisketch.llm.substring_dedup import repeated_passages, without_spans


def plain(texts, window):
    """The words of each text that no repeated window covers."""
    words = [(t or "").replace("\n", " ").split(" ") for t in texts]
    words = [[w for w in some if w] for some in words]
    count = Counter(tuple(some[i : i + window]) for some in words for i in range(len(some) - window + 1))
    left = []
    for some in words:
        covered = {j for i in range(len(some) - window + 1) if count[tuple(some[i : i + window])] > 1 for j in range(i, i + window)}
        left.append((len(some), len(covered), " ".join(w for i, w in enumerate(some) if i not in covered)))
    return left


@pytest.mark.parametrize("window, crowded, shard", [(35, 1000, 1 << 18), (35, 5, 2000), (6, 20, 500)])
def test_repeats_match_a_plain_search(spark, window, crowded, shard):
    rnd = random.Random(window + crowded)
    word = lambda: rnd.choice("abcdefghij") + rnd.choice("éxyz")
    common = [[word() for _ in range(n)] for n in (34, 35, 36, 90, 400)]
    texts = [None, "", " \n", "a " * 80, "one two", *[" ".join(common[3])] * 30]
    for _ in range(250):
        parts = [[word() for _ in range(rnd.randrange(60))]]
        for _ in range(rnd.randrange(3)):
            passage = rnd.choice(common)
            at = rnd.randrange(len(passage) // 2)
            parts += [passage[at:] if rnd.random() < 0.5 else passage, [word() for _ in range(rnd.choice([0, 1, 50]))]]
        texts.append(rnd.choice([" ", "\n"]).join(w for part in parts for w in part))
    rows = [(i if i % 9 else None, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats long").repartition(4)
    found = repeated_passages(docs.withColumn("n", F.col("repeats")), window, shard, crowded)
    got = {r["n"]: tuple(r["c"]) for r in found.select("n", without_spans(F.col("text"), F.col("repeats")).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, window)


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    short = "y " + " ".join(text.split()[:25])
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " x"), (2, short)], "doc_id long, text string")
    got = [tuple(r) for r in repeated_passages(docs).select(F.size("repeats") > 0, without_spans(F.col("text"), F.col("repeats"))["text"]).collect()]
    assert sorted(got) == [(False, short), (True, ""), (True, ""), (True, "x")]
    assert repeated_passages(docs.limit(0)).count() == 0
