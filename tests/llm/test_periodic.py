"""Periodic runs against a plain search of all periods. All texts are made up."""

import random

from pyspark.sql import functions as F

from trisketch.llm.periodic import collapse, periodic_runs, strongest, z_function


def plain(words):
    runs = []
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            part = words[i : j + p]
            if len(part) >= max(24, 3 * p) and not any(part[q:] == part[:-q] for q in range(1, p)):
                runs.append((i, len(part), p))
            i = j + 1
    return sorted(runs)


def made_up(rnd):
    words = []
    while rnd.random() < 0.85:
        unit = rnd.choices("abcdé", k=rnd.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 60]))
        words += (unit * 60)[: rnd.choice([len(unit), 23, 24, 3 * len(unit), 3 * len(unit) - 1, 5 * len(unit) + 2, rnd.randrange(400)])]
        words += rnd.choices("abcdefghijklm", k=rnd.choice([0, 1, 40]))
    return words


def test_z_function():
    assert z_function([1, 1, 2, 1, 1, 1]) == [6, 1, 0, 2, 2, 1]


def test_runs_match_a_plain_search(spark):
    rnd = random.Random(6)
    found = {i: made_up(rnd) for i in range(300)}
    found |= {300: ["x"] * 5000, 301: [str(i % 700) for i in range(3000)], 302: [str(i) for i in range(1000)] * 2, 303: list("ab") * 12, 304: list("ab") * 11}
    rows = [(i, rnd.choice([" ", "\n", " \t"]).join(words), i) for i, words in found.items()]
    rows += [(900, None, 1), (901, "", 1), (902, "a a " * 30, 1)] + [(None, "z " * 30, 1)] * 2 + [(5, "y " * 25, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(4)
    got = periodic_runs(docs).select("*", collapse(F.col("text"), F.col("runs")).alias("left"), strongest(F.col("runs")).alias("best")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = [w for w in (r["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [tuple(run) for run in r["runs"]]
        if len(words) < 1000:
            assert runs == plain(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["left"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r["best"] == (max(runs, key=lambda x: (x[1] / x[2], -x[0])) if runs else None)
    long = {r["doc_id"]: [tuple(run) for run in r["runs"]] for r in got if r["doc_id"] in (300, 301, 302)}
    assert long == {300: [(0, 5000, 1)], 301: [(0, 3000, 700)], 302: []}
    assert periodic_runs(docs.limit(0)).count() == 0
