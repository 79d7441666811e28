"""Merkle proofs against a plain tree. All rows are made up."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trisketch.llm.merkle import digest, fold, merkle_proofs, siblings


def h(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of a list of digests, and the siblings of each on the way."""
    paths, owner = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 16, len(nodes)))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for leaf in owner[node]:
                    paths[leaf].append("".join(nodes[other] for other in run if other != node))
        owner = [[leaf for node in run for leaf in owner[node]] for run in runs]
        nodes = [h("".join(nodes[node] for node in run)) for run in runs]
    return nodes[0], paths


def plain(rows):
    """``{id: (leaf, subroot, root, siblings)}`` of rows (id, source, text)."""
    write = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for i, source, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(source, []).append((i, h(write(i) + write(source) + write(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, leaf in groups[s]]) for s in order}
    root, upper = climb([trees[s][0] for s in order])
    return {i: (leaf, trees[s][0], root, "".join(trees[s][1][k] + upper[order.index(s)]))
            for s in order for k, (i, leaf) in enumerate(groups[s])}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"big": 700, "": 256, None: 33, "é": 1, "z": 15}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    ids = random.Random(4).sample(range(-5000, 5000), sum(sizes.values()))
    rows = [(ids.pop(), source, random.Random(i).choice([None, "", "x", "Ünï"])) for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = table.select("*", digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), F.lit(1).alias("tree"), F.lit(2).alias("path"))
    found = merkle_proofs(leaves)
    assert found.columns == ["doc_id", "source", "text", "leaf", "tree", "subroot", "root", "path"]
    got = found.select("*", siblings(F.col("path")).alias("all"), fold(F.col("leaf"), F.col("path")).alias("folded"), fold(F.lit("x"), F.col("path")).alias("wrong")).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["all"]) for r in got} == plain(rows)
    assert len(got) == len(rows) and all(r["folded"] == r["root"] != r["wrong"] for r in got)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a", "x")] * 40 + [(None, "a", "y")] * 3
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    got = merkle_proofs(leaves).select(fold(F.col("leaf"), F.col("path")) == F.col("root"), "doc_id").collect()
    assert len(got) == 43 and all(r[0] for r in got)
    assert merkle_proofs(leaves.limit(0)).count() == 0
