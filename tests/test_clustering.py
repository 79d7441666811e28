"""Clustering coefficients from sampled wedges, held against the exact ones."""

from itertools import combinations
from random import Random

import pytest

from trisketch.operators.clustering import clustering_estimate
from trisketch.operators.graph import canonical_edges
from trisketch.plans import graph


def exact(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    wedges = [b in near[a] for around in near.values() for a, b in combinations(around, 2)]
    return sum(wedges) / len(wedges)


def table(spark, rows):
    return canonical_edges(spark.createDataFrame(rows, "graph_id long, src long, dst long"))


def test_the_bar_holds_the_exact_value(spark):
    random, copies, samples = Random(3), 400, 150
    edges = {tuple(sorted(random.sample(range(i % 3 * 12, i % 3 * 12 + 14), 2))) for i in range(150)} | {(-1, i) for i in range(0, 38, 2)}
    # Copies under other graph ids get samples of their own.
    many = spark.createDataFrame(list(edges), "src long, dst long")
    many = canonical_edges(many.crossJoin(spark.range(copies).withColumnRenamed("id", "graph_id")))
    rows = clustering_estimate(many, spark.range(copies).withColumnRenamed("id", "graph_id"), samples).collect()
    true = exact(edges)
    assert len(rows) == copies and all(abs(r["n_sampled"] - samples) < 30 for r in rows)
    assert sum(r["low"] <= true <= r["high"] for r in rows) >= 0.93 * copies
    error = (true * (1 - true) / samples / copies) ** 0.5
    assert abs(sum(r["clustering"] for r in rows) / copies - true) < 4 * error


def test_simple_graphs(spark):
    rows = [(0, a, b) for a, b in combinations(range(9), 2)] + [(1, 0, i) for i in range(1, 3000)] + [(2, 1, 2)]
    groups = spark.createDataFrame([(0,), (1,), (2,), (3,)], "graph_id long")
    got = {r["graph_id"]: r for r in clustering_estimate(table(spark, rows), groups, 500).collect()}
    assert got[0]["clustering"] == 1 and got[0]["high"] == 1 and got[0]["low"] > 0.98
    assert got[1]["clustering"] == 0 and got[1]["n_sampled"] in (500, 501) and got[1]["low"] == 0 and got[1]["high"] < 0.02
    assert tuple(got[2])[1:] == tuple(got[3])[1:] == (0, None, None, None)
    with pytest.raises(ValueError):
        clustering_estimate(table(spark, rows), groups, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_of_the_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    true = {r["graph_id"]: r["transitivity"] for r in graph.graph_transitivity(spark, path).collect()}
    got = {r["graph_id"]: r for r in graph.clustering_estimate(spark, path).collect()}
    assert got.keys() == true.keys()
    for i, value in true.items():
        if value is None:
            assert got[i]["clustering"] is None
        else:
            assert abs(got[i]["clustering"] - value) < 0.025
