"""Core numbers, reach and exports of graphs, checked against plain Python."""

import os
from collections import defaultdict
from glob import glob
from itertools import combinations
from random import Random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from trisketch.operators.cores import core_numbers, thinned
from trisketch.operators.graph import canonical_edges
from trisketch.operators.triangles import count_four_cliques
from trisketch.plans import graph
from trisketch.workspace import checkpoint_root


def neighbours(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    return near


def plain_cores(edges):
    """Take away a vertex with the fewest neighbours again and again."""
    near, core, k = neighbours(edges), {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = core[v] = max(k, len(near[v]))
        for other in near.pop(v):
            near[other].discard(v)
    return core


def table(spark, graphs):
    rows = [(i, a, b) for i, edges in enumerate(graphs) for a, b in edges]
    return canonical_edges(spark.createDataFrame(rows, "graph_id long, src long, dst long"))


def test_core_numbers(spark):
    random = Random(2)
    graphs = [
        list(combinations(range(6), 2)), [(0, i) for i in range(1, 9)], [(i, (i + 1) % 7) for i in range(7)],
        [(0, i) for i in range(1, 60)] + [tuple(random.sample(range(i % 50 + 10), 2)) for i in range(200)]]
    got = {(r["graph_id"], r["id"]): r["core"] for r in core_numbers(table(spark, graphs)).collect()}
    assert got == {(i, v): core for i, edges in enumerate(graphs) for v, core in plain_cores(edges).items()}
    assert core_numbers(table(spark, graphs).limit(0)).count() == 0
    left = {(r["graph_id"], r["src"], r["dst"]) for r in thinned(table(spark, graphs), 4).collect()}
    assert {(i, min(e), max(e)) for i, edges in enumerate(graphs) for e in edges if all(got[i, v] >= 4 for v in e)} <= left
    assert not any(i in (1, 2) for i, _, _ in left)


def test_slow_changes_leave_most_rows_alone(spark):
    """The two ends of a long line fall one by one; the rings beside it are not written again each time."""
    rings = [(9 * r + i, 9 * r + (i + 1) % 9) for r in range(100, 300) for i in range(9)]
    line, root = [(i, i + 1) for i in range(36)], checkpoint_root(spark).removeprefix("file:")
    earlier = set(glob(f"{root}/**/*.parquet", recursive=True))
    got = {r["id"]: r["core"] for r in core_numbers(table(spark, [line + rings])).collect()}
    assert got == {v: 1 if v <= 36 else 2 for v in neighbours(line + rings)}
    written = set(glob(f"{root}/**/*.parquet", recursive=True)) - earlier
    assert 0 < sum(pq.read_metadata(path).num_rows for path in written) < 5 * len(line + rings)


def test_four_cliques(spark):
    edges = table(spark, [combinations(range(9), 2), [(1, 2), (2, 3), (1, 3)]])
    groups = spark.createDataFrame([(0,), (1,), (2,)], "graph_id long")
    assert {tuple(r) for r in count_four_cliques(edges, groups).collect()} == {(0, 126), (1, 0), (2, 0)}


def edges_of(folder):
    rows = pd.read_parquet(f"{folder}/edge_list.parquet", dtype_backend="pyarrow").dropna(subset=["src", "dst"])
    return {i: [(a, b) for a, b in zip(part.src.tolist(), part.dst.tolist()) if a != b] for i, part in rows.groupby("graph_id")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_stays_within_its_error(spark, data_root, folder):
    got = {(r["graph_id"], r["id"]): tuple(r)[2:] for r in graph.vertex_reach(spark, f"{data_root}/{folder}").collect()}
    seen = 0
    for i, edges in edges_of(f"{data_root}/{folder}").items():
        near, off = neighbours(edges), [0, 0, 0, 0]
        for v in near:
            reached, seen = {v}, seen + 1
            for step in range(4):
                reached = reached.union(*(near[w] for w in reached))
                true, error = len(reached) - 1, abs(got[i, v][step] - len(reached) + 1)
                assert error <= max(1, 0.3 * true) and (step or not error)
                off[step] += error > max(1, 0.1 * true)
        assert max(off) <= 0.05 * len(near)
    assert seen == len(got)


def test_exported_graphs(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows = {tuple(r) for r in graph.graph_export_job(spark, folder, f"{scratch}/out").collect()}
    forms = pd.read_parquet(f"{folder}/graph_sets.parquet").set_index("graph_id").form
    for i, edges in edges_of(folder).items():
        if forms.get(i) == "table":
            number = {v: n for n, v in enumerate(sorted({v for e in edges for v in e}))}
            assert {r[1:] for r in rows if r[0] == i} == {tuple(sorted((number[a], number[b]))) for a, b in edges}
    assert {i for i, _, _ in rows} == set(forms.index)
    lines = [(i, line) for i in forms.index for name in os.listdir(f"{scratch}/out/edges/graph_id={i}") if name.endswith(".txt")
             for line in open(f"{scratch}/out/edges/graph_id={i}/{name}").read().splitlines()]
    assert sorted(lines) == sorted((i, f"{u},{v}") for i, u, v in rows)
