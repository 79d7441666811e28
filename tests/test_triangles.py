import itertools
import random

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import Coloring
from trisketch.operators import graph as g
from trisketch.operators import triangles as t


def complete(n, offset=0):
    return [(offset + a, offset + b) for a, b in itertools.combinations(range(n), 2)]


SMALL = {
    "empty": ([], 0),
    "k3": (complete(3), 1),
    "k4": (complete(4), 4),
    "k6": (complete(6), 20),
    "cycle": ([(0, 1), (1, 2), (2, 3), (3, 4), (4, 0)], 0),
    "bowtie": ([(0, 1), (1, 2), (0, 2), (2, 3), (3, 4), (2, 4)], 2),
    "star": ([(0, i) for i in range(1, 1001)], 0),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)], 1),
    "wide": ([(-5, 0), (0, 2**63 - 1), (-5, 2**63 - 1)], 1),
}


def graph_df(spark, rows, graph_id=1):
    return spark.createDataFrame([(graph_id, a, b) for a, b in rows], "graph_id bigint, src bigint, dst bigint")


def brute_force(rows):
    adj = {}
    for a, b in rows:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    return sum(1 for u in adj for v in adj[u] if v > u for w in adj[v] if w > v and w in adj[u])


@pytest.mark.parametrize("name", list(SMALL))
def test_small_graphs(spark, name):
    rows, want = SMALL[name]
    canon = g.canonical_edges(graph_df(spark, rows))
    got = t.count_triangles(canon).collect()
    if rows:
        assert got[0]["triangles"] == want
    else:
        assert got == []


def test_many_graphs_with_hub_and_odd_rows(spark):
    rnd = random.Random(11)
    rows = []
    graphs = {}
    for gid in range(1, 5):
        edges = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(150)]
        edges += [(0, v) for v in range(1, 40)]  # a hub joined to every vertex
        edges += [(b, a) for a, b in edges[:20]] + edges[:15]  # reversed and repeated rows
        edges += [(None, 3), (4, None), (5, 5)]
        graphs[gid] = edges
        rows += [(gid, a, b) for a, b in edges]
    df = spark.createDataFrame(rows, "graph_id bigint, src bigint, dst bigint")
    got = {r["graph_id"]: r["triangles"] for r in t.count_triangles(g.canonical_edges(df)).collect()}
    assert got == {gid: brute_force(e) for gid, e in graphs.items()}


def test_complete_graph_formula(spark):
    n = 30
    canon = g.canonical_edges(graph_df(spark, complete(n)))
    assert t.count_triangles(canon).first()["triangles"] == n * (n - 1) * (n - 2) // 6


def test_direction_repeats_and_layout_do_not_matter(spark):
    rows = complete(8) + [(0, 20), (20, 1), (1, 21)]
    base = t.count_triangles(g.canonical_edges(graph_df(spark, rows))).first()["triangles"]
    noisy = [(b, a) for a, b in rows] + rows + [(3, 3)]
    df = graph_df(spark, noisy).repartition(5)
    assert t.count_triangles(g.canonical_edges(df)).first()["triangles"] == base


def test_single_graph_without_keys(spark):
    df = spark.createDataFrame(complete(5), "src bigint, dst bigint")
    assert t.count_triangles(g.canonical_edges(df, ()), ()).first()["triangles"] == 10
    empty = spark.createDataFrame([], "src bigint, dst bigint")
    assert t.count_triangles(empty, ()).first()["triangles"] == 0


def k6_parity(spark):
    canon = g.canonical_edges(graph_df(spark, complete(6)))
    return canon, Coloring.affine(2, 1, 0), canon.select("graph_id").distinct()


def test_k6_parity_coloring(spark):
    canon, c, ids = k6_parity(spark)
    assert g.monochromatic_edges(canon, c).count() == 6
    est = t.approx_triangles_node_coloring(canon, c, ids).first()
    assert (est["mono_edges"], est["mono_triangles"], est["estimate"]) == (6, 2, 8)
    assert g.color_triple_edges(canon, c).count() == 30
    triples = {(r["c1"], r["c2"], r["c3"]): r["triangles"]
               for r in t.count_triangles_by_color_triple(canon, c, ids).collect()}
    assert triples == {(0, 0, 0): 1, (0, 0, 1): 9, (0, 1, 1): 9, (1, 1, 1): 1}
    replicated = {(r["c1"], r["c2"], r["c3"]): r["triangles"] for r in t.triangles_replicated(canon, c).collect()}
    assert replicated == {k: v for k, v in triples.items() if v}


def test_estimators_exact_with_one_color(spark):
    rows = complete(7) + [(7, 8), (8, 9), (7, 9), (9, 10)]
    canon = g.canonical_edges(graph_df(spark, rows))
    ids = canon.select("graph_id").distinct()
    exact = t.count_triangles(canon).first()["triangles"]
    one = Coloring.affine(1, 1237, 4321)
    assert t.approx_triangles_node_coloring(canon, one, ids).first()["estimate"] == exact
    assert t.approx_triangles_edge_partition(canon, 1, 5, ids).first()["estimate"] == exact
    assert t.median_triangle_estimate(canon, [one] * 3, ids).first()["estimate"] == exact


def test_color_triples_sum_to_exact_for_any_coloring(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(600)]
    canon = g.canonical_edges(graph_df(spark, rows))
    ids = canon.select("graph_id").distinct()
    exact = brute_force(rows)
    for coloring in (Coloring.affine(3, 17, 5), Coloring.seeded(4, seed=9), Coloring.affine(5, 2749, 17)):
        per = t.count_triangles_by_color_triple(canon, coloring, ids)
        assert per.agg(F.sum("triangles")).first()[0] == exact
        assert t.exact_triangles(canon, coloring, method="replicate").first()["triangles"] == exact


def test_edge_partition_bounds_and_reproducibility(spark):
    rnd = random.Random(8)
    rows = [(rnd.randrange(80), rnd.randrange(80)) for _ in range(1500)]
    canon = g.canonical_edges(graph_df(spark, rows))
    ids = canon.select("graph_id").distinct()
    exact = brute_force(rows)
    per = t.edge_partition_buckets(canon, 4, 7, ids).collect()
    assert sum(r["edges"] for r in per) == canon.count()
    est = t.approx_triangles_edge_partition(canon, 4, 7, ids).first()["estimate"]
    assert est % 16 == 0 and 0 <= est <= 16 * exact
    assert abs(est - exact) <= 5 * (15 * exact) ** 0.5 + 16
    assert t.approx_triangles_edge_partition(canon, 4, 7, ids).first()["estimate"] == est
    m = canon.count()
    for r in per:
        assert abs(r["edges"] - m / 4) <= 4 * m ** 0.5


def test_median_of_runs_even_count_truncates(spark):
    runs = spark.createDataFrame([(1, 0, 16), (1, 1, 32), (2, 0, 0), (2, 1, 16), (2, 2, 48), (2, 3, 0)],
                                 "graph_id bigint, run int, estimate bigint")
    got = dict(t.median_of_runs(runs.where("graph_id = 1"), 2).collect())
    assert got == {1: 24}
    got = dict(t.median_of_runs(runs.where("graph_id = 2"), 4).collect())
    assert got == {2: 8}


def test_degree_orientation_bounds_hub_lists(spark):
    hub = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1, 399)]
    canon = g.canonical_edges(graph_df(spark, hub))
    probes = t.triangle_probes(canon)
    longest = probes.agg(F.max(F.size("out_w"))).first()[0]
    assert longest <= (2 * canon.count()) ** 0.5 + 1
    assert t.count_triangles(canon).first()["triangles"] == 398


@pytest.mark.parametrize("limit", [1, 2, 5])
def test_chunked_out_neighbourhoods_count_the_same(spark, limit):
    rnd = random.Random(21 + limit)
    rows, graphs = [], {}
    for gid in (1, 2):
        edges = [(rnd.randrange(35), rnd.randrange(35)) for _ in range(220)] + [(0, v) for v in range(1, 35)]
        graphs[gid] = edges
        rows += [(gid, a, b) for a, b in edges]
    canon = g.canonical_edges(spark.createDataFrame(rows, "graph_id bigint, src bigint, dst bigint"))
    got = {r["graph_id"]: r["triangles"] for r in t.count_triangles(canon, max_out_neighbours=limit).collect()}
    assert got == {gid: brute_force(e) for gid, e in graphs.items()}
    listed = t.list_triangles(canon, max_out_neighbours=limit)
    assert listed.count() == listed.distinct().count() == sum(got.values())
    probes = t.triangle_probes(canon, max_out_neighbours=limit)
    assert probes.agg(F.max(F.size("out_w"))).first()[0] <= 4 * limit + 8


def test_lazy_kernel_without_checkpoint(spark):
    canon = g.canonical_edges(graph_df(spark, complete(9)))
    assert t.count_triangles(canon, checkpoint=False).first()["triangles"] == 84


@pytest.mark.parametrize("limit", [None, 2])
def test_neighbour_lists_are_not_broadcast(spark, limit):
    """Stored, they look small, but the probes repeat them for every edge."""
    probes = t.triangle_probes(g.canonical_edges(graph_df(spark, complete(9))), max_out_neighbours=limit)
    plan = probes._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.find("BroadcastHashJoin") % len(plan)


def test_vertex_triangles_and_transitivity_match_brute_force(spark):
    rnd = random.Random(33)
    rows = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(160)] + [(0, v) for v in range(1, 30)]
    adj = {}
    for a, b in rows:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    per_vertex = {v: sum(1 for x in nb for y in nb if x < y and y in adj[x]) for v, nb in adj.items()}
    canon = g.canonical_edges(graph_df(spark, rows))
    got = {r["id"]: r for r in t.vertex_triangles(canon).collect()}
    assert set(got) == set(adj)
    for v, nb in adj.items():
        d = len(nb)
        assert got[v]["degree"] == d and got[v]["triangles"] == per_vertex[v]
        want = 2 * per_vertex[v] / (d * (d - 1)) if d >= 2 else None
        assert got[v]["clustering"] == (pytest.approx(want) if want is not None else None)
    total = sum(per_vertex.values()) // 3
    wedges = sum(len(nb) * (len(nb) - 1) // 2 for nb in adj.values())
    row = t.transitivity(canon, canon.select("graph_id").distinct()).first()
    assert (row["triangles"], row["wedges"]) == (total, wedges)
    assert row["transitivity"] == pytest.approx(3 * total / wedges)
