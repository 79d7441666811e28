from collections import defaultdict
from itertools import combinations
from random import Random

from trisketch.operators.communities import dense_communities
from trisketch.operators.graph import canonical_edges


def plain_communities(edges, k):
    """Peel edges with too few triangles one by one, then walk through what is left."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    while weak := [(a, b) for a in near for b in near[a] if len(near[a] & near[b]) < k - 2]:
        near[weak[0][0]].discard(weak[0][1])
        near[weak[0][1]].discard(weak[0][0])
    rows = set()
    for start in near:
        part, new = {start}, {start}
        while new:
            new = {b for a in new for b in near[a]} - part
            part |= new
        if len(part) > 1:
            inside = [(a, b) for a in part for b in near[a] if a < b]
            rows.add((start, min(part), len(part), len(inside), sum(len(near[a] & near[b]) for a, b in inside) // 3))
    return rows


def found(spark, edges, k):
    raw = spark.createDataFrame([(1, a, b) for a, b in edges], "graph_id long, src long, dst long")
    return {tuple(r)[1:] for r in dense_communities(canonical_edges(raw), k).collect()}


def test_complete_graphs(spark):
    eight, seven = list(combinations(range(-3, 5), 2)), list(combinations(range(10, 17), 2))
    assert found(spark, eight + seven + [(4, 10)], 8) == {(v, -3, 8, 28, 56) for v in range(-3, 5)}
    assert found(spark, seven, 8) == set()


def test_random_graph(spark):
    random = Random(5)
    edges = {tuple(sorted(random.sample(range(g * 14, g * 14 + 16), 2))) for g in range(3) for _ in range(70)}
    expected = plain_communities(edges, 5)
    assert expected and found(spark, edges, 5) == expected
