import numpy as np
import pytest

from trisketch.llm.vector_dedup import near_duplicate_vectors
from trisketch.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, odd=True):
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    width = vectors.shape[1]
    if odd:
        rows += [(9000, None, 1), (9001, [None] + [1.0] * (width - 1), 1), (9002, [float("nan")] * width, 1), (9003, [float("inf")] * width, 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [37, 8192])
def test_nearest_matches_brute_force(spark, block):
    vectors = np.random.default_rng(5).normal(size=(300, 6)).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    data = table(spark, vectors)
    got = {}
    for r in nearest(data.where("vec_id % 10 = 0"), data, k=10, block=block).collect():
        got[r["query_id"], r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    scores = whole @ whole.T
    want = {(q, rank): (i, scores[q, i]) for q in range(0, 300, 10)
            for rank, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:10], 1)}
    assert got == want


def test_few_or_no_candidates(spark):
    data = table(spark, np.ones((3, 2)))
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in nearest(data.where("vec_id = 0"), data).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(data.limit(0), data.limit(0)).count() == 0


@pytest.mark.parametrize("block", [25, 8192])
def test_repeated_rows_take_one_rank(spark, block):
    vectors = np.random.default_rng(8).normal(size=(60, 6)).astype(np.float32)
    data = table(spark, vectors, odd=False)
    wanted = {tuple(r) for r in nearest(data.where("vec_id < 5"), data).collect()}
    repeated = data.union(data.where("vec_id < 9")).union(data.where("vec_id < 3"))
    got = [tuple(r) for r in nearest(repeated.where("vec_id < 5"), repeated, block=block).collect()]
    assert len(got) == len(wanted) == 50 and set(got) == wanted


def test_rows_that_share_an_id_count_with_their_best_score(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [0.0, 1.0], 0), (1, [3.0, 0.0], 0), (2, [0.0, 2.0], 0), (2, [1.0, 0.0], 0), (3, [0.5, 0.5], 0)]
    data = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in nearest(data.where("vec_id = 0"), data, k=3).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 3 * 1024**2), (0, 2, 2, 2 * 1024**2), (0, 3, 3, 1024**2 // 2)]


@pytest.mark.parametrize("tile, per_cell", [(20, 16), (40, 1024), (8192, 16), (8192, 1024)])
def test_duplicate_groups_match_brute_force(spark, tile, per_cell):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(150, 16))
    vectors = np.concatenate([centres, centres[:60] + 0.12 * rng.normal(size=(60, 16)), centres[0] + 0.05 * rng.normal(size=(90, 16)), np.zeros((2, 16))]).astype(np.float32)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table(spark, vectors), tile=tile, per_cell=per_cell).collect()}
    norm = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    unit = vectors / np.where(norm, norm, 1)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    counts = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= (0.9 if per_cell < 1024 else 1) * linked.sum()
    assert {got[i]["component_id"] for i in range(210, 300)} == {0} and not got[300]["n_links"]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(9000, 9004))
    assert near_duplicate_vectors(table(spark, vectors).limit(0)).count() == 0


def test_duplicates_among_vectors_with_uneven_directions(spark):
    rng = np.random.default_rng(7)
    spread = 0.94 ** np.arange(256)
    vectors = rng.normal(size=(4000, 256)) * spread
    vectors = np.concatenate([vectors, vectors[:2000] + 0.31 * rng.normal(size=(2000, 256)) * spread])
    vectors = (vectors @ np.linalg.qr(rng.normal(size=(256, 256)))[0]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum() - len(unit)
    found = near_duplicate_vectors(table(spark, vectors, odd=False), per_cell=64).agg({"n_links": "sum"}).first()[0]
    assert linked > 1000 and 0.97 * linked <= found <= linked


@pytest.mark.parametrize("tile", [2, 8192])
def test_equal_vectors_and_repeated_ids(spark, tile):
    a, near_a, b = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 2.0]
    rows = [(1, a), (1, a), (2, a), (5, near_a), (5, near_a), (6, near_a), (7, b), (8, b), (8, b), (9, [0.0, 3.0, 0.0]), (None, a), (4, None)]
    data = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = sorted((tuple(r) for r in near_duplicate_vectors(data, tile=tile).collect()), key=str)
    want = {1: (3, 1), 2: (3, 1), 5: (3, 1), 6: (3, 1), 7: (1, 7), 8: (1, 7), 9: (0, 9), None: (0, None), 4: (0, 4)}
    assert got == sorted(((i, *want[i], want[i][1] == i and i is not None) for i, _ in rows), key=str)


def test_an_id_with_different_vectors_counts_once(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.1], 0), (2, [1.0, 0.05], 0), (3, [0.0, 1.0], 0)]
    got = {tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}
