"""Exact nearest neighbours by inner product, in tiles.

Queries and candidates are dealt into blocks of bounded size, and each block of
queries meets each block of candidates in one task: a matrix product, from
which only the best of every query leave.  These short lists are then merged
like a tree, a bounded number at a time, so no task sees all lists of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.vectors import check_lengths, matrix, usable

SCALE = 1024
"""Factor at which components are rounded down to whole numbers."""

BLOCK = 8_192
"""Expected number of vectors in a block."""

FAN_IN = 32
"""Lists of a query that one step merges."""

_ROWS = 256


def _product(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact also where doubles or 64-bit numbers would round or overflow."""
    largest = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0)
    if largest < 2**52:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([int(x) for x in m.flat], dtype=object).reshape(m.shape) for m in (queries, candidates)]
    exact = whole[0] @ whole[1].T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the places of its ``k`` best candidates; ``ids`` ascend, so ties go to the first."""
    for query, row in zip(query_ids, scores):
        at = np.arange(len(ids))
        if len(ids) > k + 1:
            # One more than k, as the query itself may be among them; all ties with the last are looked at.
            at = np.nonzero(row >= np.partition(row, -k - 1)[-k - 1])[0]
        at = at[ids[at] != query]
        yield query, at[np.argsort(-row[at].astype(object) if row.min() == -(2**63) else -row[at], kind="stable")[:k]]


def _search(k: int, scale: int):
    def search(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            query_ids = queries.column("vec_id").to_numpy()
            ids, starts = np.unique(candidates.column("vec_id").to_numpy(), return_index=True)
            vectors, wanted = (np.floor(matrix(t.column("vector")) * scale) for t in (candidates, queries))
            for start in range(0, len(wanted), _ROWS):
                scores = _product(wanted[start : start + _ROWS], vectors)
                if len(ids) < len(vectors):
                    scores = np.maximum.reduceat(scores, starts, axis=1)
                for i, (query, at) in enumerate(_best(query_ids[start : start + _ROWS], ids, scores, k)):
                    found["query_id"].append(np.full(len(at), query))
                    found["vec_id"].append(ids[at])
                    found["score"].append(scores[i, at])
        columns = {n: np.concatenate(v) if v else np.zeros(0, dtype=np.int64) for n, v in found.items()}
        # All rows of a query are in this block, so its lists become one here.
        best = pa.table(columns).group_by(["query_id", "vec_id"]).aggregate([("score", "max")])
        block = key[0].as_py() if len(key) else 0
        return pa.table({
            "query_id": best["query_id"], "vec_id": best["vec_id"], "score": best["score_max"],
            "block": pa.array([block] * len(best), pa.int64()),
        })

    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` best vectors other than itself.

    Both tables are ``(vec_id, embedding)``.  Components are multiplied by
    ``scale`` and rounded down; the score is the inner product of these whole
    numbers, held within 64 bits.  Ties go to the smaller ``vec_id``.  Rows that
    share an id, in either table, count as one vector with the best of their
    scores.  Rows without an id, and vectors that are null, empty or hold null
    or non-finite components, take no part.  Vectors of different lengths raise
    an error.
    """
    queries, vectors = (
        t.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")) for t in (queries, vectors)
    )
    check_lengths(queries.union(vectors), "vector")
    rows, columns = (max(1, -(-t.count() // block)) for t in (queries, vectors))
    place = F.xxhash64("vec_id")
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))) for n, m in (("row", rows), ("column", columns))}
    left = queries.select("*", F.pmod(place, F.lit(rows)).alias("row"), every["column"].alias("column"))
    right = vectors.select("*", F.pmod(place, F.lit(columns)).alias("column"), every["row"].alias("row"))
    lists = left.groupBy("column", "row").cogroup(right.groupBy("column", "row")).applyInArrow(
        _search(k, scale), "query_id long, vec_id long, score long, block long")
    # Ascending order of (-score - 1, vec_id): the complement of a score can't overflow.
    entry = F.struct(F.bitwise_not("score").alias("below"), "vec_id")
    lists = lists.groupBy("query_id", F.floor(F.col("block") / FAN_IN).alias("block")).agg(
        F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("best"))
    columns = -(-columns // FAN_IN)
    while columns > 1:
        lists = lists.groupBy("query_id", F.floor(F.col("block") / FAN_IN).alias("block")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        columns = -(-columns // FAN_IN)
    return lists.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", F.bitwise_not("hit.below").alias("score"))
