"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks. Every component of a block has a sorted list of
its values. A query reads the lists of its components step by step, from the end
that raises its score, and scores each row it meets. No row still unmet can
score more than the values reached in all lists together; once that bound is
under the k-th best score, the search of the block is over. The best rows of the
blocks hold those of the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import materialize, ship_package

# Whole numbers up to this size are exact in floating point.
EXACT = float(1 << 53)
LONG = np.iinfo(np.int64)


class SortedLists:
    """The vectors of one block with a rising list of each component."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0)
        self.lists = np.take_along_axis(rows, self.order, axis=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own id,
        best first and ties by smaller id."""
        n, raising, lowering = len(self.ids), query > 0, query < 0
        others = self.ids != own
        scores, met = np.zeros(n, query.dtype), np.zeros(n, bool)
        read, depth = 0, min(2 * k, n)
        while True:
            new = np.full(n, depth == n)
            new[self.order[n - depth:n - read, raising]] = True
            new[self.order[read:depth, lowering]] = True
            new &= others & ~met
            scores[new] = self.rows[new] @ query
            met |= new
            found = np.flatnonzero(met)
            if depth == n:
                break
            bound = self.lists[n - 1 - depth, raising] @ query[raising] + self.lists[depth, lowering] @ query[lowering]
            if len(found) >= k and np.sort(scores[found])[-k] > bound:
                break
            read, depth = depth, min(2 * depth, n)
        # Past the ends of a 64-bit integer all scores are equal.
        kept = np.clip(scores[found], LONG.min, LONG.max).astype(np.int64)
        first = np.lexsort((self.ids[found], ~kept))[:k]
        return self.ids[found][first], kept[first]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in vectors])


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query."""
    parts: list[tuple[int, np.ndarray, np.ndarray]] = []
    if len(queries) and len(rows):
        asked, held = _matrix(queries["vector"]), _matrix(rows["vector"])
        largest = float(np.abs(asked.astype(float)).max(initial=0)) * float(np.abs(held.astype(float)).max(initial=0)) * max(1, held.shape[1])
        # Matrix products of floats are fast; Python's integers have any length.
        kind = float if largest < EXACT else object
        block = SortedLists(rows["vec_id"].to_numpy(np.int64), held.astype(kind))
        parts = [(own, *block.best(q, own, k)) for own, q in zip(queries["query_id"], asked.astype(kind), strict=True)]
    return pd.DataFrame({
        "query_id": np.repeat(np.array([own for own, _, _ in parts], np.int64), [len(ids) for _, ids, _ in parts]),
        "vec_id": np.concatenate([ids for _, ids, _ in parts] or [np.zeros(0, np.int64)]),
        "score": np.concatenate([s.astype(np.int64) for _, _, s in parts] or [np.zeros(0, np.int64)])})


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, rows_at_once: int = 8192, queries_at_once: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector) with the largest inner
    product for each row of ``queries`` (query_id, vector): query_id, rank from 1,
    vec_id and score, ties by smaller vec_id.

    Vectors hold whole numbers, so scores are exact; a score that no 64-bit
    integer can hold is given as the nearest one that it can. Rows with the
    query's id are not among its results. Rows without an id, a vector or one of
    its components take no part. Vectors meet only those of their own length. Of
    several vectors under one id, the smallest counts. With fewer than ``k`` other
    rows, all are returned; with none, the query has no row.

    A task holds one block of vectors and one of queries, whatever the size of
    the tables."""
    ship_package(vectors.sparkSession)

    def usable(rows: DataFrame, key: str, name: str) -> DataFrame:
        whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        return materialize(rows.where(F.col(key).isNotNull() & whole).groupBy(F.col(key).cast("long").alias(key))
                           .agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
                           .withColumn("width", F.size("vector")), name)

    def dealt(key: str, parts: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(parts))

    def every(parts: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    held, asked = usable(vectors, "vec_id", "vectors"), usable(queries, "query_id", "queries")
    blocks, groups = max(1, -(-held.count() // rows_at_once)), max(1, -(-asked.count() // queries_at_once))
    cell = ["width", "block", "query_group"]
    left = asked.withColumn("query_group", dealt("query_id", groups)).withColumn("block", every(blocks))
    right = held.withColumn("block", dealt("vec_id", blocks)).withColumn("query_group", every(groups))

    def searched(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(queries, rows, k)

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(searched, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
