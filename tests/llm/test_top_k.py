"""The threshold algorithm against the scores of every pair."""

from __future__ import annotations

import numpy as np

from tendero.llm.top_k import nearest


def best_by_pairs(queries: dict[int, list[int]], rows: dict[int, list[int]], k: int) -> list[tuple[int, int, int, int]]:
    out = []
    for q, a in queries.items():
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b, strict=True)))), i)
                        for i, b in rows.items() if i != q and len(a) == len(b))
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, queries, rows, **sizes) -> list[tuple[int, int, int, int]]:
    q = spark.createDataFrame(list(queries.items()), "query_id long, vector array<long>")
    v = spark.createDataFrame([(i, r, "x") for i, r in rows.items()], "vec_id long, vector array<long>, score string")
    return sorted(map(tuple, nearest(q, v, **sizes).collect()))


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-120, 120, (6, 12))
    rows = {n: (centres[n % 6] + rng.integers(-9, 9, 12)).tolist() for n in range(700)}
    # Many equal vectors, zeros, and vectors of other lengths.
    rows |= {n: rows[3] for n in range(700, 900)} | {n: [0] * 12 for n in range(900, 910)} | {950: [1, 2], 951: [3, -1], 952: []}
    queries = {n: v for n, v in rows.items() if n % 25 == 0 or n > 940}
    want = best_by_pairs(queries, rows, 5)
    assert found(spark, queries, rows) == want
    assert found(spark, queries, rows, rows_at_once=100, queries_at_once=10) == want


def test_scores_of_any_size(spark):
    rows = {n: [(-1) ** n * 2**40 * n, 2**62 - n, 3] for n in range(40)} | {99: [-2**63, 2**63 - 1, 0]}
    queries = {n: rows[n] for n in (0, 5, 99)} | {-7: [1, 0, -2**60]}
    assert found(spark, queries, rows) == best_by_pairs(queries, rows, 5)


def test_missing_parts_and_few_rows(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (1, [0, 9]), (2, None), (3, [None, 1]), (None, [5, 5]), (4, [2, 2])],
                                 "vec_id long, vector array<long>")
    queries = rows.withColumnRenamed("vec_id", "query_id")
    assert sorted(map(tuple, nearest(queries, rows).collect())) == [(1, 1, 4, 18), (4, 1, 1, 18)]
    assert nearest(queries, rows.where("false")).count() == 0
    assert nearest(queries.where("false"), rows).count() == 0
