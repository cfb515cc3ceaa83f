import math

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import vector_search
from cohortlens.llm.vector_search import top_k


def plain_top_k(rows, k):
    usable = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q, a in usable:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1))


def search(spark, rows, k=10):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    return sorted(tuple(r) for r in top_k(table, F.col("vec_id") % 100 == 0, k).collect())


def test_matches_a_full_search(spark, tiny, monkeypatch):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    wanted = sorted(plain_top_k(rows, 10))
    assert search(spark, rows) == wanted
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 7)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 2)
    assert search(spark, rows) == wanted


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [1.0, None]), (4, [inf, 0.0]), (5, []), (6, [1.0]),
            (7, [1.0, 2.0]), (8, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [-1.0, -0.0001]), (100, [0.5, 0.5, 9.0]), (200, None)]
    assert search(spark, rows, 4) == sorted(plain_top_k(rows, 4))
    assert search(spark, rows[:1]) == [] and search(spark, []) == []
