"""Ball-tree search against a direct comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from fleetwx.llm import shards
from fleetwx.llm import top_k as tk


def direct(rows, queries, k):
    out = []
    for q, x in queries:
        pad = lambda v: [*v, *[0] * 9]
        found = sorted((-sum(a * b for a, b in zip(pad(x), pad(v))), i) for i, v in rows if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(found, 1)]
    return sorted(out)


def test_matches_direct_search(spark, monkeypatch):
    monkeypatch.setattr(tk, "SHARD", 300)
    monkeypatch.setattr(shards, "BLOCK", 7)
    monkeypatch.setattr(tk, "LEAF", 16)
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.integers(-200, 200, (700, 6)), np.tile(rng.integers(-200, 200, 6), (300, 1)), np.zeros((20, 6), int)])
    rows = [(int(i), [int(v) for v in p]) for i, p in enumerate(points)] + [(3, [1, 2]), (5000, [])]
    rows += [(999, rows[999][1])]
    queries = [r for r in rows if r[0] % 50 == 0]
    frame = lambda r: spark.createDataFrame([(i, v, 1) for i, v in r], "vec_id long, vector array<long>, rank int")
    got = tk.top_k(frame(rows), frame(queries).drop("rank"), 5)
    assert sorted(map(tuple, got.collect())) == direct(rows, queries, 5)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (50, [-1.0, 0.0]), (None, [1.0, 1.0]), (0, [0.5, -0.001])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", tk.whole_numbers(F.col("embedding")))
    table = table.select("vec_id", "vector")
    assert table.where("vec_id = 0").first().vector == [128, -1]
    got = tk.top_k(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 50, -32768), (50, 1, 0, -32768), (50, 2, 0, -32768)]
    assert tk.top_k(table.limit(0), table.limit(0)).collect() == []


def test_large_numbers_stay_exact():
    vectors = np.array([[2.0**30, 1], [2.0**30, 3], [5, 5]])
    scores, ids = tk.search(tk.index(np.array([1, 2, 3]), vectors), vectors[:1], np.array([9]), np.array([tk.NONE]), 2)
    assert scores.tolist() == [[2**60 + 3, 2**60 + 1]] and ids.tolist() == [[2, 1]]
