"""Hard negatives by packed R-trees against a direct comparison with all vectors."""

import numpy as np
import pytest

from fleetwx.llm import hard_negatives as hn
from fleetwx.llm import shards


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def direct(rows, anchors, positives=5, negatives=3):
    out = []
    for a, label, x in anchors:
        scored = sorted((-product(x, v), i, own) for i, own, v in rows if i != a)
        near = [(i, -s) for s, i, own in scored if own == label][:positives]
        for p, s in near:
            fits = [(i, -t) for t, i, own in scored if own != label and 50 * s <= -100 * t <= 95 * s][:negatives]
            out += [(a, p, rank, i, s, t) for rank, (i, t) in enumerate(fits, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, label, v, "x") for i, label, v in rows], "vec_id long, label int, vector array<long>, query string")


@pytest.mark.parametrize("slice_", [7, 1_000_000])
def test_matches_direct_search(spark, monkeypatch, slice_):
    for module, name, value in ((hn, "SHARD", 300), (hn, "LEAF", 8), (hn, "FANOUT", 3), (shards, "BLOCK", 9), (shards, "SLICE", slice_)):
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.integers(-100, 200, (600, 5)), np.tile(rng.integers(50, 200, 5), (300, 1)), np.zeros((20, 5), int)])
    rows = [(int(i), int(rng.integers(4)), [int(v) for v in p]) for i, p in enumerate(points)] + [(2000, 1, [9, 2]), (2050, 1, [])]
    rows += [(899, rows[899][1], rows[899][2])]
    anchors = [r for r in rows if r[0] % 50 == 0]
    got = hn.hard_negatives(frame(spark, rows), frame(spark, anchors + anchors[:1]))
    assert sorted(map(tuple, got.collect())) == direct(rows, anchors)


def test_odd_rows(spark):
    rows = [(0, 1, [10]), (1, 1, [10]), (2, 2, [9]), (3, None, [9]), (4, 2, None), (5, 2, [None]), (None, 2, [9]), (6, 2, [10]), (7, 1, [-5]), (8, 2, [5])]
    got = hn.hard_negatives(frame(spark, rows), frame(spark, rows[:1]))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 100, 90), (0, 1, 2, 8, 100, 50)]
    none = frame(spark, rows).limit(0)
    assert hn.hard_negatives(none, none).collect() == []
    assert hn.hard_negatives(frame(spark, rows), none).collect() == []


def test_large_numbers_stay_exact():
    tree = hn.pack(np.array([1, 2, 3]), np.array([0, 0, 0]), np.array([[2.0**30, 1], [2.0**30, 3], [5, 5]]))
    window = lambda x: np.array([[x]])
    asked = hn.Queries(np.array([9]), np.array([0]), np.array([[2.0**30, 1]]), window(hn.LEAST), window(hn.MOST), window(hn.LEAST))
    scores, ids = hn.search(tree, asked, True, 2)
    assert scores.tolist() == [[[2**60 + 3, 2**60 + 1]]] and ids.tolist() == [[[2, 1]]]
