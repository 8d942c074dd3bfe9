"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are dealt over shards, and each shard builds its ball tree once.  A block of
queries goes through the tree best node first: a node's centre and radius bound the
inner product of any vector in it, and queries whose k-th score so far exceeds the
bound skip the node.  The first shard is searched before the others, and its k-th
scores go with the queries to all other shards, where they prune from the start.

Vectors that are null or hold null or non-finite components take no part.  A
shorter vector counts as if padded with zeros.  Rows with a query's own id are no
candidates for it.  Repeated rows are candidates each; a repeated query is answered
once.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.llm import shards
from fleetwx.llm.tables import stored

SHARD = 16_384
LEAF = 128
NONE = -(2**63)


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    begin: int
    end: int
    halves: tuple[int, int] | None


def build(vectors: np.ndarray) -> tuple[np.ndarray, list[Ball]]:
    """An order of the vectors in which every node is a range, and the nodes, the root first."""
    order, balls = np.arange(len(vectors)), []
    waiting = [(0, len(vectors), None)]
    while waiting:
        begin, end, parent = waiting.pop()
        own = vectors[order[begin:end]]
        centre = own.mean(axis=0)
        distance = np.linalg.norm(own - centre, axis=1)
        if parent is not None:
            halves = balls[parent].halves or ()
            balls[parent] = balls[parent]._replace(halves=(*halves, len(balls)))
        balls.append(Ball(centre, float(distance.max()), begin, end, None))
        if end - begin > LEAF:
            far = own[distance.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            middle = (end - begin) // 2
            order[begin:end] = order[begin:end][np.argpartition(own @ (far - other), middle)]
            waiting += [(begin, begin + middle, len(balls) - 1), (begin + middle, end, len(balls) - 1)]
    return order, balls


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers: by floating point where that is exact."""
    return (a @ b.T).astype(np.int64) if exact else a.astype(np.int64) @ b.astype(np.int64).T


class Index(NamedTuple):
    vectors: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    balls: list[Ball]
    longest: float


def index(ids: np.ndarray, vectors: np.ndarray) -> Index:
    return Index(vectors, ids, *build(vectors), float(np.linalg.norm(vectors, axis=1).max(initial=0)))


def search(tree: Index, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors for each query, of those that score at least ``least``."""
    vectors, ids, order, balls, longest = tree
    norms = np.linalg.norm(queries, axis=1)
    exact = float(norms.max(initial=0)) * longest < 2**52
    best, names = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(ball: Ball, who: np.ndarray) -> np.ndarray:
        bound = queries[who] @ ball.centre + norms[who] * ball.radius
        return bound + 1e-6 * (1 + np.abs(bound) + norms[who] * np.linalg.norm(ball.centre))  # for rounding

    everyone = np.arange(len(queries))
    heap = [(-np.inf, 0, everyone, np.full(len(queries), np.inf))]
    while heap:
        _, node, who, bound = heapq.heappop(heap)
        open_ = bound >= np.maximum(best[who, -1], least[who])
        who, ball = who[open_], balls[node]
        if not len(who):
            continue
        if ball.halves:
            for half in ball.halves:
                bound = bounds(balls[half], who)
                heapq.heappush(heap, (-bound.max(), half, who, bound))
            continue
        own = order[ball.begin : ball.end]
        scores = _products(queries[who], vectors[own], exact)
        scores[query_ids[who][:, None] == ids[own]] = NONE
        better = scores.max(axis=1) >= np.maximum(best[who, -1], least[who])
        who, scores = who[better], scores[better]
        both = np.concatenate([best[who], scores], axis=1)
        both_ids = np.concatenate([names[who], np.broadcast_to(ids[own], scores.shape)], axis=1)
        top = np.lexsort((both_ids, ~both), axis=1)[:, :k]  # ~x falls as x grows, without overflow
        best[who], names[who] = np.take_along_axis(both, top, axis=1), np.take_along_axis(both_ids, top, axis=1)
    return best, names


def _answer(k: int):
    def answer(tree: Index, rows: pa.RecordBatch) -> pa.RecordBatch:
        queries = shards.matrix(rows["vector"], tree.vectors.shape[1])
        scores, ids = search(tree, queries, rows["vec_id"].to_numpy(), rows["least"].to_numpy(), k)
        who, _ = found = np.nonzero(scores > NONE)
        own = [rows[c].take(pa.array(who)) for c in ("query", "vec_id")]
        return pa.RecordBatch.from_arrays([*own, pa.array(ids[found]), pa.array(scores[found])], ["query", "query_id", "vec_id", "score"])
    return answer


def _pack(rows: list[pa.RecordBatch]) -> Index:
    return index(shards.joined(rows, "vec_id"), shards.joined(rows, "vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers.
    """
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    fields = [F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector")]
    vectors = stored(vectors.where(whole).select(*fields), "vectors")
    queries = stored(queries.where(whole).select(*fields).distinct(), "queries").withColumn("query", F.monotonically_increasing_id())
    count = max(1, -(-vectors.count() // SHARD))
    vectors = vectors.withColumn("shard", F.monotonically_increasing_id() % count)
    slices = shards.slices(queries)
    searched = lambda asked: shards.search(vectors, asked, slices, _pack, _answer(k), "query long, query_id long, vec_id long, score long")
    found = searched(queries.withColumns({"shard": F.lit(0).cast("long"), "least": F.lit(NONE)}))
    if count > 1:
        least = found.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
        others = queries.join(least, "query", "left").fillna(NONE, "least")
        found = found.unionByName(searched(others.withColumn("shard", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(count - 1).cast("long"))))))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for an embedding with a null or non-finite component."""
    doubles = embedding.cast("array<double>")
    finite = F.forall(doubles, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale)))
