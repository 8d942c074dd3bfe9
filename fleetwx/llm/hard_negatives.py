"""Hard negatives for contrastive training, found through packed R-trees.

An anchor's positives are the vectors of its own label with the largest inner
products.  Its hard negatives have another label and score almost as well as a
positive: within a window of shares of that positive's score.  Vectors nearer than
the window are often unlabelled positives, those below it teach nothing.

Vectors are dealt over shards by ranges of their first component, and each shard
packs its own into an R-tree by sorting and tiling (STR).  A node's bounding box gives
an interval for each product of coordinates, and their sum an interval for the inner
product of any vector in it.  A best-first queue goes through the tree, and skips boxes
that lie outside all score windows of a query or strictly below its k-th score so far.
An anchor's own shard is searched first; its k-th scores then go with it to the others.

Vectors that are null or hold a null component take no part, nor do rows without id or
label.  A shorter vector counts as if padded with zeros.  Rows with an anchor's own id
are no candidates for it.  Repeated rows are candidates each; a repeated anchor is
answered once.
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
LEAF, FANOUT = 64, 8
LEAST, MOST = -(2**63), 2**63 - 1
_FOUND = "query long, slot int, vec_id long, score long"


class Tree(NamedTuple):
    """Vectors in packed order, and the boxes of each level from the leaves up."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    longest: float


def tile(vectors: np.ndarray) -> np.ndarray:
    """An order of the vectors whose runs of ``LEAF`` are the tiles of the R-tree's leaves.

    Sorts by the component that spreads most, cuts the order into slabs of whole leaves,
    and goes on with the next component in each slab.
    """
    leaves = -(-len(vectors) // LEAF)
    axes = np.argsort(-vectors.std(axis=0), kind="stable")[: max(1, int(leaves).bit_length() - 1)] if len(vectors) else []
    order, slabs = np.arange(len(vectors)), [(0, len(vectors))]
    for depth, axis in enumerate(axes):
        cut = []
        for begin, end in slabs:
            order[begin:end] = order[begin:end][np.argsort(vectors[order[begin:end], axis], kind="stable")]
            own = -(-(end - begin) // LEAF)
            size = -(-own // max(1, round(own ** (1 / (len(axes) - depth))))) * LEAF
            cut += [(at, min(at + size, end)) for at in range(begin, end, max(size, LEAF))]
        slabs = cut
    return order


def pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    order = tile(vectors)
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    starts = np.arange(0, len(vectors), LEAF)
    low, high = [np.minimum.reduceat(vectors, starts)], [np.maximum.reduceat(vectors, starts)]
    while len(low[-1]) > 1:
        starts = np.arange(0, len(low[-1]), FANOUT)
        low.append(np.minimum.reduceat(low[-1], starts))
        high.append(np.maximum.reduceat(high[-1], starts))
    return Tree(ids, labels, vectors, low, high, float(np.linalg.norm(vectors, axis=1).max()))


class Queries(NamedTuple):
    """Vectors to search for; each has as many score windows as ``low`` has columns."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    kth: np.ndarray  # scores below these can't be among the k best of a window


def search(tree: Tree, queries: Queries, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors in each window of each query; ``LEAST`` where there are fewer."""
    n, slots = queries.low.shape
    up, down = np.maximum(queries.vectors, 0), np.minimum(queries.vectors, 0)
    norms = np.linalg.norm(queries.vectors, axis=1)
    exact = float(norms.max(initial=0)) * tree.longest < 2**52
    slack = 1e-9 * (1 + norms * tree.longest)  # for rounding
    best, names = np.full((n, slots, k), LEAST), np.full((n, slots, k), MOST)
    heap: list[tuple] = []

    def still_open(who: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which queries have a window that meets the interval, not strictly below the k-th score."""
        floor = np.maximum(np.maximum(queries.low[who], queries.kth[who]), best[who, :, -1])
        return (((most + slack[who])[:, None] >= floor) & ((least - slack[who])[:, None] <= queries.high[who])).any(axis=1)

    def push(level: int, node: int, who: np.ndarray) -> None:
        low, high = tree.low[level][node], tree.high[level][node]
        least, most = up[who] @ low + down[who] @ high, up[who] @ high + down[who] @ low
        open_ = still_open(who, least, most)
        if open_.any():
            heapq.heappush(heap, (-float(most[open_].max()), level, node, who[open_], least[open_], most[open_]))

    push(len(tree.low) - 1, 0, np.arange(n))
    while heap:
        _, level, node, who, least, most = heapq.heappop(heap)
        who = who[still_open(who, least, most)]  # the k-th scores may have risen since
        if level:
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.low[level - 1]))):
                push(level - 1, child, who)
            continue
        own = slice(node * LEAF, (node + 1) * LEAF)
        a, b = queries.vectors[who], tree.vectors[own]
        scores = (a @ b.T).astype(np.int64) if exact else a.astype(np.int64) @ b.astype(np.int64).T
        fits = ((queries.labels[who][:, None] == tree.labels[own]) == same_label) & (queries.ids[who][:, None] != tree.ids[own])
        for slot in range(slots):
            inside = fits & (scores >= queries.low[who, slot][:, None]) & (scores <= queries.high[who, slot][:, None])
            some = np.flatnonzero((inside & (scores >= best[who, slot, -1][:, None])).any(axis=1))
            at, inside = who[some], inside[some]
            both = np.concatenate([best[at, slot], np.where(inside, scores[some], LEAST)], axis=1)
            both_ids = np.concatenate([names[at, slot], np.where(inside, tree.ids[own], MOST)], axis=1)
            first = np.lexsort((both_ids, ~both), axis=1)[:, :k]  # ~x falls as x grows, without overflow
            best[at, slot], names[at, slot] = np.take_along_axis(both, first, axis=1), np.take_along_axis(both_ids, first, axis=1)
    return best, names


def _pack(rows: list[pa.RecordBatch]) -> Tree:
    return pack(*(shards.joined(rows, name) for name in ("vec_id", "label", "vector")))


def _answer(same_label: bool, k: int):
    def answer(tree: Tree, rows: pa.RecordBatch) -> pa.RecordBatch:
        slots = shards.longest(rows["low"])
        window = lambda name, fill: shards.matrix(rows[name], slots, fill, np.int64)
        asked = Queries(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), shards.matrix(rows["vector"], tree.vectors.shape[1]),
                        window("low", MOST), window("high", LEAST), window("kth", LEAST))
        scores, ids = search(tree, asked, same_label, k)
        query, slot, _ = found = np.nonzero(scores > LEAST)
        columns = [rows["query"].take(pa.array(query)), pa.array(slot, pa.int32()), pa.array(ids[found]), pa.array(scores[found])]
        return pa.RecordBatch.from_arrays(columns, ["query", "slot", "vec_id", "score"])
    return answer


def _best(vectors: DataFrame, count: int, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``query``, ``slot`` (of the score window), ``rank``, ``vec_id`` and ``score`` of the best vectors in each window."""
    slices = shards.slices(queries)
    searched = lambda asked: shards.search(vectors, asked, slices, _pack, _answer(same_label, k), _FOUND)
    found = searched(queries.withColumn("kth", F.transform("low", lambda x: F.lit(LEAST))))
    if count > 1:
        full = found.groupBy("query", "slot").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
        kth = full.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("known"))
        others = queries.join(kth, "query", "left").withColumn(
            "kth", F.transform("low", lambda x, i: F.coalesce(F.try_element_at("known", i), F.lit(LEAST)))).drop("known")
        home = F.col("shard")
        others = others.withColumn("shard", F.explode(F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda s: s != home)))
        found = found.unionByName(searched(others))
    order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _floor_share(score: Column, percent: int) -> Column:
    """``percent`` hundredths of a whole number, rounded down without overflow."""
    rest = F.pmod(score, F.lit(100))
    floor = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    return floor(score) * percent + floor(rest * percent)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """The best ``negatives`` for each of the ``positives`` of each anchor.

    Both tables hold ``vec_id``, ``label`` and ``vector``, an array of whole numbers.  A
    negative's score lies between the two percentages in ``window`` of the positive's;
    a positive with a negative score therefore has none.  Columns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the smaller id.
    """
    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    fields = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>").alias("vector")]
    usable = vectors.where(whole).select(*fields)
    first = F.try_element_at("vector", F.lit(1))
    slabs = usable.repartitionByRange(max(1, -(-usable.count() // SHARD)), first, "vec_id")
    usable = stored(slabs.withColumn("shard", F.spark_partition_id()), "vector-shards")
    count = (usable.agg(F.max("shard")).first()[0] or 0) + 1
    asked = anchors.where(whole).select(*fields).distinct()
    home = usable.groupBy("vec_id").agg(F.min("shard").alias("shard"))
    asked = stored(asked.join(home, "vec_id", "left").fillna(0, "shard").withColumn("query", F.monotonically_increasing_id()), "anchors")
    everything = asked.withColumns({"low": F.array(F.lit(LEAST)), "high": F.array(F.lit(MOST))})
    found = stored(_best(usable, count, everything, True, positives)
                   .select("query", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("scores")).select(
        "query", F.transform("scores", lambda s: -_floor_share(-s["positive_score"], window[0])).alias("low"),
        F.transform("scores", lambda s: _floor_share(s["positive_score"], window[1])).alias("high"))
    wrong = _best(usable, count, asked.join(windows, "query"), False, negatives)
    return wrong.join(found, ["query", "slot"]).join(asked.select("query", F.col("vec_id").alias("anchor_id")), "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
