"""Mixing overlapping sources to target weights, by a min-cost flow.

A document may belong to several sources and count for any of them.  Documents are
summed by their set of sources, and words flow from these sets to the sources' quotas.
A set offers all its words once for nothing, then again at a cost that rises with each
repetition, up to a limit.  The cheapest flow that fills the quotas therefore repeats
as little as possible, and shifts shared documents to the sources that need them.

Each set's documents then lie on a line in a seeded order, once for each repetition,
and the flow takes its words from the start of the line.  At most one document a set is
cut at the end, so every quota is met to the word wherever its documents suffice.  Reruns
pick the same words.

A null source is a source like any other.  Documents without words or without sources
give nothing.  Repeated rows count each.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_SETS = 100_000  # distinct sets of sources, of which the driver holds one row each
BUCKET = 4_096  # documents whose order one task settles, about
REPEATS = 3


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = REPEATS) -> dict[str | None, float]:
    """``total`` shared by weight; no source gets above ``most`` times its size, and the others share the excess."""
    fixed: dict[str | None, float] = {}
    while True:
        rest = total - sum(fixed.values())
        weight = sum(w for s, w in weights.items() if s not in fixed)
        shares = {s: rest * w / weight for s, w in weights.items() if s not in fixed}
        above = {s: float(most * sizes[s]) for s, share in shares.items() if share > most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


class Network:
    """Arcs with spare capacity; each arc's neighbour in the lists is its reverse."""

    def __init__(self, nodes: int):
        self.arcs: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.spare: list[int] = []

    def add(self, a: int, b: int, capacity: int) -> int:
        for start, end, spare in ((a, b, capacity), (b, a, 0)):
            self.arcs[start].append(len(self.to))
            self.to.append(end)
            self.spare.append(spare)
        return len(self.to) - 2

    def fill(self, source: int, sink: int) -> None:
        """Augment along shortest paths until none is left."""
        while True:
            depth, waiting = {source: 0}, deque([source])
            while waiting:
                node = waiting.popleft()
                for arc in self.arcs[node]:
                    if self.spare[arc] and self.to[arc] not in depth:
                        depth[self.to[arc]] = depth[node] + 1
                        waiting.append(self.to[arc])
            if sink not in depth:
                return
            next_arc, path, node = [0] * len(self.arcs), [], source
            while True:
                if node == sink:
                    least = min(self.spare[arc] for arc in path)
                    for arc in path:
                        self.spare[arc] -= least
                        self.spare[arc ^ 1] += least
                    path, node = [], source
                elif next_arc[node] < len(self.arcs[node]):
                    arc = self.arcs[node][next_arc[node]]
                    if self.spare[arc] and depth.get(self.to[arc]) == depth[node] + 1:
                        path.append(arc)
                        node = self.to[arc]
                    else:
                        next_arc[node] += 1
                elif path:
                    node = self.to[path.pop() ^ 1]
                    next_arc[node] += 1
                else:
                    break


def flow(sets: list[tuple[list[str | None], int]], quotas: dict[str | None, int], repeats: int = REPEATS) -> list[list[tuple[str | None, int]]]:
    """For each set of sources and its words, the words it gives to each source.

    The cost lies on a set's repetitions alone and is the same for all sets.  Successive
    shortest paths thus use up every first offer before any second one, so each
    repetition adds its capacity and fills the network further.
    """
    names = list(quotas)
    place = {name: 1 + len(sets) + k for k, name in enumerate(names)}
    sink = 1 + len(sets) + len(names)
    network = Network(sink + 1)
    offers = [network.add(0, 1 + k, 0) for k in range(len(sets))]
    gives = [[(name, network.add(1 + k, place[name], repeats * size)) for name in members if name in place] for k, (members, size) in enumerate(sets)]
    for name in names:
        network.add(place[name], sink, quotas[name])
    for _ in range(repeats):
        for offer, (_, size) in zip(offers, sets):
            network.spare[offer] += size
        network.fill(0, sink)
    return [[(name, network.spare[arc ^ 1]) for name, arc in row if network.spare[arc ^ 1]] for row in gives]


def bounded_rows(df: DataFrame, most: int = MOST_SETS) -> list:
    """The rows of a table that holds one for each source or set of sources."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} distinct sources or sets of sources")
    return rows


def mix(docs: DataFrame, quotas: dict[str | None, float], repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with ``taken_for``, the sources and words that each is used for, and ``taken``, their sum.

    ``docs`` needs ``doc_id``, ``size`` (words, not null) and ``sources``, an array.  Store
    it before if it is costly to compute, as it is read several times.
    """
    docs = docs.drop("taken", "taken_for")
    members = F.array_sort(F.array_distinct("sources"))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    buckets = max(1, -(-docs.count() // BUCKET))
    placed = docs.select(F.struct("*").alias("row"), "doc_id", "size", members.alias("members"), F.coalesce(F.to_json(members), F.lit("[]")).alias("set"),
                         order.alias("hash"), F.pmod(order, F.lit(buckets)).alias("bucket"))
    sums = placed.groupBy("set", "bucket").agg(F.sum("size").alias("words"), F.first("members").alias("members"))
    sets = bounded_rows(sums.groupBy("set").agg(F.sum("words").alias("words"), F.first("members").alias("members")).orderBy("set"))
    given = flow([(r.members or [], r.words) for r in sets], {s: round(q) for s, q in quotas.items()}, repeats)
    plan = []
    for row, gives in zip(sets, given):
        at, spans = 0, []
        for name, words in gives:
            spans.append((name, at, at + words))
            at += words
        plan.append((row["set"], row.words, spans))
    kind = "set string, words long, spans array<struct<source string, begin long, end long>>"
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, kind))
    earlier = Window.partitionBy("set").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("set", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    until = Window.partitionBy("set", "bucket").orderBy("hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("before", F.sum("size").over(until) - F.col("size")).join(starts, ["set", "bucket"]).join(plan, "set")

    def used(span):
        words = F.lit(0).cast("long")
        for n in range(repeats):
            begin = F.col("start") + F.col("before") + F.col("words") * n
            words += F.greatest(F.lit(0), F.least(span["end"], begin + F.col("size")) - F.greatest(span["begin"], begin))
        return F.struct(span["source"].alias("source"), words.alias("words"))

    uses = placed.withColumn("taken_for", F.filter(F.transform("spans", used), lambda u: u["words"] > 0))
    return uses.withColumn("taken", F.aggregate("taken_for", F.lit(0).cast("long"), lambda total, u: total + u["words"])).select(
        "row.*", "taken_for", "taken")
