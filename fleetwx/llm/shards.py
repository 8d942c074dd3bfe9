"""Searching sharded vectors: each shard's index is built once, and its queries stream through it.

A shard's vectors come to a task first and its queries after them, so the task holds one
index and one batch of queries at a time.  More queries than ``SLICE`` are dealt over copies
of the shard, which bounds the work of a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.llm.tables import stored

SLICE = 1_000_000
BLOCK = 2_048  # queries that are answered at once
Batches = Iterator[pa.RecordBatch]


def longest(lists: pa.ListArray) -> int:
    return int(np.diff(lists.offsets.to_numpy()).max(initial=0))


def matrix(lists: pa.ListArray, width: int, fill: int = 0, kind: type = float) -> np.ndarray:
    """The lists as rows, cut or filled up to ``width``."""
    size = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lists)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out = np.full((len(lists), width), fill, kind)
    inside = column < width
    out[row[inside], column[inside]] = lists.flatten().to_numpy()[inside]
    return out


def joined(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    """A column of all batches; lists become rows as wide as the longest."""
    if pa.types.is_list(batches[0][name].type):
        width = max(longest(b[name]) for b in batches)
        return np.concatenate([matrix(b[name], width) for b in batches])
    return np.concatenate([b[name].to_numpy() for b in batches])


def _stream(pack: Callable, answer: Callable) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        shard, waiting, index = None, [], None
        for batch in batches:
            place = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "part", "asked")])
            cuts = [0, *np.flatnonzero((np.diff(place) != 0).any(axis=0)) + 1, batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if shard != (now := tuple(place[:2, begin])):
                    shard, waiting, index = now, [], None
                rows = batch.slice(begin, end - begin)
                if not place[2, begin]:
                    waiting.append(rows)
                    continue
                if waiting:
                    index, waiting = pack(waiting), []
                for at in range(0, rows.num_rows if index else 0, BLOCK):
                    yield answer(index, rows.slice(at, BLOCK))
    return run


def search(vectors: DataFrame, queries: DataFrame, slices: int, pack: Callable, answer: Callable, result: str) -> DataFrame:
    """What ``answer(index, queries)`` gives for all queries, with ``pack(vectors)`` as the index of each shard.

    Both tables have a column ``shard``; a query is in it once for each shard it is to be
    searched in, and has a number, ``query``.  ``slices`` copies of each shard share the queries.
    """
    copies = vectors.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(slices - 1))), "asked": F.lit(False)})
    asked = queries.withColumns({"part": F.pmod("query", F.lit(slices)).cast("int"), "asked": F.lit(True)})
    rows = copies.unionByName(asked, allowMissingColumns=True)
    rows = rows.repartition("shard", "part").sortWithinPartitions("shard", "part", "asked")
    return stored(rows.mapInArrow(_stream(pack, answer), result), "found-vectors")


def slices(queries: DataFrame) -> int:
    return max(1, -(-queries.count() // SLICE))
