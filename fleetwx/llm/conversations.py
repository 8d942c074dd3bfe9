"""Repair of damaged conversations at the least cost, by an auction for shortest paths.

A sound conversation alternates between user and assistant, begins with the user,
after at most one system turn, and ends with the assistant.  Turns are kept, given
another role, deleted or inserted, at a cost each.  Blank and repeated turns must go;
keeping one that breaks off costs extra.

The ways to repair a conversation form a lattice: its nodes are the turns dealt with so
far and what the last one left was.  The auction gives every node a price, at most the
cost of any arc from it plus the price at its end.  A path grows from a node along an
arc that this binds.  Where none does, the node's price rises until one does, and the
path falls back by a node.  When the path reaches a node whose price is final, all
prices on it are, and equal the least cost from there to the end.  Then every path of
binding arcs is a cheapest repair, and the one with the alphabetically first edits is read
off forwards.

Long conversations are cut into segments, priced in parallel for each way to leave
them.  One small table of prices a segment then joins them, so no task holds the turns of
a whole conversation.

Turns are taken in the order of ``turn``, nulls first, then role and digest of the text.
A null id is a conversation of its own.  A null role or text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.llm import words
from fleetwx.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
BREAKS_OFF = 5  # what it costs to leave a turn that breaks off
SEGMENT = 13  # a segment has up to two to this power of turns
WHITE = " \t\n\x0b\f\r"

# What the last turn left was: none yet, the system's, the user's or the assistant's.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
_AFTER = {NONE: (NONE, SYSTEM, USER, ASSISTANT), SYSTEM: (SYSTEM, USER, ASSISTANT), USER: (USER, ASSISTANT), ASSISTANT: (USER, ASSISTANT)}
_INITIALS = "sua-"
FINE, BROKEN, DOOMED = range(3)
END = "Z"  # stands for the end of a conversation in a row of kinds
_LEGAL = ("su", "ua", "au")
_NAMES = {USER: "user", ASSISTANT: "assistant"}


def kind(initial: str, fault: int) -> str:
    """One letter for a turn's role, by its initial, and its fault."""
    return chr(ord("A") + 3 * _INITIALS.index(initial) + fault)


class Arc(NamedTuple):
    edit: str
    cost: int
    to: int
    on: bool  # whether it leads past the turn


def arcs(turn: str, state: int) -> list[Arc]:
    """The edits that a turn allows after ``state``, in alphabetical order."""
    expected = ASSISTANT if state == USER else USER
    insert = Arc(INSERT, COSTS[INSERT], expected, False)
    if turn == END:
        return [Arc("", 0, NONE, True), insert] if state in (NONE, ASSISTANT) else [insert]
    role, fault = divmod(ord(turn) - ord("A"), 3)
    found = [Arc(DELETE, COSTS[DELETE], state, True), insert]
    if fault != DOOMED:
        extra = BREAKS_OFF if fault == BROKEN else 0
        if (_INITIALS[role], state) == ("s", NONE):
            found.append(Arc(KEEP, COSTS[KEEP] + extra, SYSTEM, True))
        elif _INITIALS[role] == "-sua"[expected]:
            found.append(Arc(KEEP, COSTS[KEEP] + extra, expected, True))
        found.append(Arc(REROLE, COSTS[REROLE] + extra, expected, True))
    return found


@lru_cache(1 << 16)
def settle(turn: str, after: tuple) -> tuple:
    """Final prices of the four nodes before a turn, from those after it."""
    # No price may start above the final one; where no way leads to an end, it starts as infinite.
    price = [after[NONE] if turn == END else min(after[s] for s in _AFTER[state]) for state in STATES]
    final: set[int] = set()
    end = lambda arc: after[arc.to] if arc.on else price[arc.to]
    for origin in STATES:
        path = [] if origin in final else [origin]
        while path:
            node = path[-1]
            best = min(arcs(turn, node), key=lambda arc: arc.cost + end(arc))
            bid = best.cost + end(best)
            if bid == inf:  # no way to the end
                price[node] = inf
                final.add(path.pop())
            elif price[node] < bid:
                price[node] = bid
                if len(path) > 1:
                    path.pop()
            elif best.on or best.to in final:
                final.update(path)
                break
            else:
                path.append(best.to)
    return tuple(price)


@lru_cache(1 << 16)
def first_edits(turn: str, after: tuple, state: int) -> tuple[str, int]:
    """The alphabetically first edits along binding arcs through one turn, and the state they lead to."""
    price, edits = settle(turn, after), ""
    while True:
        end = lambda arc: after[arc.to] if arc.on else price[arc.to]
        arc = min(arc for arc in arcs(turn, state) if arc.cost + end(arc) == price[state])
        edits, state = edits + arc.edit, arc.to
        if arc.on:
            return edits, state


def _lowered(prices: tuple) -> tuple[tuple, int]:
    """Prices less their smallest, so that equal turns are priced once, and that smallest."""
    least = min(prices)
    return (prices, 0) if least in (0, inf) else (tuple(p - least for p in prices), least)


def prices(turns: str, leaving: tuple) -> tuple[list[tuple], tuple]:
    """For each turn the prices after it, less a constant; and the whole prices before the first."""
    after, total = _lowered(leaving)
    layers = []
    for turn in reversed(turns):
        layers.append(after)
        after, least = _lowered(settle(turn, after))
        total += least
    return layers[::-1], tuple(p + total for p in after)


def trace(turns: str, layers: list[tuple], state: int) -> tuple[str, int]:
    """The alphabetically first cheapest edits from ``state`` on, and the state they lead to."""
    edits = []
    for turn, after in zip(turns, layers):
        some, state = first_edits(turn, after, state)
        edits.append(some)
    return "".join(edits), state


def _initials(turns: str) -> str:
    return "".join(_INITIALS[(ord(t) - ord("A")) // 3] for t in turns if t != END)


def _price_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment, the cost from each state before it to each after it, and illegal neighbours."""
    for batch in batches:
        costs, illegal, ends = [], [], []
        for turns in batch["turns"].to_pylist():
            exits = [prices(turns, tuple(0 if s == exit_ else inf for s in STATES))[1] for exit_ in STATES]
            costs.append([None if exits[b][a] == inf else exits[b][a] for a in STATES for b in STATES])
            roles = _initials(turns)
            illegal.append(sum(pair not in _LEGAL for pair in map("".join, zip(roles, roles[1:]))))
            ends.append(roles[0] + roles[-1])
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["begin"], pa.array(costs, pa.list_(pa.int64())), pa.array(illegal, pa.int64()), pa.array(ends, pa.string())],
                                         ["conv_id", "begin", "costs", "illegal", "ends"])


def _join_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prices after each segment, and cost and illegal neighbours from it to the conversation's end.

    Takes the segments of a conversation one after another, the last one first.
    """
    now, after, illegal, next_ = object(), None, 0, ""
    for batch in batches:
        leaving, cost, wrong = [], [], []
        for conv_id, costs, own, ends in zip(*(batch[c].to_pylist() for c in ("conv_id", "costs", "illegal", "ends"))):
            if conv_id != now:
                now, after, illegal, next_ = conv_id, (0, 0, 0, 0), 0, ""
            leaving.append([None if p == inf else p for p in after])
            after = tuple(min((after[b] + costs[4 * a + b] for b in STATES if costs[4 * a + b] is not None), default=inf) for a in STATES)
            illegal += own + (next_ != "" and ends[-1] + next_ not in _LEGAL)
            next_ = ends[0]
            cost.append(None if after[NONE] == inf else after[NONE])
            wrong.append(illegal)
        yield pa.RecordBatch.from_arrays([batch["begin"], pa.array(leaving, pa.list_(pa.int64())), pa.array(cost, pa.int64()), pa.array(wrong, pa.int64())],
                                         ["begin", "leaving", "cost", "illegal"])


def _trace_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each segment for each state before it, and the states they lead to."""
    for batch in batches:
        edits, exits = [], []
        for turns, leaving in zip(batch["turns"].to_pylist(), batch["leaving"].to_pylist()):
            leaving = tuple(inf if p is None else p for p in leaving)
            layers, before = prices(turns, leaving)
            ways = [trace(turns, layers, s) if before[s] < inf else (None, None) for s in STATES]
            edits.append([way[0] for way in ways])
            exits.append([way[1] for way in ways])
        kept = [c for c in batch.schema.names if c != "leaving"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(edits, pa.list_(pa.string())), pa.array(exits, pa.list_(pa.int32()))], [*kept, "ways", "exits"])


def _join_forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which a repair enters each segment; takes those of a conversation in order."""
    now, state = object(), NONE
    for batch in batches:
        entered = []
        for conv_id, exits in zip(batch["conv_id"].to_pylist(), batch["exits"].to_pylist()):
            if conv_id != now:
                now, state = conv_id, NONE
            entered.append(state)
            state = exits[state]
        yield pa.RecordBatch.from_arrays([batch["begin"], pa.array(entered, pa.int32())], ["begin", "state"])


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that a repair leaves: its place, and its role where that is new."""
    for batch in batches:
        for part in words.pieces(batch, "turns", 1 << 18):
            rows = []
            for k, (begin, state, turns, edits) in enumerate(zip(*(part[c].to_pylist() for c in ("begin", "state", "turns", "edits")))):
                place, extra = 0, 0
                for edit in edits:
                    expected = ASSISTANT if state == USER else USER
                    if edit != DELETE:
                        rows.append((k, begin + place, extra, edit, None if edit == KEEP else _NAMES[expected]))
                        state = SYSTEM if edit == KEEP and _initials(turns[place]) == "s" else expected
                    place, extra = (place, extra + 1) if edit == INSERT else (place + 1, 0)
            which, *columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([part["conv_id"].take(pa.array(which, pa.int64())), *map(pa.array, columns, kinds)],
                                             ["conv_id", "at", "extra", "edit", "new_role"])


class Repaired(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, which ascends within each conversation, and what is wrong with each by itself."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"),
                        F.monotonically_increasing_id().alias("copy"))
    keys = ["conv_id", "turn", "role", "digest", "copy"]  # the last one splits rows that are repeated very often
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
    left = F.rtrim(F.col("text"), F.lit(WHITE))
    return rows.withColumns({"at": F.monotonically_increasing_id(), "blank": left == "", "broken": ~F.right(left, F.lit(1)).isin(".", "!", "?")})


def repair(turns: DataFrame) -> Repaired:
    """The cheapest repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` has a row for each with its faults before the repair: ``gaps`` in
    the numbering, ``blank``, ``duplicate`` and ``truncated`` turns, each counted under the first of these,
    and ``illegal`` neighbours.  ``cost`` is that of the repair, and ``audit`` has a letter for each edit.
    ``turns`` has the repaired turns, ordered by ``at`` and ``extra``, with their ``edit``.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = stored(in_order(turns), "turns")
    firsts = rows.where("NOT blank").groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    judged = rows.join(firsts, "at", "left").withColumn("duplicate", ~F.col("blank") & F.col("first").isNull())
    judged = judged.withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("broken"))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("blank") | F.col("duplicate"), DOOMED).when(F.col("truncated"), BROKEN).otherwise(FINE)
    judged = stored(judged.select("conv_id", "turn", "at", "blank", "duplicate", "truncated", F.char(ord("A") + 3 * role + fault).alias("kind")), "faults")

    kinds = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "kind"))), lambda t: t["kind"]), "")
    segments = judged.groupBy("conv_id", F.shiftright("at", SEGMENT).alias("segment")).agg(F.min("at").alias("begin"), kinds.alias("turns"))
    last = F.max("begin").over(Window.partitionBy("conv_id")) == F.col("begin")
    segments = stored(segments.select("conv_id", "begin", F.when(last, F.concat("turns", F.lit(END))).otherwise(F.col("turns")).alias("turns")), "segments")
    priced = segments.mapInArrow(_price_segments, f"conv_id {id_type}, begin long, costs array<long>, illegal long, ends string")
    priced = priced.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("begin"))
    joined = stored(priced.mapInArrow(_join_backwards, "begin long, leaving array<long>, cost long, illegal long"), "segment-prices")
    traced = segments.join(joined, "begin").select("conv_id", "begin", "turns", "leaving", "cost", "illegal").mapInArrow(
        _trace_segments, f"conv_id {id_type}, begin long, turns string, cost long, illegal long, ways array<string>, exits array<int>")
    traced = stored(traced, "segment-edits")
    entered = traced.select("conv_id", "begin", "exits").repartition("conv_id").sortWithinPartitions("conv_id", "begin")
    entered = entered.mapInArrow(_join_forwards, "begin long, state int")
    chosen = stored(traced.join(entered, "begin").withColumn("edits", F.element_at("ways", F.col("state") + 1)).drop("ways", "exits"), "edits")

    turn_numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    counts = judged.groupBy("conv_id").agg(F.coalesce(turn_numbers, F.lit(0)).alias("gaps"), *faults)
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("begin", "edits"))), lambda e: e["edits"]), "")
    audits = chosen.groupBy(F.col("conv_id").alias("id")).agg(F.min_by("illegal", "begin").alias("illegal"), F.min_by("cost", "begin").alias("cost"), audit.alias("audit"))
    conversations = counts.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    edited = chosen.select("conv_id", "begin", "state", "turns", "edits").mapInArrow(_edited_turns, f"conv_id {id_type}, at long, extra int, edit string, new_role string")
    texts = rows.select(F.col("at").alias("place"), "turn", "role", "text")
    repaired = edited.join(texts, (F.col("at") == F.col("place")) & (F.col("edit") != INSERT), "left").select(
        "conv_id", "at", "extra", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repaired(conversations, repaired)


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, now, digest = None, None, None
    for batch in batches:
        kind, done = batch["conv_id"].type, []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is not None and conv_id == now:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            digest.update(line.encode())
        yield _digest_rows(done, kind)
    if digest is not None:
        yield _digest_rows([(now, digest.hexdigest())], kind)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines, ``role:text``; turns stream by, so that none need fit in memory together."""
    lines = turns.select("conv_id", "at", "extra", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "extra")
    return lines.mapInArrow(_digest_lines, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
