"""Scoring of texts by a probabilistic suffix tree over their words.

A token is a lower-cased word or the end of a text.  A context is up to ``DEPTH``
tokens that stand before a token, of which the first may be the beginning of the text.
A token's probability in a context comes from the tokens seen after it at least twice,
discounted; the rest of the context's weight goes to its parent, the context
without its first token.  A context is a node of the tree if its probabilities diverge
enough from its parent's, else it has those of its parent.  Without context a token has its
discounted share of all tokens; tokens never seen in learning share what is left.

Every word counts as itself, so the tree grows with the texts that it is learned from.
A longer phrase is counted only where both phrases within it were seen twice, as it
can't have been seen twice otherwise.

The logarithm of a text's probability is a sum of one value for each word and phrase in it.
Tasks hold the values of the most frequent ones and a bitmap that tells most unknown
phrases; all others meet their values in a join, where none of them can be a hot key.

A null text has the end as its only token.  A null id stays null.  Repeated rows
count and are scored as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.llm import words
from fleetwx.llm.quality import Lookup, frequent_values, key_lists, key_sieve, may_be_known
from fleetwx.llm.tables import stored, stored_meanwhile

DEPTH = 2  # tokens of context; a phrase of up to four tokens fits its two columns
DIVERGENCE = 0.02  # nats by which a node's probabilities differ from its parent's
DISCOUNT = 0.5  # taken from each count for what was not seen
FREQUENT_WORDS = 200_000
DISTINCT_HELD = 500_000  # distinct phrases that a task sums up before it passes them on
# Numbers of tokens: clashing words follow the two edges of a text, all others have the highest bit of 32 set.
BEFORE, END, CLASHING, OWN = 1, 2, 3, 1 << 31
_LOW = (1 << 32) - 1


class Words(NamedTuple):
    """The most frequent words by hash, with their counts and values."""

    hashes: np.ndarray
    counts: np.ndarray
    values: np.ndarray


class Model(NamedTuple):
    values: DataFrame  # key, value, n (how often it was seen), word (false for a phrase)
    clashes: np.ndarray
    tokens: int
    distinct: int
    texts: int
    edges: float  # value of the beginning and the end of a text
    unseen: float  # log10 probability of a word never seen


class Held(NamedTuple):
    """The part of a model that every task holds."""

    words: Words
    phrases: Lookup
    sieve: np.ndarray | None  # None if ``phrases`` has all
    clashes: np.ndarray
    texts: int
    edges: float


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _numbers(clashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number of 32 bits for each word: leading bits of its hash, or its place among the words that share these."""
    at, clashing = _find(clashes, hashes)
    return np.where(clashing, (at + CLASHING).astype(np.uint64), (hashes >> np.uint64(33)) | np.uint64(OWN))


def _key(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return words.mix(words.mix(before + np.uint64(0x9E3779B97F4A7C15)) ^ last)


class Line:
    """The tokens of many texts in a row, each text after a mark for its beginning."""

    def __init__(self, clashes: np.ndarray, found: words.Words):
        size = np.diff(found.first) + 2
        begin = np.concatenate([[0], np.cumsum(size)])
        self.text = np.repeat(np.arange(len(size)), size)
        self.place = np.arange(begin[-1]) - begin[self.text]
        self.tokens = np.full(begin[-1], END, np.uint64)
        self.tokens[(self.place > 0) & (self.place < size[self.text] - 1)] = _numbers(clashes, found.hash)
        self.tokens[begin[:-1]] = BEFORE

    def phrases(self, depth: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases of ``depth`` + 1 tokens end, of those at ``at``, and the phrases as two numbers: ``before`` and ``last``."""
        at = np.flatnonzero(self.place >= depth) if at is None else at[self.place[at] >= depth]
        parts = [np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)]
        for k in range(depth + 1):
            parts[k // 2] |= self.tokens[at - k] << np.uint64(32 * (k % 2))
        return at, parts[1], parts[0]

    def repeated(self, depth: int, sieves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of ``depth`` + 1 tokens that may occur twice, given the sieves of those of 2, 3 and so on."""
        at = None
        for d, sieve in enumerate(sieves, 1):
            at, before, last = self.phrases(d, at)
            seen = np.zeros(len(self.tokens), bool)
            seen[at[may_be_known(sieve, _key(before, last))]] = True
            at = np.flatnonzero(seen[1:] & seen[:-1]) + 1
        return self.phrases(depth, at)[1:]


def _summed(held: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The distinct rows of ``before`` and ``last`` with the sum of their counts."""
    before, last, n = (np.concatenate(c) for c in zip(*held))
    _, first, inverse = np.unique(_key(before, last), return_index=True, return_inverse=True)
    return [before[first], last[first], np.bincount(inverse, n, len(first)).astype(np.int64)]


def _count(rows_of):
    """The distinct rows that ``rows_of`` finds in a task's texts, with their counts."""
    def batch_of(rows: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in rows], ["before", "last", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            for part in words.pieces(batch, "text"):
                before, last = rows_of(words.split(part.column("text"), lower=True))
                held.append(_summed([[before, last, np.ones(len(last), np.int64)]]))
                if sum(len(rows[0]) for rows in held) > 2 * DISTINCT_HELD:
                    held = [_summed(held)]
                    if len(held[0][0]) > DISTINCT_HELD:
                        yield batch_of(held.pop())
        if held:
            yield batch_of(_summed(held))
    return run


def _counted(docs: DataFrame, rows_of) -> DataFrame:
    counts = docs.select("text").mapInArrow(_count(rows_of), "before long, last long, n long")
    return counts.groupBy("before", "last").agg(F.sum("n").alias("n"))


def _with_column(name: str, value_of):
    """Add the column ``name`` that ``value_of`` derives from ``before`` and ``last``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = value_of(*(batch[c].to_numpy().view(np.uint64) for c in ("before", "last")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value.view(np.int64))], [*batch.schema.names, name])
    return run


def _shorter(depth: int) -> list[Column]:
    """A phrase of ``depth`` + 1 tokens without its first one."""
    low = lambda c: F.col(c).bitwiseAND(F.lit(_LOW))
    return [low("before") if depth == 3 else F.lit(0).cast("long"), low("last") if depth == 1 else F.col("last")]


def _context() -> list[Column]:
    """A phrase without its last token."""
    return [F.shiftrightunsigned("before", 32), F.shiftrightunsigned("last", 32).bitwiseOR(F.shiftleft("before", 32))]


def _level(grams: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """Phrases of ``depth`` + 1 tokens with the probability ``p`` of the last one, what they and their contexts add to shorter ones' values."""
    linked = grams.withColumns(dict(zip(("short_before", "short_last"), _shorter(depth)))).join(
        below.select(F.col("before").alias("short_before"), F.col("last").alias("short_last"), F.col("p").alias("lower")),
        ["short_before", "short_last"]).drop("short_before", "short_last")
    linked = linked.withColumns(dict(zip(("context_before", "context_last"), _context()))).join(
        below.select(F.col("before").alias("context_before"), F.col("last").alias("context_last"), F.col("n").alias("total"), F.col("key").alias("context")),
        ["context_before", "context_last"])
    same = Window.partitionBy("context_before", "context_last")
    own = (F.col("n") - DISCOUNT) / F.col("total")
    probable = linked.withColumn("left", 1 - F.sum(own).over(same)).withColumn("mixed", own + F.col("left") * F.col("lower"))
    rest = F.greatest(1 - F.sum("lower").over(same), F.lit(0.0)) * F.col("left") * F.log("left")
    node = F.sum(F.col("mixed") * F.log(F.col("mixed") / F.col("lower"))).over(same) + rest >= DIVERGENCE
    return probable.withColumn("node", node).select(
        "before", "last", "n", "key", "context", "total", F.when(F.col("node"), F.col("mixed")).otherwise(F.col("lower")).alias("p"),
        F.when(F.col("node"), F.log10(F.col("mixed") / (F.col("left") * F.col("lower")))).cast("float").alias("value"),
        F.when(F.col("node"), F.log10("left")).cast("float").alias("left")).drop(*() if depth < DEPTH else ("before", "last", "p"))


def fit(docs: DataFrame) -> Model:
    """Count the words and phrases of all ``docs`` (``text``) and derive the tree."""
    with ExitStack() as tables:
        return _fit(docs, tables)


def _fit(docs: DataFrame, tables: ExitStack) -> Model:
    meanwhile = lambda df, purpose: tables.enter_context(stored_meanwhile(df, purpose))
    spark, texts = docs.sparkSession, docs.count()
    counts = meanwhile(_counted(docs, lambda found: (np.zeros(len(found.hash), np.uint64), found.hash)), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = total + texts, distinct + (texts > 0)
    same = counts.groupBy(F.shiftrightunsigned("last", 33)).agg(F.collect_list("last").alias("words")).where(F.size("words") > 1)
    clashes = np.sort(same.select(F.explode("words").alias("word")).toArrow()["word"].to_numpy().view(np.uint64))  # one word in thousands

    edges = spark.createDataFrame([(0, BEFORE, texts, BEFORE), (0, END, texts, END)] if texts else [], "before long, last long, n long, key long")
    numbered = counts.mapInArrow(_with_column("number", lambda _, word: _numbers(clashes, word)), "before long, last long, n long, number long")
    below = meanwhile(numbered.select("before", F.col("number").alias("last"), "n", F.col("last").alias("key")).unionByName(edges)
                      .withColumn("p", (F.col("n") - DISCOUNT) / F.lit(float(tokens or 1))), "word-probabilities")
    is_word = ~F.col("last").isin(BEFORE, END)
    parts = [below.select("key", F.when(F.col("last") != BEFORE, F.log10("p")).otherwise(0.0).alias("value"), "n", is_word.alias("word"))]
    sieves: list[np.ndarray] = []
    for depth in range(1, DEPTH + 1):
        repeated = _counted(docs, lambda found, depth=depth, sieves=tuple(sieves): Line(clashes, found).repeated(depth, sieves)).where("n > 1")
        grams = repeated.mapInArrow(_with_column("key", _key), "before long, last long, n long, key long")
        with ExitStack() as counted:
            if depth < DEPTH:
                grams = counted.enter_context(stored_meanwhile(grams, "phrase-counts"))
                sieves.append(key_sieve(grams))
            below = meanwhile(_level(grams, below, depth), "phrase-probabilities")
        nodes = below.where("value IS NOT NULL")
        parts += [nodes.select("key", "value", "n", F.lit(False).alias("word")),
                  nodes.select(F.col("context").alias("key"), F.col("left").alias("value"), F.col("total").alias("n"), F.lit(False).alias("word")).distinct()]
    values = stored(reduce(DataFrame.unionByName, parts).groupBy("key").agg(
        F.sum("value").cast("float").alias("value"), F.max("n").alias("n"), F.max("word").alias("word")), "tree-values")
    ends = values.where(F.col("key").isin(BEFORE, END)).agg(F.sum("value")).first()[0] or 0.0
    return Model(values, clashes, tokens, kinds, texts, ends, math.log10(DISCOUNT * kinds / tokens) if tokens else 0.0)


def _held(model: Model) -> Held:
    top = model.values.where("word").orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).select("key", "n", "value").toArrow()
    hashes = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = Words(hashes[order], top["n"].to_numpy()[order].astype(float), top["value"].to_numpy()[order])
    phrases = model.values.where("NOT word")
    held, more = frequent_values(phrases)
    return Held(frequent, held, key_sieve(phrases) if more else None, model.clashes, model.texts, model.edges)


def _score(shared: Broadcast):
    """Sums over the values that the task holds, and the keys of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in words.pieces(batch, "text"):
                n = len(part)
                found = words.split(part.column("text"), lower=True)
                text, line = found.text_of_word(), Line(held.clashes, found)
                at, often = _find(held.words.hashes, found.hash)
                at, rare = at[often], np.flatnonzero(~often)
                tree = np.bincount(text[often], held.words.values[at], n) + held.edges
                keys, of = [found.hash[rare]], [text[rare]]
                for depth in range(1, DEPTH + 1):
                    end, before, last = line.phrases(depth)
                    key = _key(before, last)
                    value, seen = held.phrases.find(key)
                    tree += np.bincount(line.text[end], value, n)
                    if held.sieve is not None:
                        open_ = np.flatnonzero(~seen)
                        open_ = open_[may_be_known(held.sieve, key[open_])]
                        keys.append(key[open_])
                        of.append(line.text[end[open_]])
                of = np.concatenate(of)
                order = np.argsort(of, kind="stable")
                columns = {
                    "doc_id": part.column("doc_id"), "row": row + np.arange(n), "n_tokens": np.diff(found.first) + 1,
                    "n_known": (np.bincount(text, often, n) + (held.texts > 0)).astype(np.int64),
                    "n_rare": np.bincount(text[rare], minlength=n),
                    "base": np.bincount(text[often], np.log10(held.words.counts[at] + 1), n) + np.log10(held.texts + 1),
                    "tree": tree, "keys": key_lists(np.concatenate(keys)[order], of[order], n)}
                yield pa.RecordBatch.from_pydict(columns)
                row += n
    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (log10 probability by add-one token counts) and ``score`` (by the tree)."""
    shared = docs.sparkSession.sparkContext.broadcast(_held(model))
    first = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _score(shared),
        "doc_id long, row long, n_tokens long, n_known long, n_rare long, base double, tree double, keys array<long>"),
        "frequent-scores")
    rest = first.select("row", F.explode("keys").alias("key")).join(model.values, "key").groupBy("row").agg(
        F.count_if("word").alias("known"), F.sum(F.when(F.col("word"), F.log10(F.col("n") + 1))).alias("base_more"),
        F.sum("value").alias("tree_more"))
    known = F.coalesce("known", F.lit(0))
    return first.drop("keys").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_more", F.lit(0.0))
         - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)).alias("base_score"),
        (F.col("tree") + F.coalesce("tree_more", F.lit(0.0)) + (F.col("n_rare") - known) * model.unseen).alias("score"))
