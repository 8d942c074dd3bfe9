"""Quality classifier: perplexity under a modified Kneser-Ney model of trusted text.

Word n-grams of trusted documents are counted, and joins between the tables of
counts, sharded by n-gram, give every n-gram its interpolated probability:
discounts depend on whether an n-gram occurs once, twice or more often, and lower
orders count the distinct words before an n-gram instead of its occurrences.  A
document is kept if its perplexity does not exceed a high quantile of that of the
trusted documents in its language.  One half of the trusted documents, picked by a
hash of their ids, is learned from, the other half sets the quantiles.

A few insults hardly move the mean that perplexity is.  So words are also compared
under two models of single words, one of toxic and one of trusted text: a document's
toxicity is the largest logarithm of their ratio among its words, and it is not kept
if that exceeds the same quantile of trusted documents in its language.

All trusted and toxic documents are learned from, so the tables grow with them.  The
logarithm of a word's probability is a sum of one value for each n-gram that ends with it
and each context before it.  Tasks hold the values of the most frequent ones and a bitmap
that tells most unknown ones; all others meet their values in a join.

A text without words has no perplexity and is not kept.  A language without
trusted documents, or a null one, takes the quantile over all trusted documents;
without any of these, everything that has words is kept.  A null id stays null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwx.llm import words
from fleetwx.llm.tables import freed_shuffles, stored, stored_meanwhile

ORDER = 3
HELD = 2_000_000  # values in the memory of a task
SIEVE_BITS = 28  # most of a bitmap's address
QUANTILE = 0.99
PART = 1 << 19  # bytes of text scored at once
# Large joins run over a part of their keys at a time, whose shuffle files are freed before the next.
FIT_ROUNDS, SCORE_ROUNDS = 4, 8
_START = np.uint64(0x5EED)
_CONTEXT = 0x3C6EF372FE94F82B  # tells the words before a word from the same words as an n-gram

Write = Callable[[DataFrame, str], DataFrame]  # writes a table for a purpose and reads it back


class Model(NamedTuple):
    """What a word's n-grams and contexts add to the logarithm of its probability."""

    values: DataFrame  # key, value, n (how often it was seen)
    words: DataFrame  # gram, p and c of the single words
    unseen: float  # logarithm of the probability of a word that the model does not know
    order: int


class Held(NamedTuple):
    """The part of a model that every task holds."""

    frequent: Lookup
    sieve: np.ndarray | None  # bits of the leading bits of all keys; None if ``frequent`` has all
    unseen: float
    order: int


def _line(found: words.Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All words, each text after ``order`` - 1 start marks; and the place of each word."""
    marks = order - 1
    line = np.insert(found.hash, np.repeat(found.first[:-1], marks), _START)
    return line, np.arange(len(found.hash)) + marks * (found.text_of_word() + 1)


def _grams(found: words.Words, order: int) -> list[np.ndarray]:
    """For each word, the hashes of the 1- to ``order``-grams that end with it."""
    line, at = _line(found, order)
    return [words.span_hashes(line, at - n + 1, at + 1) for n in range(1, order + 1)]


def _contexts(found: words.Words, order: int) -> list[np.ndarray]:
    """For each word, the hashes of the 1 to ``order`` - 1 words before it."""
    line, at = _line(found, order)
    return [words.span_hashes(line, at - n, at) for n in range(1, order)]


def _keys(found: words.Words, order: int) -> np.ndarray:
    """A row of keys for each length of n-grams, then of contexts; a column for each word."""
    return np.stack([*_grams(found, order), *(c ^ np.uint64(_CONTEXT) for c in _contexts(found, order))])


def _emit(order: int):
    """Each word's ``order``-gram, the gram without its first word, and the words before the last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.pieces(batch, "text"):
                found = words.split(part.column("text"))
                grams = _grams(found, order)
                none = np.zeros(len(found.hash), np.uint64)
                columns = [grams[-1], grams[-2], _contexts(found, order)[-1]] if order > 1 else [grams[0], none, none]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["gram", "shorter", "context"])
    return run


def _discounts(counts: DataFrame) -> list[float]:
    """The modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    n = {r.c: r.k for r in counts.where("c <= 4").groupBy("c").agg(F.count("*").alias("k")).collect()}
    n1, n2, n3, n4 = (n.get(c, 0) for c in range(1, 5))
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), c - 0.1) for c, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _counted(trusted: DataFrame, order: int, longer: DataFrame | None) -> DataFrame:
    """The distinct ``order``-grams with ``c``: their occurrences, or the distinct words before them in ``longer``."""
    counts = trusted.select("text").mapInArrow(_emit(order), "gram long, shorter long, context long").groupBy("gram").agg(
        F.first("shorter").alias("shorter"), F.first("context").alias("context"), F.count("*").alias("c"))  # a gram has one of each
    if longer is not None:
        counts = counts.drop("c").join(longer.groupBy(F.col("shorter").alias("gram")).agg(F.count("*").alias("c")), "gram")
    return counts


def _rounds(key: str, n: int) -> list[Column]:
    """Conditions that each hold for one part of the keys."""
    return [F.pmod(F.col(key), F.lit(n)) == k for k in range(n)]


def fit(trusted: DataFrame, order: int = ORDER, write: Write = stored) -> Model:
    """The model of all texts in ``trusted``, whose tables ``write`` writes.

    A row in a shuffle has only the hashes that its join needs.  What a context leaves
    to shorter ones is summed per context, apart from the n-grams.  A known n-gram adds
    what its probability has over that of the gram without its first word after the same
    context, so the values of a word's n-grams and contexts add up to the logarithm of its probability.
    The counts are deleted as soon as the probabilities are written.
    """
    with ExitStack() as counts:
        return _fit(trusted.where("text IS NOT NULL"), order, write, counts)


def _fit(trusted: DataFrame, order: int, write: Write, counts: ExitStack) -> Model:
    tables: dict[int, DataFrame] = {}
    used = {n: counts.enter_context(ExitStack()) for n in range(1, order + 1)}
    for n in range(order, 0, -1):
        tables[n] = used[n].enter_context(stored_meanwhile(_counted(trusted, n, tables.get(n + 1)), "trusted-counts"))
    parts: list[DataFrame] = []
    found: list[DataFrame] = []
    kinds, unseen = tables[1].count(), 0.0
    for n in range(1, order + 1):
        once, twice, more = _discounts(tables[n])
        discount = F.when(F.col("c") == 1, once).when(F.col("c") == 2, twice).otherwise(more)
        contexts = write(tables[n].groupBy("context").agg(F.sum("c").alias("total"), (F.sum(discount) / F.sum("c")).alias("left")), "trusted-contexts")
        own = lambda part: tables[n].where(part).join(contexts.where(part), "context").select(
            "gram", "shorter", "c", ((F.col("c") - discount) / F.col("total")).alias("own"), "left")
        if n > 1:
            lower = found[-1].select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
            joined = [own(part).join(lower, "shorter") for part in _rounds("context", FIT_ROUNDS)]
            parts.append(contexts.select(F.col("context").bitwiseXOR(F.lit(_CONTEXT)).alias("key"), F.log("left").cast("float").alias("value"), F.col("total").alias("n")))
        else:
            joined = [own(F.lit(True)).withColumn("lower", F.lit(1 / (kinds + 1)))]
            unseen = math.log((contexts.agg(F.sum("left")).first()[0] or 1.0) / (kinds + 1))  # of the one empty context
        rest = F.col("left") * F.col("lower")
        p = [(F.col("own") + rest).alias("p")] if n == 1 or n < order else []  # the longest are no part of others
        scored = reduce(DataFrame.unionByName, [
            write(some.select("gram", "c", *p, F.log1p(F.col("own") / rest).cast("float").alias("value")), "trusted-probabilities") for some in joined])
        used[n].close()
        found.append(scored)
        parts.append(scored.select(F.col("gram").alias("key"), "value", F.col("c").alias("n")))
    return Model(reduce(DataFrame.unionByName, parts), found[0], unseen, order)


class Lookup:
    """Values by hash in sorted tables, entered at a place that follows from the leading bits of the hash.

    Most searches read one or two places of memory where a binary search reads twenty.
    The tables themselves are not copied.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.values, self.last = keys, values, len(keys) - 1
        self.begin = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def __reduce__(self):
        return Lookup, (self.keys, self.values)  # tasks derive the rest

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 for an unknown one, and which are known."""
        if self.last < 0:
            return np.zeros(len(keys), np.float32), np.zeros(len(keys), bool)
        at = np.minimum(self.begin[(keys >> self.shift).astype(np.int64)], self.last)
        held = self.keys[at]
        ahead = np.flatnonzero((held < keys) & (at < self.last))
        while len(ahead):
            at[ahead] += 1
            held[ahead] = now = self.keys[at[ahead]]
            ahead = ahead[(now < keys[ahead]) & (at[ahead] < self.last)]
        seen = held == keys
        return np.where(seen, self.values[at], np.float32(0)), seen


def frequent_values(table: DataFrame) -> tuple[Lookup, bool]:
    """The most frequent rows of a table (``key``, ``value``, ``n``), at most ``HELD``, and whether it has more."""
    sizes = {r.n: r.rows for r in table.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("rows")).collect()}
    least, total = 10_001, 0
    for n in sorted(sizes, reverse=True):
        total += sizes[n]
        if total > HELD:
            break
        least = n
    rows = table.where(F.col("n") >= least).select("key", "value").toArrow() if least <= 10_000 else None
    keys = np.zeros(0, np.uint64) if rows is None else rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = np.zeros(0, np.float32) if rows is None else rows["value"].to_numpy()[order]
    return Lookup(keys[order], values), total > HELD


def key_sieve(table: DataFrame) -> np.ndarray:
    """A bit for each value of the leading bits of a key, set if the table has such a key."""
    bits = min(SIEVE_BITS, max(16, (16 * table.count()).bit_length()))
    place = F.shiftrightunsigned("key", 64 - bits) + 1
    rows = table.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    sieve = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for bucket, found in zip(rows["bucket"].to_pylist(), rows["bits"]):
        sieve[bucket - 1] = np.frombuffer(found.as_buffer(), np.uint8)
    return sieve.ravel()


def lookups(model: Model) -> Held:
    """What tasks hold of a model."""
    frequent, more = frequent_values(model.values)
    with freed_shuffles(model.values.sparkSession):
        sieve = key_sieve(model.values) if more else None
    return Held(frequent, sieve, model.unseen, model.order)


def may_be_known(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a table that ``sieve`` is from may have each key; it has none of the others."""
    place = (keys >> np.uint64(64 - (8 * len(sieve) - 1).bit_length())).astype(np.int64)
    return (sieve[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _look_up(held: Held, found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's score as far as its values are held; the keys that a join has to find, and the word of each."""
    keys = _keys(found, held.order)
    value, seen = held.frequent.find(keys.ravel())
    score = held.unseen + value.reshape(keys.shape).sum(0, dtype=float)
    if held.sieve is None:
        return score, keys[:0, 0:0].ravel(), np.zeros(0, np.int64)
    open_ = np.flatnonzero(~seen)
    open_ = open_[may_be_known(held.sieve, keys.ravel()[open_])]
    open_ = open_[np.argsort(open_ % keys.shape[1], kind="stable")]
    return score, keys.ravel()[open_], open_ % keys.shape[1]


def _word_scores(held: Held, found: words.Words) -> np.ndarray:
    """Logarithm of each word's probability after the words before it, as far as its values are held."""
    return _look_up(held, found)[0]


def word_ratios(toxic: Model, trusted: Model) -> DataFrame:
    """How much likelier toxic text has each word (``key``) of both models, as a logarithm (``value``), and its count ``n``."""
    log = lambda side, model: F.coalesce(F.log(f"{side}.p"), F.lit(model.unseen))
    return stored(toxic.words.alias("toxic").join(trusted.words.alias("trusted"), "gram", "full").select(
        F.col("gram").alias("key"), (log("toxic", toxic) - log("trusted", trusted)).cast("float").alias("value"),
        (F.coalesce("toxic.c", F.lit(0)) + F.coalesce("trusted.c", F.lit(0))).alias("n")), "word-ratios")


def key_lists(keys: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """The keys of each text as a list; ``text`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), pa.array(keys.view(np.int64)))


def _scores(shared: Broadcast, names: list[str]):
    """Sums and maxima over the values that the task holds, and the keys of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ratios = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in words.pieces(batch, "text", PART):
                found, n = words.split(part.column("text")), len(part)
                text, has = found.text_of_word(), np.diff(found.first) > 0
                score, keys, of = _look_up(held, found)
                worst, rare = np.full(n, -np.inf), np.zeros(0, np.int64)
                if ratios is not None and has.any():
                    hashes = _grams(found, 1)[0]
                    ratio, seen = ratios.find(hashes)
                    worst[has] = np.maximum.reduceat(np.where(seen, ratio, -np.inf), found.first[:-1][has])
                    rare = np.flatnonzero(~seen)
                    rare_keys = hashes[rare]
                else:
                    rare_keys = np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(row + np.arange(n)), pa.array(np.diff(found.first)), pa.array(np.bincount(text, score, n)),
                     pa.array(worst), key_lists(keys, text[of], n), key_lists(rare_keys, text[rare], n)],
                    [*names, *_HELD_SCORES])
                row += n
    return run


_HELD_SCORES = {"_row": "long", "_words": "long", "_score": "double", "_worst": "double", "_keys": "array<long>", "_rare": "array<long>"}


def _scored(rows: DataFrame, names: list[str], model: Model, ratios: DataFrame | None, write: Write) -> DataFrame:
    """The columns ``names`` with ``perplexity`` and ``toxicity``, null for texts without words; ``write`` is for what leads to them."""
    shared = rows.sparkSession.sparkContext.broadcast((lookups(model), None if ratios is None else frequent_values(ratios)[0]))
    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*names).schema] + [f"{c} {t}" for c, t in _HELD_SCORES.items()])
    first = write(rows.mapInArrow(_scores(shared, names), kinds), "held-scores")
    shared.destroy()  # every executor has a copy on its disk
    asked = first.select("_row", F.explode("_keys").alias("key"))
    found = [write(asked.where(part).join(model.values.where(part), "key").groupBy("_row").agg(F.sum("value").alias("_more")), "joined-scores")
             for part in _rounds("key", SCORE_ROUNDS)]
    more = reduce(DataFrame.unionByName, found).groupBy("_row").agg(F.sum("_more").alias("_more"))
    scored = first.drop("_keys").join(more, "_row", "left")
    toxicity = F.lit(None).cast("double")
    if ratios is not None:
        rare = first.select("_row", F.explode("_rare").alias("key")).join(ratios, "key").groupBy("_row").agg(F.max("value").alias("_most"), F.count("*").alias("_known"))
        scored = scored.join(rare, "_row", "left")
        unknown = F.when(F.size("_rare") > F.coalesce("_known", F.lit(0)), 0.0)  # a word that neither model knows
        toxicity = F.greatest("_worst", F.col("_most").cast("double"), unknown)
    some = lambda value: F.when(F.col("_words") > 0, value)
    perplexity = F.exp(-(F.col("_score") + F.coalesce("_more", F.lit(0.0))) / F.col("_words"))
    return stored(scored.select(*names, some(perplexity).alias("perplexity"), some(toxicity).alias("toxicity")), "perplexities")


def classify(docs: DataFrame, trusted_ids: DataFrame, keep: list[str], quantile: float = QUANTILE,
             toxic_ids: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``perplexity``, ``threshold``, ``toxicity``, ``toxicity_threshold`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``trusted_ids`` holds the
    ``doc_id`` of trusted documents and ``toxic_ids`` that of toxic ones.  Without these,
    toxicity is null and rejects nothing.
    """
    keep = [c for c in keep if c not in ("perplexity", "threshold", "toxicity", "toxicity_threshold", "kept")]
    trusted = trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
    learn = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    texts = docs.select("doc_id", "text")
    names = list(dict.fromkeys([*keep, "doc_id", "lang"]))
    with ExitStack() as tables:  # the model is deleted once all texts have their scores
        meanwhile = lambda df, purpose: tables.enter_context(stored_meanwhile(df, purpose))
        learned = texts.join(trusted.where(learn), "doc_id", "left_semi")
        model, ratios = fit(learned, write=meanwhile), None
        if toxic_ids is not None:
            ratios = word_ratios(fit(texts.join(toxic_ids, "doc_id", "left_semi"), 1, meanwhile), fit(learned, 1, meanwhile))
        scored = _scored(docs.select(*dict.fromkeys([*names, "text"])), names, model, ratios, meanwhile)
    known = scored.select("doc_id", "lang", "perplexity", "toxicity").join(trusted.where(~learn), "doc_id", "left_semi")
    limits = [F.percentile_approx(c, quantile, 10_000).alias(name) for c, name in (("perplexity", "threshold"), ("toxicity", "toxicity_threshold"))]
    overall = known.agg(*limits).first()
    by_language = stored(known.where("lang IS NOT NULL").groupBy("lang").agg(*limits), "thresholds")  # so that Spark knows how small it is
    limit = lambda name: F.coalesce(F.col(name), F.lit(overall[name]).cast("double"), F.lit(float("inf")))
    kept = (F.col("perplexity").isNotNull() & (F.col("perplexity") <= F.col("threshold"))
            & F.coalesce(F.col("toxicity") <= F.col("toxicity_threshold"), F.lit(True)))
    return (scored.join(by_language, "lang", "left").withColumns({c: limit(c) for c in ("threshold", "toxicity_threshold")})
            .select(*keep, "perplexity", "threshold", "toxicity", "toxicity_threshold", kept.alias("kept")))
