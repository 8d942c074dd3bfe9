"""The suffix tree: exact counts, proper probabilities, and better scores than word counts give."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwx.llm import quality, suffix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lowered), None]


def check_against_counts(train, rows, got):
    counts = Counter(t for _, text in train for t in tokens(text))
    total = sum(counts.values())
    expected = sorted(((i, len(w := tokens(t)), sum(counts[x] > 0 for x in w),
                        sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)) for i, t in rows), key=str)
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(*e[:3], total) for e in expected]
    assert np.allclose([r.base_score for r in got], [e[3] for e in expected])


def test_base_score_and_counts(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_WORDS", 3)
    train = [(1, "The cat saw the dog. The end\x00"), (2, None), (3, "É é the\tcat"), (3, "É é the\tcat"), (4, "word " * 3000)]
    rows = train + [(5, "unseen THE cat"), (None, "\n"), (6, "x" * 100_000), (7, "")]
    frame = lambda r: spark.createDataFrame([(i, t, 1) for i, t in r], "doc_id long, text string, n int")
    got = sorted(suffix_tree.score(frame(rows), suffix_tree.fit(frame(train))).collect(), key=lambda r: str((r.doc_id, r.n_tokens)))
    check_against_counts(train, rows, got)
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = suffix_tree.fit(none)
    assert suffix_tree.score(none, model).collect() == []
    row = suffix_tree.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and math.isfinite(row.score)


class DirectTree:
    """The same tree over a few texts, in plain dictionaries."""

    def __init__(self, texts):
        self.seen, self.after = Counter(), {}
        for line in (["<", *tokens(t)] for t in texts):
            self.seen.update(tuple(line[i - d : i + 1]) for i in range(len(line)) for d in range(min(i, suffix_tree.DEPTH) + 1))
        for phrase, n in self.seen.items():
            if n > 1 and len(phrase) > 1:
                self.after.setdefault(phrase[:-1], {})[phrase[-1]] = n
        self.words = {p[0] for p in self.seen if len(p) == 1} - {"<"}
        self.total = sum(self.seen[w,] for w in self.words)
        self.nodes = {c for d in range(1, suffix_tree.DEPTH + 1) for c in self.after if len(c) == d and self.diverges(c)}

    def left(self, context):
        return 1 - sum(n - suffix_tree.DISCOUNT for n in self.after[context].values()) / self.seen[context]

    def mixed(self, context, word):
        own = max(self.after[context].get(word, 0) - suffix_tree.DISCOUNT, 0) / self.seen[context]
        return own + self.left(context) * self.probability(context[1:], word)

    def diverges(self, context):
        self.nodes = getattr(self, "nodes", set()) | {c for c in [context[1:]] if c and c in self.after and self.diverges(c)}
        return sum(self.mixed(context, w) * math.log(self.mixed(context, w) / self.probability(context[1:], w))
                   for w in [*self.words, "never seen"]) >= suffix_tree.DIVERGENCE

    def probability(self, context, word):
        if not context:
            known = word in self.words
            return (self.seen[word,] - suffix_tree.DISCOUNT if known else suffix_tree.DISCOUNT * len(self.words)) / self.total
        return self.mixed(context, word) if context in self.nodes else self.probability(context[1:], word)

    def score(self, text):
        line = ["<", *tokens(text)]
        return sum(math.log10(self.probability(tuple(line[max(0, i - suffix_tree.DEPTH) : i]), line[i])) for i in range(1, len(line)))


def invented_texts():
    """Made up for the test: sentences of invented words, some of them frequent."""
    pick = np.random.default_rng(4)
    return [" ".join(f"w{int(k)}" for k in pick.zipf(1.4, 30) % 400) for _ in range(60)] + ["w900 w901 w902 w903"] * 2 + [None, ""]


@pytest.mark.parametrize("held", [5, 1_000_000])
def test_scores_equal_those_of_a_direct_tree(spark, monkeypatch, held):
    monkeypatch.setattr(suffix_tree, "FREQUENT_WORDS", held)
    monkeypatch.setattr(quality, "HELD", held)
    texts = invented_texts()
    tree = DirectTree(texts)
    rows = list(enumerate([*texts, "w900 w901 w902", "w1 w2 new w1 w1 w3", "w3 w1 w2 w1"]))
    model = suffix_tree.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.score for r in suffix_tree.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.allclose([got[i] for i, _ in rows], [tree.score(t) for _, t in rows], atol=1e-4)


def test_symbols_of_every_context_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "DEPTH", 3)  # so that the levels of one and two tokens keep all columns
    levels, level = [], suffix_tree._level

    def recorded(grams, below, depth):
        levels.append(below.select("before", "last", "p", *(["left"] if depth > 1 else [])).toPandas())
        return level(grams, below, depth)

    monkeypatch.setattr(suffix_tree, "_level", recorded)
    suffix_tree.fit(spark.createDataFrame([(t,) for t in invented_texts()], "text string"))
    split = lambda r: tuple(int(x) & 0xFFFFFFFF for x in (r.before, r.last >> 32, r.last))
    contexts = 0
    for depth in (1, 2):
        lower = {split(r)[3 - depth :]: r.p for r in levels[depth - 1].itertuples()}
        after = {}
        for r in levels[depth].dropna().itertuples():
            after.setdefault(split(r)[2 - depth : 2], []).append((r.p, lower[split(r)[3 - depth :]], 10 ** r.left))
        for seen in after.values():
            assert sum(p for p, _, _ in seen) + seen[0][2] * (1 - sum(q for _, q, _ in seen)) == pytest.approx(1, abs=1e-6)
        contexts += len(after)
    assert contexts > 100


def test_words_that_share_leading_bits_get_numbers_of_their_own():
    hashes = np.array([5, 6, 1 << 40, 1 << 50], np.uint64)
    assert len(set(suffix_tree._numbers(hashes[:2], hashes))) == 4


def test_held_out_texts_are_likelier_than_by_word_counts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    got = suffix_tree.score(docs.where(held), suffix_tree.fit(docs.where(~held))).toPandas()
    assert (got.score > got.base_score).mean() > 0.9 and got.score.sum() > 0.9 * got.base_score.sum()
