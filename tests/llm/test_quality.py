"""The quality classifier: probabilities against a direct computation, and its judgement of labelled texts."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetwx import session
from fleetwx.llm import quality, words


def direct_bigram_probability(texts):
    """Interpolated modified Kneser-Ney for bigrams, word by word."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *t.split()], t.split()))
    before = Counter(w for _, w in pairs)

    def discounts(counts):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        return [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]

    low, high = discounts(before), discounts(pairs)
    cut = lambda d, c: d[min(c, 3) - 1]
    kinds = sum(before.values())
    left = sum(cut(low, c) for c in before.values()) / kinds
    unigram = lambda w: (before[w] - cut(low, before[w]) if before[w] else 0) / kinds + left / (len(before) + 1)
    follow = defaultdict(dict)
    for (v, w), c in pairs.items():
        follow[v][w] = c

    def p(v, w):
        if v not in follow:
            return unigram(w)
        total = sum(follow[v].values())
        c = follow[v].get(w, 0)
        return (c - cut(high, c) if c else 0) / total + sum(cut(high, x) for x in follow[v].values()) / total * unigram(w)
    return p


def test_probabilities(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.6, 60) if x < 60) for _ in range(60)]
    model = quality.lookups(quality.fit(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string"), order=2))
    p = direct_bigram_probability(texts)
    for text in [texts[0], "w1 unseen w2 w1", "unseen"]:
        got = quality._word_scores(model, words.split(pa.array([text])))
        assert got == pytest.approx([math.log(p(v, w)) for v, w in zip(["<s>", *text.split()], text.split())], abs=1e-4)


def test_lookup_finds_all_keys_and_no_others():
    rng = np.random.default_rng(2)
    crowded = np.uint64(2**64 - 1) - np.arange(0, 400, 2, dtype=np.uint64)  # all of one slot, the last
    for keys in (rng.integers(1, 2**64, 5000, dtype=np.uint64), crowded, np.concatenate([crowded, np.arange(1, 99, 3, dtype=np.uint64)]), crowded[:0]):
        keys = np.unique(keys)
        values = np.arange(1, len(keys) + 1, dtype=np.float32)
        asked = np.concatenate([keys, keys - np.uint64(1), rng.integers(1, 2**64, 99, dtype=np.uint64)])
        expected = dict(zip(keys.tolist(), values.tolist()))
        value, seen = quality.Lookup(keys, values).find(asked)
        assert value.tolist() == [expected.get(k, 0) for k in asked.tolist()]
        assert seen.tolist() == [k in expected for k in asked.tolist()]


def test_keeps_good_texts_and_rejects_bad_ones(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    learn = labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")
    got = quality.classify(read("documents"), learn, ["doc_id"]).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert got.kept[(got.quality == 1) & (got.toxic == 0)].mean() > 0.97
    assert got.kept[got.quality == 0].mean() < 0.4


def test_rejects_toxic_texts_in_normal_prose(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    learn = labels.where("doc_id % 2 = 0")
    got = quality.classify(read("documents"), learn.where("quality = 1 AND toxic = 0"), ["doc_id"], toxic_ids=learn.where("toxic = 1"))
    got = got.join(labels.where("doc_id % 2 = 1 AND quality = 1"), "doc_id").toPandas()
    shares = got.groupby("toxic").kept.mean()
    assert shares[1] < 0.2 and shares[0] > 0.96


def test_odd_rows(spark):
    rows = [(k, "the cat and the dog sat on the mat", "en") for k in range(5)] + [
        (10, None, "en"), (11, " ", "en"), (12, "%% zz %% qq", "en"), (None, "the cat", "en"), (13, "the cat and the dog", None),
        (14, "the cat and the dog", "xx"), (13, "the cat and the dog", None), (15, "the cat " * 50_000, "en")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, perplexity double")
    good = spark.createDataFrame([(k,) for k in range(5)] + [(None,)], "doc_id long")
    got = quality.classify(docs, good, docs.columns, quantile=1.0).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[k] for k in range(5)) and not (kept[10] or kept[11] or kept[12])
    assert all(r.perplexity is None for r in got if r.doc_id in (10, 11))
    none = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id for r in quality.classify(docs, none, ["doc_id"]).collect() if not r.kept} == {10, 11}
    assert quality.classify(docs.limit(0), good, ["doc_id"]).collect() == []


def test_learns_from_all_trusted_documents(spark):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "concat('the w', id) AS text", "'en' AS lang")  # each has a word of its own
    got = quality.classify(docs, docs.select("doc_id"), ["doc_id"]).selectExpr("perplexity", "pmod(xxhash64(doc_id), 2) = 0 AS learned").toPandas()
    assert got.learned.sum() > 4500
    assert got.perplexity[got.learned].max() < got.perplexity[~got.learned].min()


def test_leaves_no_tables_but_its_scores(spark):
    folder = os.path.join(session.shared_dir(spark), "fleetwx").removeprefix("file://")
    tables = lambda: {os.path.join(purpose, run) for purpose in os.listdir(folder) for run in os.listdir(os.path.join(folder, purpose))}
    docs = spark.createDataFrame([(k, f"the cat and w{k}", "en") for k in range(9)], "doc_id long, text string, lang string")
    quality.classify(docs, docs.select("doc_id"), ["doc_id"]).count()
    before = tables()
    assert quality.classify(docs, docs.select("doc_id"), ["doc_id"], toxic_ids=docs.select("doc_id")).count() == 9
    assert {os.path.dirname(t) for t in tables() - before} <= {"perplexities", "thresholds", "word-ratios"}


def test_values_that_tasks_do_not_hold_count_as_well(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(k, " ".join(f"w{int(x)}" for x in rng.zipf(1.5, 40) if x < 500) or "w1", "en") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judge = lambda: quality.classify(docs, docs.where("doc_id % 3 > 0"), ["doc_id"], toxic_ids=docs.where("doc_id % 3 = 0").select("doc_id")).orderBy("doc_id").toPandas()
    whole = judge()
    monkeypatch.setattr(quality, "HELD", 20)
    part = judge()
    for column in ("perplexity", "toxicity", "threshold", "toxicity_threshold"):
        assert part[column].to_numpy() == pytest.approx(whole[column].to_numpy(), rel=1e-4)
