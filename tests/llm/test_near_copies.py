"""Groups of near copies against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from fleetwx.llm import near_copies as nc


def weighted_similarity(a, b, texts):
    split = {t: t.split() for t in texts if t}
    df = Counter(w for t in texts for w in set((t or "").split()))
    idf = lambda w: 1 + np.log(len(texts) / df[w])

    def bag(t):
        w = split[t]
        n = min(5, len(w))
        return Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    x, y = bag(a), bag(b)
    weight = lambda s: sum(map(idf, s)) / len(s)
    return sum(min(x[s], y[s]) * weight(s) for s in x) / sum(max(x[s], y[s]) * weight(s) for s in x | y)


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for size, copies, edits in ((200, 40, 3), (90, 5, 1), (90, 5, 6), (60, 3, 0), (40, 4, 1), (300, 12, 8)):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(copies):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(30)] + ["one two", "one two", "one three", "de.", "de."]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100)) + [(1, None), (2, ""), (3, " "), (4, None)]
    whole = [t for _, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    close = 0
    for i, a in rows:
        for j, b in rows:
            if i < j and (a or "").split() and (b or "").split():
                s = weighted_similarity(a, b, whole)
                close += 0.79 < s < 0.81
                if s >= 0.8:
                    x, y = sorted((find(i), find(j)))
                    root[y] = x
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, row int").repartition(3)
    got = {r.doc_id: r for r in nc.near_copies(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == {i: find(i) for i, _ in rows}
    sizes = Counter(find(i) for i, _ in rows)
    assert all(r.class_size == sizes[r.class_id] and r.first == (r.doc_id == r.class_id) for r in got.values())
    kept = nc.without_near_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(sizes) and set(kept[0].asDict()) == {"doc_id", "text", "row"}


def test_no_link_within_a_bucket_is_lost(spark, monkeypatch):
    rng = random.Random(12)
    texts = []
    for copies in (400, 60):
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randint(1, 5)):
                own[rng.randrange(200)] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    weights = nc.word_weights(docs)
    keys, weight = nc._shingles(pa.array(texts), weights)
    bags = [{} for _ in texts]
    for k, w in zip(keys.tolist(), weight.tolist()):
        bags[k >> 48][k & ((1 << 48) - 1)] = w
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for band in nc._signatures(keys, weight):
        for i in range(len(texts)):
            for j in np.flatnonzero(band[:i] == band[i]).tolist():
                if find(i) != find(j):
                    common = sum(min(w, bags[j].get(s, 0)) for s, w in bags[i].items())
                    if common / (sum(bags[i].values()) + sum(bags[j].values()) - common) >= nc.SIMILARITY:
                        x, y = sorted((find(i), find(j)))
                        root[y] = x
    for size in (nc.BLOCK_TEXTS, 25):
        monkeypatch.setattr(nc, "BLOCK_TEXTS", size)
        assert {r.doc_id: r.class_id for r in nc.near_copies(docs).collect()} == {i: find(i) for i in range(len(texts))}


def test_common_weight_of_texts_in_blocks():
    texts = ["a b c d e f g", "a b c d e x g", "b b b b b b b b", "b b b b b b", "z"] + ["a b c d e f g h"] * 20
    weights = (np.zeros(0, np.uint64), np.zeros(0), 2.0)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["row", "text"])
    got = next(nc._elements(weights)(iter([batch])))
    text = np.repeat(np.arange(len(texts)), np.diff(got["keys"].offsets.to_numpy()))
    common = nc._common(text, got["keys"].flatten().to_numpy(), got["weights"].flatten().to_numpy(), len(texts))
    bags = [Counter(tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))) for t in texts]
    for i, a in enumerate(bags):
        for j, b in enumerate(bags):
            assert i == j or abs(common[i, j] - 2 * (a & b).total()) < 1e-9


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "a " * 200_000)],
                                 "doc_id long, text string")
    assert sorted((r.doc_id, r.class_id, r.class_size) for r in nc.near_copies(docs).collect() if r.doc_id) == [(1, 1, 3), (1, 1, 3), (2, 2, 1)]
    assert sorted(str(r.doc_id) for r in nc.without_near_copies(docs).collect()) == ["1", "2", "None"]
    assert nc.near_copies(docs.limit(0)).collect() == [] and nc.without_near_copies(docs.limit(0)).collect() == []


def test_samples_agree_with_the_probability_of_the_similarity():
    rng = np.random.default_rng(3)
    a = rng.random(400) * 3 + 0.5
    b = np.where(rng.random(400) < 0.7, a, rng.random(400) * 3 + 0.5)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = []
    for trial in range(150):
        hashes = rng.integers(0, 2**48, 400, dtype=np.uint64)
        hashes.sort()
        keys = np.concatenate([hashes, hashes | np.uint64(1) << np.uint64(48)])
        bands = nc._signatures(keys, np.concatenate([a, b]))
        agree.append((bands[:, 0] == bands[:, 1]).mean())
    assert abs(np.mean(agree) - expected**nc.ROWS) < 0.05


def test_components_of_chains(spark):
    edges = [(k, k + 1) for k in range(0, 20)] + [(100, 90), (95, 100), (200, 201)]
    got = {r.row: r.root for r in nc.components(spark.createDataFrame(edges, "row long, hub long")).collect()}
    assert got == {**{k: 0 for k in range(1, 21)}, 95: 90, 100: 90, 201: 200}
