"""Repeated passages against a direct comparison of all windows."""

import random
import re

from fleetwx.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in split:
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in split:
        gone = set()
        for s in range(len(w) - window + 1):
            if i is not None and first[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_corpus():
    rng = random.Random(5)
    vocabulary = [f"w{k}é" for k in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, long = text(70), text(400)
    rows = [
        (7, " ".join(text(40) + passage + text(30))),
        (3, "\n".join(text(10) + passage + text(90))),
        (9, " \t ".join(passage)),
        (11, " ".join(long)), (12, " ".join(long)), (12, " ".join(long)),
        (13, " ".join(long[:200] + ["changed"] + long[201:])),
        (14, " ".join(long[:49])), (15, " ".join(long[:50])),
        (20, None), (21, ""), (22, "   "), (None, " ".join(long)), (23, "same " * 120), (24, "same " * 60),
        (25, " ".join(passage[:49] + text(2))), (26, "\x00odd   not-a-break " + " ".join(passage)),
    ]
    return rows + [(100 + k, " ".join(text(60))) for k in range(30)]


def test_matches_direct_comparison(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept_text string, start int")
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.kept_text or "")))
           for r in remove_repeats(docs, 50).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r)
    assert sorted(got, key=key) == sorted(expected(rows, 50), key=key)


def test_white_space_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a  b\nc", "en"), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, remove_repeats(docs).collect())) == [(1, "a  b\nc", "en", "a  b\nc", 3, 0), (2, None, None, None, 0, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []
