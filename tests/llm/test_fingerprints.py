"""Winnowing against a direct selection, and its guarantee for long and short texts."""

import random

from pyspark.sql import functions as F

from fleetwx.llm import fingerprints as fp


def winnow(hashes, window):
    kept = []
    for s in range(max(1, len(hashes) - window + 1)) if hashes else []:
        part = hashes[s : s + window]
        p = s + max(i for i, h in enumerate(part) if h == min(part))
        if p not in kept:
            kept.append(p)
    return kept


def made_up_texts():
    rng = random.Random(9)
    return ["", "  ", "one", "a b c d e", "a b c d e f", "x " * 100, "é\n\tü " * 30] + [
        " ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (15, 20, 21, 90, 400)]


def test_selection_matches_direct_winnowing(spark):
    rows = spark.createDataFrame([(t,) for t in made_up_texts()], "text string").select(
        fp.run_hashes(F.col("text")).alias("runs"), fp.fingerprint(F.col("text")).alias("marks")).collect()
    for r in rows:
        assert [fp.PLACES - (v & fp.PLACES) for v in r.runs] == list(range(len(r.runs)))
        assert [fp.PLACES - (v & fp.PLACES) for v in r.marks] == winnow([v >> 24 for v in r.runs], fp.WINDOW)


def test_shared_passage_is_always_noticed(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    rows = []
    for _ in range(60):
        passage = text(fp.WINDOW + fp.GRAM - 1)
        rows.append((f"{text(rng.randrange(30))} {passage} {text(9)}", f"{text(rng.randrange(30))} {passage} {text(rng.randrange(30))}"))
    near = spark.createDataFrame(rows, "a string, b string").select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("v"))
    assert all(r.v > 0 for r in near.collect())


def test_half_of_a_short_text_is_enough(spark):
    rng = random.Random(4)
    letters = lambda n, some: "".join(rng.choice(some) for _ in range(n))
    rows = []
    for some in ("abcdefgh", "abcdefgh  ", "äöü中文", "a b"):
        for n in range(40, 60):
            half = letters(n - n // 2, some)
            rows.append((half + letters(n // 2, "qrstu "), half + letters(n // 2, "vwxyz ")))
    near = spark.createDataFrame(rows, "a string, b string").select("a", "b", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("v"))
    assert [r for r in near.collect() if r.v <= 0] == []


def test_next_document_across_ranges(spark):
    ids = [None, 3, 3, *range(10, 200, 7)]
    docs = spark.createDataFrame([(i, str(k), 1, "x") for k, i in enumerate(ids)], "doc_id long, text string, next int, marks string").repartition(5)
    got = {(r.doc_id, r.text): r.next.doc_id for r in fp.with_next(docs, ["doc_id", "text"]).collect()}
    assert len(got) == len(ids)
    assert sorted(got.values(), key=str) == sorted(ids, key=str)
    assert got[(None, "0")] == 3 and got[(ids[-1], str(len(ids) - 1))] is None and got[(10, "3")] == 17
