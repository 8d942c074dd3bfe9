"""Language identification: held-out accuracy, odd texts, and the batched form of the filters."""

import os

import numpy as np
from pyspark.sql import functions as F

from fleetwx.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    network = language.fit(docs.where(~held))
    got = language.identify(docs.where(held & F.col("lang").isNotNull()), network, ["doc_id", "lang"]).toPandas()
    assert len(got) > 250 and (got.lang == got.lang_pred).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_odd_texts(spark):
    rows = [(1, "the house and the garden " * 9, "en"), (2, "das Haus und der Garten " * 9, "de"), (3, None, "en"), (4, "12 %% _ 7", "en"),
            (5, "", None), (None, "the house", None), (1, "the house and the garden " * 9, "en"), (6, "the house and the garden " * 20000, None), (7, "½ ² 12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {(r.doc_id, r.lang_pred) for r in language.identify(docs, language.fit(docs), ["doc_id"]).collect()}
    assert got == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (6, "en"), (7, "und")}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.identify(docs, language.fit(docs), ["doc_id"]).collect()] == [(1, "und", 0.0)]


def test_pair_tables_give_the_filters_responses():
    rng = np.random.default_rng(2)
    windows = rng.integers(0, 256, (5, 64)).astype(np.uint8)
    filters = [rng.normal(size=(w, 256, language.FILTERS)).astype(np.float32) for w in language.WIDTHS]
    weights = rng.normal(size=(3 * language.FILTERS, 4))
    pooled = np.concatenate([language._respond(f, windows).max(axis=1) for f in filters], axis=1)
    scores = np.exp(np.maximum(pooled, 0) @ weights)
    network = language.Network(list("abcd"), filters, weights, np.zeros(4))
    got = language.probabilities(network, [language._pairs(f) for f in filters], windows)
    assert np.allclose(got, scores / scores.sum(axis=1, keepdims=True), atol=1e-4)


def test_copies_do_not_crowd_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "train", lambda windows, labels, languages: seen.append(len(windows)))
    rows = [("the same text again and again, and again", "en")] * 500 + [(f"das Haus in der Strasse hat {k} Tueren", "de") for k in range(500)]
    language.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=20, slices=1)
    assert seen == [21]
