"""Each stage of the corpus pipeline on odd rows, and its effect.  All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _source int, _text string, score double, `kept` int, row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for the first 60 documents: all good, but for every tenth one."""
    folder = str(tmp_path_factory.mktemp("labels"))
    labels = [(k, int(k % 10 > 0), 0) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def prose(rng, n=80):
    return " ".join(rng.choice("the a house garden river stands lies near behind old green and very quiet while people walk slowly".split()) for _ in range(n))


def documents(spark):
    rng = random.Random(3)
    texts = {k: prose(rng) for k in range(60)}
    texts |= {70: texts[5], 71: texts[6] + " indeed", 72: None, 73: "", 74: "½ 12 %", None: prose(rng), 75: prose(rng, 20) + " " + texts[7][: len(texts[7]) * 3 // 4] + " " + prose(rng, 60)}
    rows = [(k, t, "en", None if k == 3 else "s", len(t or ""), 1, "own text", 0.5, 7, k) for k, t in texts.items()]
    return spark.createDataFrame(rows + rows[4:5], SCHEMA)


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_documents(spark, folder, name, stage):
    docs = documents(spark)
    kept = stage(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    rows = kept.collect()
    assert all((r._source, r._text, r.score, r.kept, r.row) == (1, "own text", 0.5, 7, r.doc_id) for r in rows)
    ids = [r.doc_id for r in rows]
    assert len({*range(60)} & {*ids}) >= 58 and None in ids
    if name == "language":
        assert not {72, 73, 74} & {*ids} and ids.count(4) == 2
    if name == "near copies":
        assert not {70, 71} & {*ids} and ids.count(4) == 1
    if name == "repeated passages":
        cut = {r.doc_id: r for r in rows}
        assert 70 not in cut and len(cut[75].text.split()) < 100 and cut[75].n_chars == len(cut[75].text)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_all_stages_end_in_sequences(spark, folder):
    documents(spark).write.parquet(os.path.join(folder, "documents.parquet"))
    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} >= {*range(1, 60, 7)} and not {70, 71, 72, 73, 74} & {r.doc_id for r in packed}
    assert all(0 < r.length <= 1024 == len(r.ids) or r.length == len(r.ids) for r in packed)
