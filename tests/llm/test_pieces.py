"""Piece encoding: exact round trips and the best segmentation against a direct search."""

import os
import random

import pytest

from fleetwx.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_score(vocabulary, table, word):
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for begin in range(max(0, end - 60), end):
            for i in table.get(word[begin:end], ()):
                best[end] = max(best[end], best[begin] + vocabulary.score[i])
    return best[-1]


def test_words_get_the_best_pieces(vocabulary):
    table = {}
    for i, text in enumerate(vocabulary.text):
        if text:
            table.setdefault(text, []).append(i)
    rng = random.Random(7)
    some = [" the", " international", "   x", " é", " \x00a\x00", "", " 中文字符", " ", "    ", " ▁a"]
    some += [" " + "".join(rng.choice("aeinrst. é") for _ in range(rng.randrange(1, 25))).replace(" ", "") for _ in range(300)]
    for word, own in zip(some, pieces.encode_words(vocabulary, [w.encode() for w in some])):
        assert b"".join(vocabulary.text[i] for i in own) == word.encode()
        assert sum(vocabulary.score[i] for i in own) == pytest.approx(best_score(vocabulary, table, word.encode()))


def test_round_trip(spark, vocabulary, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " "), (-4, "  a  b "), (None, "▁ ▁▁x\n\t 🙂\x00"), (-5, "x" * 30_000), (-6, " ".join("ab" * 40_000)), (-7, "a"), (-7, "a")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).selectExpr("doc_id", "text", "1 AS decoded")
    got = pieces.decode(pieces.encode(docs, vocabulary, ["doc_id", "text", "decoded"]), vocabulary)
    assert got.where("NOT decoded <=> text").count() == 0 and got.count() == docs.count()
    assert got.where("doc_id = -1").first().pieces is None and got.where("doc_id = -2").first().pieces == []
    assert pieces.decode(pieces.encode(docs.limit(0), vocabulary, ["doc_id"]), vocabulary).collect() == []
