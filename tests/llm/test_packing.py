"""Packing: exact ids, gapless sequences and tight bins."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetwx.llm.packing import Encoder, best_two_fit, pack

ODD = ["a <|endoftext|> b", "x<|endoftext|><|endoftext|>  y <|endoftext", "", " ", "a", " a", "a ", "a  b", "a \n b", "it's  a\n\nb c", "x " * 50, "é è 中文 字", " a  b", "1 2 33", "don't !! ?", "a\tb c\t d",
       "<|endoftext|> a", "\x1c a \x1c b", "  a b  c", "end\n", "a\x85 b \x85c", "​ a ​ b"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return tokenizer


def test_ids_equal_the_tokenizer_library(folder, tokenizer):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("ab .,'\n\t1é \x1c\x85") for _ in range(60)) for _ in range(500)]
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode(texts)]
    assert got == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_best_two_fit_fills_bins():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 5000)
    where, offset = best_two_fit(lengths, 1024)
    assert np.bincount(where, lengths).max() <= 1024
    assert where.max() + 1 <= 1.02 * np.ceil(lengths.sum() / 1024) or where.max() + 1 <= (lengths > 512).sum() + 5
    for b in range(0, where.max() + 1, 97):
        own = np.flatnonzero(where == b)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]


def test_smallest_item_gives_way_to_a_tighter_pair():
    where, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)  # greedy would leave 6 + 3
    assert where[0] == where[2] == where[3] != where[1]


def test_pieces_hold_every_id_once(spark, folder, tokenizer):
    texts = [None, *ODD, "word " * 3000, "word " * 1023, "word " * 1024]
    rows = [(k, t, 7) for k, t in enumerate(texts)] + [(None, "no id", 7), (3, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=True).collect()
    used = {}
    for r in got:
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.length == 1024 or r.piece == 0
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    whole = {}
    for r in sorted((r for r in got if r.doc_id not in (None, 3)), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += r.ids
    assert whole == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t, _ in rows if k not in (None, 3)}
    assert len([r for r in got if r.doc_id == 3]) == 2


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect() == []
