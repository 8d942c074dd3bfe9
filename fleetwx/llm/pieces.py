"""Encoding and decoding with SentencePiece vocabularies.

A text's pieces are those with the largest sum of log scores, found by Viterbi
over a double-array trie of the pieces.  Spaces become the marker that pieces
begin with, and one more goes before the text.  Where no piece fits, bytes have
pieces of their own, so decoding gives back every text exactly.

No piece has a marker after another character, so the best pieces of a text are
those of its words.  All new words of a batch are encoded together in numpy, one
position of all words at a time, and each distinct word once.

A null text stays null, an empty one has no pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.llm import words

MARKER = "▁"
WORD = re.compile(" *[^ ]+| +")
WORDS_KEPT = 1_000_000
BYTE_PENALTY = 10.0  # below the smallest score of any piece


class Vocabulary(NamedTuple):
    base: np.ndarray  # where the children of a state begin
    check: np.ndarray  # the state that a child belongs to
    piece: np.ndarray  # the piece that ends in a state, or -1
    score: np.ndarray  # by piece
    bytes_: np.ndarray  # the piece of each byte
    text: list[bytes]  # by piece


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base, check and value (index in ``keys``, which must be sorted) of each state; the root is state 0."""
    size = 4 * sum(map(len, keys)) + 70_000
    base, check, value, free = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32), np.ones(size, bool)
    check[0], free[0] = 0, False
    first_free, recent, width = 256, 1, 512
    waiting = [(0, 0, len(keys), 0)]  # state, range of keys, depth
    while waiting:
        state, begin, end, depth = waiting.pop()
        if len(keys[begin]) == depth:
            value[state] = begin
            begin += 1
        if begin == end:
            continue
        letter = keys[begin][depth]
        if letter == keys[end - 1][depth] and first_free > letter:  # one child, which fills a gap that families leave
            first_free += int(free[first_free:].argmax())
            base[state], check[first_free], free[first_free] = first_free - letter, state, False
            waiting.append((first_free, begin, end, depth + 1))
            continue
        children, first = np.unique([k[depth] for k in keys[begin:end]], return_index=True)
        at = recent
        while True:  # the first place where all children fit, looked for among many places at once
            fits = np.logical_and.reduce([free[at + c : at + c + width] for c in children])
            if fits.any():
                break
            at += width
        at += int(fits.argmax())
        recent = at
        base[state] = at
        check[at + children], free[at + children] = state, False
        bounds = [*(begin + first).tolist(), end]
        waiting += [(at + int(c), a, b, depth + 1) for c, a, b in zip(children, bounds, bounds[1:])]
    used = int(np.flatnonzero(~free)[-1]) + 257
    return base[:used], check[:used], value[:used]


def load(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte pieces.

    A model of merges states their order in place of log probabilities; a
    piece's log score then follows from its rank by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in ids])
    if (score[usual] == np.round(score[usual])).all():
        score = -np.log(2 - score)
    text = [b""] * len(ids)
    for i in usual:
        text[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
    bytes_ = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    for b, i in enumerate(bytes_):
        text[i] = bytes([b])
    score[bytes_] = score[usual].min() - BYTE_PENALTY
    keys = sorted((text[i], i) for i in usual if b" " not in text[i].lstrip(b" "))
    base, check, value = double_array([k for k, _ in keys])
    piece = np.where(value >= 0, np.array([i for _, i in keys])[value], -1)
    return Vocabulary(base, check, piece, score, bytes_, text)


def encode_words(vocabulary: Vocabulary, some: list[bytes]) -> list[np.ndarray]:
    """The best pieces of each word."""
    if not some:
        return []
    order = sorted(range(len(some)), key=lambda k: -len(some[k]))
    size = np.array([len(some[k]) for k in order])
    first = np.concatenate([[0], np.cumsum(size + 1)])
    data = np.frombuffer(b"\0".join(some[k] for k in order) + b"\0", np.uint8)
    best = np.full(first[-1], -np.inf)
    best[first[:-1]] = 0
    last, length = np.zeros(first[-1], np.int32), np.zeros(first[-1], np.int32)

    def reach(start: np.ndarray, end: np.ndarray, piece: np.ndarray) -> None:
        total = best[start] + vocabulary.score[piece]
        better = total > best[end]
        to = end[better]
        best[to], last[to], length[to] = total[better], piece[better], (end - start)[better]

    for place in range(size[0] if len(size) else 0):
        start = first[: np.searchsorted(-size, -place)] + place  # words longer than this
        start = start[best[start] > -np.inf]
        reach(start, start + 1, vocabulary.bytes_[data[start]])
        state, at = np.zeros(len(start), np.int64), start
        while len(start):
            child = vocabulary.base[state] + data[at].astype(np.int64)
            # A word's end is a zero byte, which has byte pieces alone.
            fits = (vocabulary.check[child] == state) & (vocabulary.base[state] > 0) & (data[at] > 0)
            start, state, at = start[fits], child[fits], at[fits] + 1
            piece = vocabulary.piece[state]
            ends = piece >= 0
            reach(start[ends], at[ends], piece[ends])
    end, begins, pieces = first[:-1] + size, [], []
    while len(end := end[length[end] > 0]):
        pieces.append(last[end])
        end = end - length[end]
        begins.append(end)
    if not begins:
        return [np.zeros(0, np.int32)] * len(some)
    begin, piece = np.concatenate(begins), np.concatenate(pieces)
    sort = np.argsort(begin)
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(some)
    for k, own in zip(order, np.split(piece[sort], np.searchsorted(begin[sort], first[1:-1]))):
        out[k] = own
    return out


def _encode(vocabulary: Vocabulary, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for part in words.pieces(batch, "text"):
                if len(known) > WORDS_KEPT:
                    known.clear()
                split = [WORD.findall(" " + text) if text else [] for text in part.column("text").to_pylist()]
                new = list({word for text in split for word in text}.difference(known))
                known.update(zip(new, (p.astype("<i4").tobytes() for p in encode_words(vocabulary, [w.encode() for w in new]))))
                ids = [b"".join(map(known.__getitem__, text)) for text in split]
                offsets = pa.array(np.cumsum([0, *(len(i) // 4 for i in ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")), mask=part.column("text").is_null())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), lists], [*keep, "pieces"])
    return run


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``pieces``, the ids of the pieces of ``text``."""
    keep = [c for c in keep if c != "pieces"]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(_encode(vocabulary, keep), f"{kinds}pieces array<int>")


def _decode(text: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            decoded = [b"".join(map(text.__getitem__, ids[a:b].tolist()))[1:].decode(errors="replace") for a, b in zip(offsets, offsets[1:])]
            kept = [c for c in batch.schema.names if c != "decoded"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(decoded, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))], [*kept, "decoded"])
    return run


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``pieces``."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(vocabulary.text), encoded.withColumn("decoded", F.lit(None).cast("string")).schema)
