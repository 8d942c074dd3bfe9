"""Packing of tokenised documents into training sequences of a fixed length.

Texts are tokenised once, in parallel, and cut into pieces; only a document
longer than a sequence is cut, and all its pieces but the first fill one.  The
pieces are dealt over shards of about ``SHARD`` rows, and each shard is packed by
best-two-fit: a sequence is filled greedily with the longest pieces that fit,
then its smallest piece gives way to two unpacked pieces that fill the gap more
tightly.  A shard leaves at most its last sequences partly filled.

A null or empty text is one piece that holds the end id alone.  Repeated rows
are packed as often as they occur; a null id stays null.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.llm import words
from fleetwx.llm.tables import stored

SHARD = 10_000
WORDS_KEPT = 400_000
END_OF_TEXT = "<|endoftext|>"  # one token, wherever a text has it
#: How the vocabulary's own tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A single space between two characters that are not white space always begins
    a token.  Texts are split there, and each distinct word is encoded once.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known = self.known
        for text in texts:
            first, *rest = text.split(" ")
            for word in set(rest).difference(known):
                whole = word and not word[0].isspace() and not word[-1].isspace()
                known[word] = self._ids(" " + word) if whole else None
            try:
                yield b"".join([self._ids(first), *map(known.__getitem__, rest)]) if first[-1:].strip() else self._ids(text)
            except TypeError:  # white space of several characters is split by what surrounds it
                yield self._ids(text)


def _cut(ranks_file: str, length: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in words.pieces(batch, "text"):
                rows: list[tuple] = []
                texts = part.column("text").fill_null("").to_pylist()
                for row, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    begin, total = 0, len(ids) // 4
                    stop = (total - 1) % length + 1
                    for piece in range(-(-total // length)):
                        own = ids[4 * begin : 4 * stop]
                        rows.append((row, piece, begin, stop - begin, zlib.crc32(own), own))
                        begin, stop = stop, stop + length
                row, piece, start, size, crc, own = zip(*rows)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    values = pa.array(np.frombuffer(b"".join(own), "<i4"))
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), values)
                yield pa.RecordBatch.from_pydict(columns)
    return run


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there."""
    stock: dict[int, list[int]] = {}
    for item, size in enumerate(lengths.tolist()):
        stock.setdefault(size, []).append(item)
    left = sum(1 << size for size in stock)  # bit s: items of size s are unpacked

    def largest(limit: int) -> int:
        return (left & ((1 << (limit + 1)) - 1)).bit_length() - 1

    def take(size: int) -> int:
        nonlocal left
        item = stock[size].pop()
        if not stock[size]:
            left ^= 1 << size
        return item

    def tightest_pair(room: int, more_than: int) -> tuple[int, int] | None:
        best, pair = more_than, None
        a = largest(room - 1)
        while a > 0 and 2 * a > best:
            b = largest(min(a, room - a))
            if b == a and len(stock[a]) < 2:
                b = largest(a - 1)
            if b > 0 and a + b > best:
                best, pair = a + b, (a, b)
                if best == room:
                    break
            a = largest(a - 1)
        return pair

    where, offset, number = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    while left:
        content, gap = [], capacity
        while gap and (size := largest(gap)) > 0:
            content.append((take(size), size))
            gap -= size
        if gap:
            item, size = content[-1]
            if pair := tightest_pair(gap + size, size):
                content[-1:] = [(take(s), s) for s in pair]
                if not stock[size]:
                    left |= 1 << size
                stock[size].append(item)
        at = 0
        for item, size in content:
            where[item], offset[item] = number, at
            at += size
        number += 1
    return where, offset


def _pack(capacity: int):
    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        where, offset = best_two_fit(pieces["length"].to_numpy(), capacity)
        pieces = pieces.drop_columns(["shard"]).append_column("sequence_id", pa.array((key[0].as_py() << 32) + where))
        return pieces.append_column("offset", pa.array(offset))
    return run


def pack(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in the sequences.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks_file`` holds a byte-level
    vocabulary as base64 tokens and ranks.  Columns: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` (its place there) and, on request, ``ids``.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInArrow(_cut(ranks_file, length, end_id, with_ids), schema), "pieces")
    shards = max(1, round(pieces.count() / SHARD))
    dealt = pieces.withColumn("shard", F.monotonically_increasing_id() % shards)
    return dealt.groupBy("shard").applyInArrow(_pack(length), f"{schema}, sequence_id long, offset long")
