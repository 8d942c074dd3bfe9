"""Removal of passages that an earlier document already has.

A document's word goes when some run of ``window`` consecutive words around it
also starts in a document with a smaller id.  The steps:

1. Every document keeps few of its phrases: of the phrases in each window, the
   one with the smallest hash.  Equal windows keep equal phrases, so a passage
   that recurs is noticed through a phrase, at a fraction of the rows.
2. Phrases found in several documents are confirmed by counting, and each
   document is joined with the recurring phrases it holds.
3. Each block of documents compiles its recurring phrases into Aho-Corasick
   automata of bounded size and streams its texts through them; this locates
   every occurrence.  Only windows around an occurrence are hashed and compared.

Exact copies are settled by their digest beforehand and skip steps 2 and 3.

Nulls: a null text has no words.  A document without an id neither loses words
nor makes others lose any.  Repeated rows have the same id, so they keep their
words.  Input columns named like an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwx.llm import words
from fleetwx.llm.tables import stored

# Working columns beside those of the documents, named so that these hardly have them.
ID, DIGEST, STARTS, WHOLE = (f"repeated passage: {name}" for name in ("document", "digest", "starts", "whole text"))
PHRASE = 16
PHRASES_PER_AUTOMATON = 20_000
BLOCK_BYTES = 1 << 20


def _phrases(found: words.Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every phrase that has the smallest hash in some window."""
    starts = np.arange(max(0, len(found.hash) - phrase + 1))
    hashes = words.span_hashes(found.hash, starts, starts + phrase)
    if len(found.hash) < window:
        return starts[:0], hashes[:0]
    least = words.sliding(hashes, window - phrase + 1)
    doc = found.text_of_word()
    least[doc[: len(least)] != doc[window - 1 :]] = 0  # these windows reach into the next text
    edge = np.zeros(window - phrase, np.uint64)
    largest = words.sliding(np.concatenate([edge, least, edge]), window - phrase + 1, np.maximum)
    at = np.flatnonzero(largest == hashes)
    return at, hashes[at]


def _sketch(window: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.pieces(batch, "text"):
                found = words.split(part.column("text"))
                at, hashes = _phrases(found, window, phrase)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(at, found.first), pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.array(np.diff(found.first), pa.int64()), lists],
                    ["doc_id", "digest", "n_words", "phrases"])
    return run


def _occurrences(found: words.Words, at: np.ndarray, phrase: int) -> np.ndarray:
    """First words of all occurrences, in any text of the block, of the phrases that start at ``at``."""
    raw = found.data.tobytes()
    tokens = [raw[a:b] for a, b in zip(found.start.tolist(), found.end.tolist())]
    # One character per byte, words joined by single spaces, texts kept apart by a line feed.
    lines = [b" " + b" ".join(tokens[a:b]) + b" " for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist())]
    text = b"\n".join(lines).decode("latin-1")
    size = found.end - found.start
    doc = found.text_of_word()
    # Where each word's following space is: empty texts take two spaces as well.
    end = np.cumsum(size + 1) + _line_starts(found, lines, size)[doc]
    located = []
    for k in range(0, len(at), PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in at[k : k + PHRASES_PER_AUTOMATON].tolist():
            automaton.add_word(" " + b" ".join(tokens[p : p + phrase]).decode("latin-1") + " ")
        automaton.make_automaton()
        located.append(np.fromiter((e for e, _ in automaton.iter(text)), np.int64))
    return np.searchsorted(end, np.unique(np.concatenate(located))) - phrase + 1


def _line_starts(found: words.Words, lines: list[bytes], size: np.ndarray) -> np.ndarray:
    """For each text, where its line begins, less the length of all words and spaces before it."""
    begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in lines])[:-1]])
    before = np.concatenate([[0], np.cumsum(size + 1)])[found.first[:-1]]
    return begins - before


def _windows(window: int, phrase: int):
    """Hash and place of every window that holds a recurring phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.pieces(batch, "text", BLOCK_BYTES):
                found = words.split(part.column("text"))
                at, hashes = _phrases(found, window, phrase)
                recurring = part.column("phrases").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                _, one = np.unique(np.where(np.isin(hashes, recurring), hashes, 0), return_index=True)
                one = one[np.isin(hashes[one], recurring)]
                if not len(one):
                    continue
                p = _occurrences(found, at[one], phrase)
                doc = found.text_of_word()
                low = np.maximum(found.first[doc[p]], p + phrase - window)
                high = np.minimum(p, found.first[doc[p] + 1] - window)
                low, high = low[high >= low], high[high >= low]
                depth = np.zeros(len(found.hash) + 1, np.int64)
                np.add.at(depth, low, 1)
                np.add.at(depth, high + 1, -1)
                s = np.flatnonzero(np.cumsum(depth) > 0)
                owner = pa.array(doc[s])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.span_hashes(found.hash, s, s + window).view(np.int64)),
                     part.column("doc_id").take(owner), part.column("row").take(owner),
                     pa.array(s - found.first[doc[s]], pa.int32())],
                    ["window", "doc_id", "row", "start"])
    return run


def repeated_windows(docs: DataFrame, window: int = 50, phrase: int = PHRASE) -> DataFrame:
    """The documents that lose words, with the first words of their repeated windows.

    Columns ``doc_id``, ``digest`` (MD5 of the text), ``starts`` (word positions;
    null when the whole text repeats).  ``docs`` needs ``doc_id`` and ``text``.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text", F.unhex(F.md5("text")).alias("digest"))
    sketch = stored(
        texts.mapInArrow(_sketch(window, phrase), "doc_id long, digest binary, n_words long, phrases array<long>"),
        "phrases")
    firsts = sketch.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    owners = sketch.join(firsts, "digest")
    copies = owners.where(f"doc_id > first_id AND n_words >= {int(window)}")
    held = owners.where("doc_id = first_id").select("doc_id", "digest", F.explode("phrases").alias("phrase"))
    # Written first, so that both sides of the joins below are plain shuffles, of which Spark splits the parts of a hot phrase.
    recurring = stored(held.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase"), "recurring")
    hits = (held.join(recurring, "phrase", "left_semi")
            .groupBy("doc_id", "digest").agg(F.collect_set("phrase").alias("phrases")))
    suspects = stored(
        texts.join(hits, ["doc_id", "digest"]).withColumn("row", F.monotonically_increasing_id()), "suspects")
    windows = stored(
        suspects.mapInArrow(_windows(window, phrase), "window long, doc_id long, row long, start int"), "windows")
    earliest = stored(windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                      .where("first_id < last_id").drop("last_id"), "repeated-windows")
    starts = (windows.join(earliest, "window").where("doc_id > first_id")
              .groupBy("row").agg(F.collect_set("start").alias("starts")))
    partly = suspects.select("doc_id", "digest", "row").join(starts, "row")
    return (partly.select("doc_id", "digest", "starts")
            .unionByName(copies.select("doc_id", "digest", F.lit(None).cast("array<int>").alias("starts")))
            .dropDuplicates(["doc_id", "digest"]))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.pieces(batch, "text"):
                found = words.split(part.column("text"))
                total = np.diff(found.first)
                removed = np.zeros(len(part), np.int64)
                text = part.column("text").to_pylist()
                whole = part.column(WHOLE).to_pylist()
                starts = part.column(STARTS)
                _, at = words.text_bytes(part.column("text"))
                for i in range(len(part)):
                    if whole[i]:
                        text[i], removed[i] = "", total[i]
                    elif starts[i].is_valid:
                        depth = np.zeros(total[i] + 1, np.int64)
                        s = np.asarray(starts[i].values)
                        depth[s] += 1
                        depth[s + window] -= 1
                        gone = np.cumsum(depth[:-1]) > 0
                        removed[i] = gone.sum()
                        text[i] = _without(found, found.first[i], gone, at[i], at[i + 1])
                kept = [c for c in part.schema.names if c not in (WHOLE, STARTS)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(text, pa.string()), pa.array(total), pa.array(removed)],
                    [*kept, "kept_text", "n_words", "n_removed"])
    return run


def _without(found: words.Words, first: int, gone: np.ndarray, begin: int, end: int) -> str:
    """A text without the words in ``gone``, each taken out with the white space after it."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    stops = np.append(found.start[first : first + len(gone)], end)[edge]
    bounds = [begin, *stops.tolist(), end]
    return b"".join(found.data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])).decode()


def remove_repeats(docs: DataFrame, window: int = 50, phrase: int = PHRASE) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    White space between kept words stays as it was; a null text stays null.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    marks = repeated_windows(docs, window, phrase).select(
        F.col("doc_id").alias(ID), F.col("digest").alias(DIGEST), F.col("starts").alias(STARTS),
        F.col("starts").isNull().alias(WHOLE))
    joined = docs.join(
        marks, (F.col("doc_id") == F.col(ID)) & (F.unhex(F.md5("text")) == F.col(DIGEST)), "left")
    schema = T.StructType([*docs.schema.fields, T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.drop(ID, DIGEST).mapInArrow(_cut(window), schema)
