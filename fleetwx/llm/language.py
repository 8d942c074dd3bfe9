"""Language identification with a small convolutional network over bytes.

The network reads windows of ``WINDOW`` bytes.  Filters of several widths slide
over them, each filter's largest response is kept, and a softmax layer turns
these into language probabilities.  It is trained in numpy on windows from a
bounded sample of labelled texts; the other texts are cut into windows and
scored in batches on the workers.  A text's language is the one with the largest
mean probability over all its windows, weighted by their length.

A text that is null or holds no letter gets the language ``und`` and score 0.  A
null id stays null; repeated rows get equal results.  Without any labelled text,
every text gets ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.llm import words

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; number signs such as ½ are none."""
    return any(found.group().isalpha() for found in LETTER.finditer(text or ""))


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # by width: weight of each byte at each place, for each filter
    weights: np.ndarray
    bias: np.ndarray


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, padded with zeros; the text and the length of each."""
    data, at = words.text_bytes(texts)
    counts = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    begin = at[text] + WINDOW * (np.arange(len(text)) - first[text])
    size = np.minimum(at[text + 1] - begin, WINDOW)
    place = np.arange(WINDOW)
    windows = np.concatenate([data, np.zeros(WINDOW, np.uint8)])[begin[:, None] + place]
    windows[place >= size[:, None]] = 0
    return windows, text, size


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _respond(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Response of each filter at each place."""
    places = windows.shape[1] - len(filters) + 1
    out = filters[0][windows[:, :places]]
    for k in range(1, len(filters)):
        out += filters[k][windows[:, k : k + places]]
    return out


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400, batch: int = 128,
          rate: float = 0.01, seed: int = 1) -> Network:
    """Fit the network by Adam on the cross entropy of ``labels``."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
              np.zeros(len(languages), np.float32)]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x, y = windows[pick], labels[pick]
        responses = [_respond(p, x) for p in parts[:-2]]
        best = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
        hidden = np.maximum(pooled, 0)
        error = _softmax(hidden @ parts[-2] + parts[-1])
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ parts[-2].T) * (pooled > 0)
        slopes = []
        for k, p in enumerate(parts[:-2]):
            slope = np.zeros_like(p)
            for j in range(len(p)):  # only the places that won the pooling take part
                seen = np.take_along_axis(x, best[k] + j, axis=1)
                np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
            slopes.append(slope)
        for p, slope, m, s in zip(parts, [*slopes, hidden.T @ error, error.sum(axis=0)], means, squares):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(languages, parts[:-2], parts[-2], parts[-1])


def _pairs(filters: np.ndarray) -> list[np.ndarray]:
    """The filters' weights for each pair of neighbouring bytes, so that a response takes half the sums."""
    pairs = [(a[:, None] + b[None]).reshape(65536, -1) for a, b in zip(filters[::2], filters[1::2])]
    return pairs + [filters[-1]] * (len(filters) % 2)


def probabilities(network: Network, pairs: list[list[np.ndarray]], windows: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    pair = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
    pooled = []
    for width, tables in zip(WIDTHS, pairs):
        places = windows.shape[1] - width + 1
        out = tables[0][pair[:, :places]]
        for k, table in enumerate(tables[1:], 1):
            out += table[(pair if len(table) > 256 else windows)[:, 2 * k : 2 * k + places]]
        pooled.append(out.max(axis=1))
    return _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ network.weights + network.bias)


def fit(labelled: DataFrame, per_language: int = 500, slices: int = 4) -> Network:
    """Train on ``labelled`` (``text``, ``lang``).

    The driver gets at most ``per_language`` distinct texts of each language, those that
    come first by a hash, and of each ``slices`` windows from places that the hash picks.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND length(text) > 0").select("text", "lang", F.xxhash64("text").alias("hash"))
    first = Window.partitionBy("lang").orderBy("hash")
    picked = usable.select("lang", "hash").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
    limits = {r.lang: r.limit for r in picked.groupBy("lang").agg(F.max("hash").alias("limit")).collect()}
    if not limits:
        return Network([], [], np.zeros(0), np.zeros(0))
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair]), F.col("lang"))
    chosen = usable.where(F.col("hash") <= limit).dropDuplicates(["lang", "hash"])
    place = lambda k: 1 + F.pmod(F.xxhash64("text", k), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int")
    cuts = F.transform(F.sequence(F.lit(1), F.lit(slices)), lambda k: F.substring(F.col("text"), place(k), F.lit(WINDOW)))
    rows = chosen.select("lang", F.explode(cuts).alias("text")).orderBy("lang", "text").toArrow()
    languages = sorted(limits)
    windows, text, size = _windows(rows["text"].combine_chunks())
    labels = np.searchsorted(languages, rows["lang"].to_numpy())[text]
    enough = size >= min(32, size.max())
    return train(windows[enough], labels[enough], languages)


def _predict(network: Network, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [_pairs(f) for f in network.filters]
        names = np.array([*network.languages, UNKNOWN])
        for batch in batches:
            for part in words.pieces(batch, "text"):
                windows, text, size = _windows(part.column("text"))
                total = np.zeros((len(part), len(names)))
                for k in range(0, len(windows), 256):
                    some = slice(k, k + 256)
                    np.add.at(total, (text[some], slice(len(names) - 1)),
                              probabilities(network, pairs, windows[some]) * size[some, None])
                total /= np.maximum(np.bincount(text, size, len(part)), 1)[:, None]
                lettered = np.array([has_letter(t) for t in part.column("text").to_pylist()], bool)
                best = np.where(lettered, total.argmax(axis=1), len(names) - 1)
                score = np.clip(total[np.arange(len(part)), best], 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)], [*keep, "lang_pred", "score"])
    return run


def identify(docs: DataFrame, network: Network, keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of these names."""
    kept = docs.select(*keep).drop("lang_pred", "score")
    if not network.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    rows = kept if "text" in kept.columns else docs.select(*keep, "text").drop("lang_pred", "score")
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return rows.mapInArrow(_predict(network, kept.columns), f"{kinds}lang_pred string, score double")
