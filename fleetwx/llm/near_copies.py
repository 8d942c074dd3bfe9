"""Groups of near copies, by weighted min-hashing of TF-IDF shingles.

A shingle is a run of five words.  Its weight in a text is how often it occurs
there times the mean inverse document frequency of its words.  Improved consistent
weighted sampling draws signatures that agree with the probability of the weighted
Jaccard similarity; texts whose signatures agree in a whole band are candidates.
Candidates are verified by their exact weighted similarity, and chains of similar
texts form one group.  In each bucket of a band, all members are compared with its
first one.  Then all members of a bucket that are still in different groups are
compared with each other, in blocks of texts whose shingles are stored once.  So
large groups of copies cost few comparisons a member, and no link within a bucket
is lost.

Exact copies are grouped by digest beforehand.  Texts without words, nulls
included, resemble nothing.  Texts of fewer than five words have one shingle, all
their words.  A null id takes part like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.llm import words
from fleetwx.llm.tables import stored

SHINGLE = 5
BANDS, ROWS = 12, 3
SIMILARITY = 0.8
RARE_SHARE = 1e-3  # words in a smaller share of all documents weigh as if in this one, which bounds the table of weights
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20  # what one side of a comparison in blocks holds, about
_HASH = np.uint64((1 << 48) - 1)
_FEW = 16
DIGEST = "near copy: digest of the text"  # a working column beside those of the documents

_rng = np.random.default_rng(17)
_DRAWS = 1 << 14
_BLOCK = 1 << 15
_GAMMA = -np.log(_rng.random((2, _DRAWS)) * _rng.random((2, _DRAWS))).astype(np.float32)
_PER_GAMMA, _LOG_C = 1 / _GAMMA[0], np.log(_GAMMA[1])
_BETA = _rng.random(_DRAWS).astype(np.float32)
_SEEDS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number for each text and hash, in the order of the texts; a batch has fewer than 65,536."""
    return text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.pieces(batch, "text"):
            found = words.split(part.column("text"))
            once = pa.array(_keys(found.text_of_word(), found.hash)).unique().to_numpy()
            word, n = pa.array((once & _HASH).view(np.int64)).value_counts().flatten()
            yield pa.RecordBatch.from_arrays([word, n], ["word", "n"])


def word_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """The common words by hash, their inverse document frequencies, and that of all other words."""
    total = docs.count()
    common = (docs.select("text").mapInArrow(_document_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .where(F.col("n") > RARE_SHARE * total).orderBy("word").toPandas())
    return (common["word"].to_numpy().astype(np.uint64), 1 + np.log(total / common["n"].to_numpy(float)), 1 - np.log(RARE_SHARE))


def _shingles(texts: pa.Array, weights: tuple[np.ndarray, np.ndarray, float]) -> tuple[np.ndarray, np.ndarray]:
    """Keys (text and hash) of all distinct shingles, ascending, and their weights."""
    keys, weight, times = _counted_shingles(texts, weights)
    return keys, times * weight


def _counted_shingles(texts: pa.Array, weights: tuple[np.ndarray, np.ndarray, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all distinct shingles, ascending, the weight of one occurrence, and how often each occurs."""
    found = words.split(texts)
    table, idf, rare = weights
    word = found.hash >> np.uint64(16)
    value = np.full(len(word), rare)
    if len(table):
        at = np.minimum(np.searchsorted(table, word), len(table) - 1)
        value = np.where(table[at] == word, idf[at], rare)
    size = np.minimum(np.diff(found.first), SHINGLE)  # words in each shingle of a text
    counts = np.where(size > 0, np.diff(found.first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) + (found.first[:-1] - np.concatenate([[0], np.cumsum(counts)])[:-1])[text]
    end = start + size[text]
    sums = np.concatenate([[0], np.cumsum(value)])
    weight = (sums[end] - sums[start]) / size[text]
    keys, first, tf = np.unique(_keys(text, words.span_hashes(found.hash, start, end)), return_index=True, return_counts=True)
    return keys, weight[first], tf


def _signatures(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text with shingles, one number a band: the samples that consistent weighted sampling picks.

    Goes through the texts in blocks whose arrays fit a processor's cache.
    """
    first = np.flatnonzero(np.diff(keys >> np.uint64(48), prepend=np.uint64(1 << 16)))
    block = first // _BLOCK
    cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(first)]
    ends = np.append(first, len(keys))
    hashes, log_weight = words.mix(keys & _HASH), np.log(weights).astype(np.float32)
    bands = np.zeros((BANDS, len(first)), np.uint64)
    for i, j in zip(cuts, cuts[1:]):
        part = slice(ends[i], ends[j])
        _sample(hashes[part], log_weight[part], first[i:j] - ends[i], bands[:, i:j])
    return bands


def _sample(hashes: np.ndarray, log_weight: np.ndarray, first: np.ndarray, bands: np.ndarray) -> None:
    for k, seed in enumerate(_SEEDS):
        draw = (hashes * seed).view(np.int64)
        at = draw >> 50 & (_DRAWS - 1)
        r, beta = _GAMMA[0][at], _BETA[draw >> 22 & (_DRAWS - 1)]
        step = np.floor(log_weight * _PER_GAMMA[at] + beta)
        order = (_LOG_C[draw >> 36 & (_DRAWS - 1)] - r * (step - beta + np.float32(1))).view(np.int32)
        order ^= (order >> 31) & np.int32(2**31 - 1)  # ascending like the floats
        sample = (hashes.view(np.int64) + step.astype(np.int64) * 0x9E3779B9) & 0xFFFFFFFF
        least = np.minimum.reduceat(order.astype(np.int64) << 32 | sample, first).view(np.uint64) & np.uint64(0xFFFFFFFF)
        bands[k // ROWS] = words.mix(bands[k // ROWS] * np.uint64(31) + least + np.uint64(k + 1))


def _sketch(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in words.pieces(batch, "text"):
                keys, weight = _shingles(part.column("text"), weights)
                has = np.zeros(len(part), bool)
                has[(keys >> np.uint64(48)).astype(np.int64)] = True
                bands = _signatures(keys, weight).T.ravel() if len(keys) else np.zeros(0, np.uint64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(has * BANDS)]), pa.int32()),
                                                 pa.array(bands.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.array(row + np.arange(len(part))), lists],
                    ["doc_id", "digest", "row", "bands"])
                row += len(part)
    return run


def _compare(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.pieces(batch, "text"):
                keys, weight = _shingles(part.column("text"), weights)
                others, other_weight = _shingles(part.column("hub_text"), weights)
                n = len(part)
                text = lambda k: (k >> np.uint64(48)).astype(np.int64)
                _, a, b = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
                common = np.bincount(text(keys[a]), np.minimum(weight[a], other_weight[b]), n)
                either = np.bincount(text(keys), weight, n) + np.bincount(text(others), other_weight, n) - common
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("hub"), pa.array(common / np.maximum(either, 1e-9))], ["row", "hub", "similarity"])
    return run


def _elements(weights):
    """Each text's shingles as ``keys`` and ``weights``; one that occurs again there gets another key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.pieces(batch, "text"):
                keys, weight, times = _counted_shingles(part.column("text"), weights)
                first = np.repeat(np.cumsum(times) - times, times)
                nth = (np.arange(len(first)) - first).astype(np.uint64)
                element = words.mix(np.repeat(keys & _HASH, times) + (nth << np.uint64(48)) + nth)
                ends = np.cumsum(np.bincount(np.repeat((keys >> np.uint64(48)).astype(np.int64), times), minlength=len(part)))
                lists = lambda values: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), lists(element.view(np.int64)), lists(np.repeat(weight, times))], ["row", "keys", "weights"])
    return run


def _common(text: np.ndarray, keys: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """For each two of ``n`` texts, the weight of the elements that both have."""
    order = np.argsort(keys, kind="stable")
    text, keys, weight = text[order], keys[order], weight[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    times = np.diff(np.append(first, len(keys)))
    each = np.repeat(times, times)
    common = np.zeros(n * n)
    few = (each > 1) & (each <= _FEW)
    some, of, w = text[few], keys[few], weight[few]
    for step in range(1, _FEW):  # the texts that share a rare element, pair by pair
        at = np.flatnonzero(of[step:] == of[:-step])
        if not len(at):
            break
        np.add.at(common, some[at] * n + some[at + step], w[at])
    common = common.reshape(n, n)
    common += common.T
    many = each > _FEW
    column = np.repeat(np.arange(np.count_nonzero(times > _FEW)), times[times > _FEW])
    some, root = text[many], np.sqrt(weight[many])
    width = 2048
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        table = np.zeros((n, width))
        table[some[i:j], column[i:j] - k * width] = root[i:j]
        common += table @ table.T
    return common


def _link(similarity: float):
    """Links that join all similar texts of two blocks, as far as they are not in one group yet."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        row, group = block["row"].to_numpy(), block["root"].to_numpy()
        lists = block["keys"].combine_chunks()
        text = np.repeat(np.arange(len(row)), np.diff(lists.offsets.to_numpy()))
        weight = block["weights"].combine_chunks().flatten().to_numpy()
        common = _common(text, lists.flatten().to_numpy(), weight, len(row))
        total = np.bincount(text, weight, len(row))
        alike = common >= similarity * (total[:, None] + total - common)
        alike |= group[:, None] == group
        np.fill_diagonal(alike, True)
        least, before = np.arange(len(row)), None
        while before is None or (least != before).any():
            before, least = least, np.where(alike, least, len(row)).min(axis=1)
        linked = np.flatnonzero(group != group[least])
        return pa.table({"row": row[linked], "hub": row[least[linked]]})
    return run


def components(links: DataFrame) -> DataFrame:
    """``row`` and ``root``, the smallest row that ``links`` (``row``, ``hub``) connect it with.

    Each round links every row's neighbours with the smallest of them, first the
    larger ones, then the smaller ones, until each row is linked with its root alone.
    """
    links = stored(links.select(F.greatest("row", "hub").alias("row"), F.least("row", "hub").alias("root")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("row"), F.col("row").alias("root")))
        least = both.groupBy("row").agg(F.least(F.min("root"), F.col("row")).alias("least"))
        larger = both.join(least, "row").where("root > row").select(F.col("root").alias("row"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("row").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "row").where("root > least").select(F.col("root").alias("row"), F.col("least").alias("root"))
        links = stored(smaller.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("row", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` (``band``, ``row``) with ``root``, of the buckets that hold several groups; of equal buckets one."""
    grouped = stored(members.join(roots, "row", "left").select("band", "row", F.coalesce("root", "row").alias("root")), "grouped")
    buckets = (grouped.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("n"),
                                           F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("content"))
               .where("a <> b").groupBy("n", "content").agg(F.min("band").alias("band")))
    return stored(grouped.join(buckets, "band", "left_semi"), "apart")


def _cells(members: DataFrame, sizes: DataFrame, whole: bool) -> tuple[DataFrame, DataFrame]:
    """``members`` with their ``block``, and for each block the cells (two blocks, or one with itself) that it is in.

    A group that fills several blocks has these for itself, and they are not compared
    with each other.  Without ``whole``, each block is compared with itself only.
    """
    parts = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_SHINGLES))
    groups = members.join(sizes, "row").groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    groups = stored(groups.withColumn("own", parts(F.col("n"), F.col("size"))), "bucket-groups")
    mixed = groups.where("own = 1").groupBy("band").agg(parts(F.sum("n"), F.sum("size")).alias("parts"))
    of_group = groups.join(mixed, "band", "left").select("band", "root", "own", "parts")
    block = F.when(F.col("own") > 1, F.xxhash64("root", F.pmod(F.xxhash64("row"), "own"))).otherwise(F.pmod(F.xxhash64("root"), "parts"))
    placed = stored(members.join(of_group, ["band", "root"])
                    .select("band", "row", "root", block.alias("block"), F.when(F.col("own") > 1, F.col("root")).alias("only")), "blocks")
    blocks = placed.select("band", "block", "only").distinct()
    if not whole:
        cells = blocks.where("only IS NULL").select("band", "block", F.col("block").alias("other"))
    else:
        right = blocks.select("band", F.col("block").alias("other"), F.col("only").alias("other_only"))
        cells = (blocks.join(right, "band").where("block <= other AND NOT coalesce(only = other_only, false)")
                 .select("band", "block", "other"))
    cell = F.struct("band", "block", "other").alias("cell")
    return placed, cells.select("band", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"), cell)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each of ``docs`` (``doc_id``, ``text``) with its group.

    Columns ``doc_id``, ``digest`` (MD5 of the text), ``class_id`` (the group's
    smallest ``doc_id``), ``class_size`` and ``first`` (one row of each group).
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.unhex(F.md5("text")).alias("digest"))
    weights = word_weights(docs)
    sketch = stored(texts.mapInArrow(_sketch(weights), "doc_id long, digest binary, row long, bands array<long>"), "signatures")
    worded = sketch.where("size(bands) > 0")
    distinct = worded.groupBy("digest").agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
    buckets = distinct.select("row", "digest", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = stored(buckets.join(shared, "band", "left_semi"), "buckets")
    candidates = stored(
        texts.where("text IS NOT NULL").join(members.select("row", "digest").distinct(), "digest").select("row", "text")
        .dropDuplicates(["row"]), "candidates")
    members = members.select("band", "row")
    ends = stored(members.groupBy("band").agg(F.min("row").alias("hub"), F.count("*").alias("n")), "hubs")
    asked = members.join(ends, "band").where("row <> hub").select("row", "hub").distinct()
    compared = (asked.join(candidates, "row")
                .join(candidates.select(F.col("row").alias("hub"), F.col("text").alias("hub_text")), "hub")
                .mapInArrow(_compare(weights), "row long, hub long, similarity double"))
    links = stored(compared.where(F.col("similarity") >= similarity).select("row", "hub"), "links")
    roots = components(links)
    others = members.join(ends.where("n > 2"), "band").where("row <> hub").select("band", "row")
    elements = None
    for whole in (False, True):  # first within blocks, as the links found there spare many comparisons between blocks
        others = _apart(others, roots)
        if others.isEmpty():
            break
        if elements is None:
            elements = stored(candidates.join(others.select("row").distinct(), "row", "left_semi")
                              .mapInArrow(_elements(weights), "row long, keys array<long>, weights array<double>"), "shingles")
        placed, cells = _cells(others, elements.select("row", F.size("keys").alias("size")), whole)
        asked = placed.join(cells, ["band", "block"]).select("cell", "row", "root")
        found = (asked.join(elements, "row").groupBy("cell").applyInArrow(_link(similarity), "row long, hub long"))
        links = stored(links.unionByName(found), "links")
        roots = components(links)
        several = placed.groupBy("band").agg(F.min("block").alias("a"), F.max("block").alias("b")).where("a <> b")
        others = placed.join(several, "band", "left_semi").select("band", "row")
    groups = distinct.select("digest", "row").join(roots, "row", "left").select("digest", F.coalesce("root", "row").alias("root"))
    labelled = stored(sketch.select("doc_id", "digest", "row").join(groups, "digest", "left")
                      .withColumn("root", F.coalesce("root", "row")), "groups")
    classes = labelled.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("first_row"))
    return labelled.join(classes, "root").select("doc_id", "digest", "class_id", "class_size", (F.col("row") == F.col("first_row")).alias("first"))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id."""
    first = near_copies(docs, similarity).where("first").select(F.col("doc_id").alias("near copy: document"), F.col("digest").alias("near copy: digest"))
    keyed = docs.withColumn(DIGEST, F.unhex(F.md5("text")))
    joined = keyed.join(first, keyed["doc_id"].eqNullSafe(first["near copy: document"]) & keyed[DIGEST].eqNullSafe(first["near copy: digest"]), "left_semi")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Repeated rows have one id and one text; of these one stays.
    return joined.where(worded).dropDuplicates(["doc_id", DIGEST]).unionByName(joined.where(~worded)).drop(DIGEST)
