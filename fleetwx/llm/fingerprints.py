"""Document fingerprints by winnowing, in DataFrame functions alone.

Words are cut into pieces of up to ``PIECE`` characters, and every run of ``GRAM``
pieces is hashed.  Of each ``WINDOW`` neighbouring runs the one with the smallest hash is
kept, the rightmost among equals.  So any two texts that share ``WINDOW + GRAM - 1``
consecutive pieces share a kept run, and its position tells where.  That many pieces have
20 characters at most, so half of a short text is enough, and so is the beginning of one
without white space.  A text with fewer pieces is covered by one window, or one run.

A fingerprint is an array of numbers: the upper 40 bits are the run's hash, the
lower 24 bits its position counted down, so that the smallest number in a window
is the wanted run.  From 16.7 million pieces on, positions begin again at 0.  A text without
words has an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 4
GRAM = 2
WINDOW = 4
PLACES = (1 << 24) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def run_hashes(text: Column) -> Column:
    """The number of each run of pieces: hash above, position below."""
    def runs(pieces: Column) -> Column:
        def number(i: Column) -> Column:
            run = F.xxhash64(*[F.get(pieces, i + k) for k in range(GRAM)])
            return F.shiftleft(F.shiftright(run, 24), 24).bitwiseOR(F.lit(PLACES) - i.cast("long").bitwiseAND(PLACES))
        last = F.greatest(F.size(pieces) - GRAM, F.lit(0))
        return F.when(F.size(pieces) > 0, F.transform(F.sequence(F.lit(0), last), number)).otherwise(F.array().cast("array<long>"))
    return _with(F.regexp_extract_all(text, F.lit(rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"), F.lit(0)), runs)


def fingerprint(text: Column) -> Column:
    """The kept runs of a text in the order of their positions."""
    def paired(step: int) -> Callable[[Column], Column]:
        later = lambda m: F.slice(m, step + 1, F.greatest(F.size(m) - step, F.lit(0)))
        return lambda m: F.zip_with(m, later(m), lambda x, y: F.least(x, y))

    def minima(numbers: Column) -> Column:
        count = F.greatest(F.size(numbers) - (WINDOW - 1), F.lit(1))
        least, done = numbers, 1
        while done < WINDOW:  # each step doubles the width that a minimum covers
            step = min(done, WINDOW - done)
            least = _with(least, paired(step))
            done += step
        return F.array_distinct(F.slice(least, F.lit(1), count))
    return _with(run_hashes(text), minima)


def as_text(fingerprint: Column) -> Column:
    """The numbers of the kept runs, each with its hash and position."""
    return F.array_join(fingerprint.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    hashes = lambda f: F.transform(f, lambda v: F.shiftright(v, 24))
    share = lambda x, y: F.when(F.size(x) + F.size(y) == 0, 1.0).otherwise(
        _with(F.size(F.array_union(x, y)), lambda n: F.size(F.array_intersect(x, y)) / n))
    return _with(hashes(a), lambda x: _with(hashes(b), lambda y: share(x, y)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, a struct of the ``columns`` of the document with the next larger ``doc_id``.

    The last document is followed by the first; rows without an id come before
    all others, and rows with equal ids follow each other in the order of a hash.
    Documents are dealt by ranges of ids, and the first ones of each range are
    dealt to the range before as well, so that no task needs more than one range.
    """
    if {"next", "_key", "_place"} & set(docs.columns):
        docs = docs.drop("next", "_key", "_place")
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = sorted(set(keyed.agg(F.percentile_approx("_key", shares, 100 * ranges)).first()[0] or []))
    cut_list = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    bucket = F.size(F.filter(cut_list, lambda c: c < F.col("_key")))
    firsts = {r.b: r.k for r in keyed.groupBy(bucket.alias("b")).agg(F.min("_key").alias("k")).collect()}
    used = sorted(firsts)
    if not used:
        return docs.withColumn("next", F.struct(*columns))
    before = {b: used[k - 1] for k, b in enumerate(used)}  # the range before the first is the last
    each = lambda of: F.array(*[F.lit(of.get(b)).cast("long") for b in range(used[-1] + 1)])
    place = lambda b, guest: F.struct(b.cast("long").alias("bucket"), F.lit(guest).alias("guest"))
    places = _with(bucket, lambda b: F.when(
        F.get(each(firsts), b) == F.col("_key"), F.array(place(b, False), place(F.get(each(before), b), True)),
    ).otherwise(F.array(place(b, False))))
    order = Window.partitionBy("_place.bucket").orderBy("_place.guest", "_key", F.xxhash64(*columns))
    return (keyed.withColumn("_place", F.explode(places)).withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where(~F.col("_place.guest")).drop("_place", "_key"))
