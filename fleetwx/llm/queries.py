"""The operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwx.llm import language, mixing, near_copies, packing, pieces, quality, repeats, suffix_tree, top_k, warc
from fleetwx.llm.tables import stored
from fleetwx.session import configure, run_folder

SOURCE_WEIGHTS = (5, 2, 1)
RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int) -> Column:
    """Whether a document is kept from learning; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False)).alias("held_out")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file(RANKS))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as toxic."""
    return table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and toxicity of every document under models of labelled text, and whether it is kept."""
    return quality.classify(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir), ["doc_id", "lang"],
                            toxic_ids=toxic_ids(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back."""
    folder = run_folder(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.read_archives(warc.write_archives(table(spark, data_dir, "pages"), date, folder), folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    return language.identify(docs, language.fit(docs.where(~_held_out(4))), ["doc_id", _held_out(4)])


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a suffix tree learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    return suffix_tree.score(docs, suffix_tree.fit(docs.where(~_held_out(7)))).withColumn("held_out", _held_out(7))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    vocabulary = pieces.load(tokenizer_file(PIECES))
    encoded = pieces.encode(table(spark, data_dir, "documents"), vocabulary, ["doc_id", "text"])
    return pieces.decode(encoded, vocabulary).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long"), top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(table(spark, data_dir, "documents")).select("doc_id", "class_id", "class_size")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix takes that weighs the sources 5, 2 and 1 in turn and is as large as all texts.

    Null texts have no words.  A null source comes last.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = stored(table(spark, data_dir, "documents").select("doc_id", size.alias("size"), "source", F.array("source").alias("sources")), "document-sizes")
    sizes = {r.source: r.words for r in mixing.bounded_rows(docs.groupBy("source").agg(F.sum("size").alias("words")))}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k, name in enumerate(names)}
    quotas = mixing.targets(sizes, weights, sum(sizes.values()))
    known = F.broadcast(spark.createDataFrame([(n, sizes[n], quotas[n]) for n in names], "name string, source_size long, target double"))
    return mixing.mix(docs, quotas).join(known, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", "taken")
