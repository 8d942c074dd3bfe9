"""From raw documents to training sequences, in stages that each write a table.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it kept, and the data folder with the labels to learn from.  All
but the last return documents with the same columns; further columns may have any names.

A null or empty text has no language, so the first stage drops it.  A null id, language or
source is no reason to drop a document, but of rows without an id no passages are cut.
Repeated rows are copies, of which one stays.  No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwx.llm import language, near_copies, packing, quality, queries, repeats
from fleetwx.llm.tables import stored

LEAST_LANGUAGE_SCORE = 0.5
READ = ("doc_id", "text", "lang", "n_chars")  # what the stages use of a document
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` with all other columns out of its way under names that none of its own have."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        away = {c: f"of the document: {c}" for c in docs.columns if c not in READ}
        kept = stage(spark, docs.withColumnsRenamed(away), sf_dir)
        return kept.withColumnsRenamed({new: old for old, new in away.items()}).select(*docs.columns)
    return run


@keeps_columns
def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those of which most is in no single language."""
    found = language.identify(docs, language.fit(docs), docs.columns)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


@keeps_columns
def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds unlikely, and toxic ones."""
    found = quality.classify(docs, queries.trusted_ids(spark, sf_dir), docs.columns, toxic_ids=queries.toxic_ids(spark, sf_dir))
    return found.where("kept").select(*docs.columns)


@keeps_columns
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs).select(*docs.columns)


@keeps_columns
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs).where("n_removed < n_words")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    replaced = {"text": text} | ({"n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    return cut.withColumns(replaced).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_file(queries.RANKS), with_ids=True)


STAGES = [
    ("language", in_a_known_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
