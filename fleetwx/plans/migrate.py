"""Moving existing raw and audit stores into typed tables with write rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.functions.rows import keep_rows
from fleetwx.sources import rules
from fleetwx.sources.warehouse import RAW_TABLES, Warehouse

LOADED = "migrated"
QUARANTINE = ("validation", "migration_quarantine")
QUARANTINE_SCHEMA = "table_name string, reason string, row string"


def _judged(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``_reason``, the first rule that a row breaks or null."""
    judged = rows.withColumn("_reason", rules.broken_rule(table))
    unique = rules.TABLES[table][1]
    if unique is None:
        return judged
    # Ids alone are compared: of sound rows with one value the least id stays, and the others are listed.
    sound = keep_rows(judged.withColumn("_sound", F.col("_reason").isNull()), "_sound").select("id", unique)
    first = sound.groupBy(unique).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    copies = sound.join(first, unique).where(F.col("id") != F.col("_first")).select("id", F.lit(f"{unique} is stored under a smaller id").alias("_copy"))
    return judged.join(copies, "id", "left").withColumn("_reason", F.coalesce("_reason", "_copy")).drop("_copy")


def migrate_raw_store(wh: Warehouse, stores: dict[str, DataFrame]) -> DataFrame:
    """Load each store into its typed table, set aside rows that break a rule, and count both.

    ``stores`` names the typed tables; weather rows come with their digests.  Stored values
    are unchanged.  A table that is loaded already stays as it is, so a second run gives the
    same tables.  A guarded warehouse over the same folder refuses later writes that break a
    rule.
    """
    counts = []
    for table, rows in stores.items():
        layer, kind, schema = RAW_TABLES[table]
        columns = schema.fieldNames()
        judged = _judged(table, rows.select(*columns))
        refused = keep_rows(judged.withColumn("_refused", F.col("_reason").isNotNull()), "_refused")
        wh.put_segment(*QUARANTINE, table, refused.select(
            F.lit(f"{layer}.{table}").alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*columns)).alias("row")))
        sound = keep_rows(judged.withColumn("_sound", F.col("_reason").isNull()), "_sound").select(*columns)
        if kind == "log":
            wh.put_segment(layer, table, LOADED, sound)
        elif not wh.versions(layer, table):
            wh.replace(layer, table, sound, schema)
        wh.name_table(layer, table, schema)
        number = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
        aside = wh.spark.read.schema(QUARANTINE_SCHEMA).parquet(wh.keyed_segments(*QUARANTINE)[table])
        counts.append(number(rows, "rows_read").join(number(wh.read(layer, table, schema), "rows_stored")).join(number(aside, "rows_rejected"))
                      .select(F.lit(f"{layer}.{table}").alias("table_name"), "rows_read", "rows_stored", "rows_rejected"))
    return reduce(DataFrame.unionByName, counts)
