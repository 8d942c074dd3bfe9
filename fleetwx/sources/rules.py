"""Write rules of the typed raw and audit tables.

A load sets rows aside that break a rule, with the rule's name as the reason.  A write
to a guarded warehouse fails as a whole when a row breaks one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwx import schemas
from fleetwx.functions import json_fields as J

NULLABLE = ("details",)
STATUSES = ("pass", "fail")
# The typed tables: their columns, and the one whose values may not repeat.
TABLES = {
    "weather_api_responses": (schemas.WEATHER_STORE, "payload_hash"),
    "ev_fleet_records": (schemas.FLEET_VEHICLES, None),
    "data_quality_results": (schemas.QUALITY_RESULTS, None),
}


def broken_rule(table: str) -> Column:
    """The first rule that a row breaks, or null."""
    columns = TABLES[table][0].fieldNames()
    rules = [F.when(F.col(c).isNull(), f"{c} is null") for c in columns if c not in NULLABLE]
    if "payload" in columns:
        rules.insert(0, F.when(J.parse(F.col("payload")).isNull(), F.when(F.col("payload").isNull(), "payload is null").otherwise("payload is not one JSON value")))
    if "status" in columns:
        rules.append(F.when(~F.col("status").isin(*STATUSES), "status is neither pass nor fail"))
    return F.coalesce(*rules)


def enforced(rows: DataFrame, table: str) -> DataFrame:
    """``rows``, of which writing fails if one breaks a rule of ``table``."""
    first = rows.columns[0]
    judged = rows.withColumn("_broken", broken_rule(table))
    refusal = F.raise_error(F.concat(F.lit(f"a row for {table} breaks a rule: "), F.col("_broken")))
    return judged.withColumn(first, F.when(F.col("_broken").isNotNull(), refusal).otherwise(F.col(first))).drop("_broken")


def repeats(rows: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that ``rows`` hold twice, or that are stored already."""
    new = rows.select(column)
    known = stored.select(column).join(new.distinct(), column, "left_semi")
    return known.unionByName(new).groupBy(column).agg(F.count(F.lit(1)).alias("_times")).where(F.col("_times") > 1).select(column)
