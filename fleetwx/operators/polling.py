"""Weather polling against its daily schedule: silent gaps before vehicles lack weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.operators.ingest import WEATHER_SOURCE
from fleetwx.sources import landing


def location_polling_gaps(locations: DataFrame, weather: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per configured location and UTC day: fetches received, how many were usable, and the length of the gap so far.

    Every location is due once a day, from the day it was added or polling began until
    the last poll of all.  Days without any poll are generated, so they appear too.
    Error envelopes and unreadable bodies are received but not usable.  Backfilled
    weather is no poll, as it says nothing about the schedule.
    """
    stored = weather.where(F.col("source") == WEATHER_SOURCE).select("location_query", "fetched_at", F.lit(True).alias("usable"))
    landed = landing.classify_fetches(fetches).select("location_query", "fetched_at", (F.col("parsed") & ~F.col("rejected")).alias("usable"))
    days = stored.unionByName(landed).groupBy("location_query", F.to_date("fetched_at").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("usable").alias("usable_fetches"))
    polled = days.agg(F.min("poll_date").alias("_first"), F.max("poll_date").alias("_last"))
    # One row of bounds meets every location; a location added after the last poll is not due yet.
    due = landing.clean_locations(locations).join(F.broadcast(polled)).withColumn("_from", F.greatest(F.to_date("first_added_at"), "_first"))
    due = due.where(F.col("_from") <= F.col("_last")).select("location_query", F.explode(F.sequence("_from", "_last")).alias("poll_date"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    seen = due.join(days, ["location_query", "poll_date"], "left").select("location_query", "poll_date", count("fetches"), count("usable_fetches"))
    seen = seen.withColumn("missing", F.col("usable_fetches") == 0)
    so_far = Window.partitionBy("location_query").orderBy("poll_date")
    last_usable = F.max(F.when(~F.col("missing"), F.col("poll_date"))).over(so_far)
    before = F.coalesce(last_usable, F.date_sub(F.min("poll_date").over(so_far), 1))
    return seen.withColumn("gap_days", F.date_diff("poll_date", before).cast("long"))
