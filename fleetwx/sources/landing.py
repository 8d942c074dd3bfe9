"""Landed weather responses and the configured location list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.functions import json_fields as J
from fleetwx.functions.text import strip_white_space


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id: a response delivered twice lands as identical copies."""
    return fetches.dropDuplicates(["fetch_id"])


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Landed responses with ``parsed``, ``rejected``, ``error_code`` and ``error_type``.

    ``parsed``: the body is one JSON object.  ``rejected``: it parses and its
    top-level ``success`` is the JSON boolean false (an API error envelope);
    the text "false", 0, true, null or no key are not rejections.  A body that
    does not parse is neither accepted nor rejected.
    """
    v = F.col("_v")
    parsed = J.is_object(v)
    rejected = parsed & J.is_false(v, "$.success")
    flagged = (
        fetches.withColumn("_v", J.parse(F.col("body")))
        .withColumns(
            {
                "parsed": parsed,
                "rejected": rejected,
                "error_code": F.when(rejected, J.integer_at(v, "$.error.code")),
                "error_type": F.when(rejected, J.text_at(v, "$.error.type")),
            }
        )
        .drop("_v")
    )
    # Flags are computed before the per-fetch deduplication, an aggregate that
    # filters on the flags cannot pass, so each body is parsed once.
    return distinct_fetches(flagged)


def reject_error_payloads(fetches: DataFrame) -> DataFrame:
    """Per distinct fetch: whether the body parsed, whether it is an error envelope, and its code."""
    return classify_fetches(fetches).select(
        "fetch_id", "location_query", "fetched_at", "parsed", "rejected", "error_code"
    )


def accepted_fetches(fetches: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Distinct fetches whose body is a JSON object and not an error envelope."""
    classified = classify_fetches(fetches) if classified is None else classified
    return classified.where(F.col("parsed") & ~F.col("rejected"))


def unparsable_fetches(fetches: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Distinct fetches whose body is not one JSON object, for quarantine."""
    classified = classify_fetches(fetches) if classified is None else classified
    return classified.where(~F.col("parsed")).select(
        "fetch_id", "location_query", "body", "fetched_at", "landed_at",
        F.lit("body is not a JSON object").alias("reason"),
    )


def rejected_envelopes(classified: DataFrame) -> DataFrame:
    """Classified fetches that are API error envelopes, for the rejection report."""
    return classified.where(F.col("rejected")).select(
        "fetch_id", "location_query", "fetched_at", "landed_at", "error_code", "error_type"
    )


def rejected_payload_summary(fetches: DataFrame) -> DataFrame:
    """Error envelopes per location query and error type, with first and last fetch time."""
    rejected = classify_fetches(fetches).where(F.col("rejected"))
    return rejected.groupBy("location_query", "error_type").agg(
        F.count(F.lit(1)).alias("rejections"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def clean_locations(locations: DataFrame) -> DataFrame:
    """Distinct query texts a fetch run sends: outer Unicode white space removed, blanks dropped.

    Case and inner text are kept exactly.  ``location_count`` is how many
    configured rows trim to the text; ``first_added_at`` the earliest of them.
    """
    trimmed = locations.withColumn("location_query", strip_white_space(F.col("location_query")))
    return (
        trimmed.where(F.col("location_query") != "")
        .groupBy("location_query")
        .agg(F.count(F.lit(1)).alias("location_count"), F.min("added_at").alias("first_added_at"))
    )


def location_fetch_status(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per configured query: stored payloads under exactly that query and the newest fetch time."""
    stored = weather.groupBy("location_query").agg(
        F.count(F.lit(1)).alias("stored_payloads"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        clean_locations(locations)
        .select("location_query")
        .join(stored, "location_query", "left")
        .select(
            "location_query",
            F.coalesce(F.col("stored_payloads"), F.lit(0)).cast("long").alias("stored_payloads"),
            "last_fetched_at",
        )
    )
