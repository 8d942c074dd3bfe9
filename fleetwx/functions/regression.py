"""Least squares by group from sums that Spark can merge, without bringing points together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DISTINCT = 4


def with_quadratic_fit(points: DataFrame, group: str, x: str, y: str, fitted: str) -> DataFrame:
    """``points`` with the value at ``x`` of the parabola that fits ``y`` best among the rows of ``group``.

    ``x`` is a double.  A group with fewer than four distinct ``x`` gets null.  Sums are
    taken per group and ``x`` first, so a group of any size sends few rows.  Then ``x`` is
    centred and scaled, and the fit is made of two parts that do not overlap, a line and
    what a square adds to it; so no large sums cancel, whatever the unit of ``x``.
    """
    per_x = points.groupBy(F.col(group).alias("_group"), F.col(x).alias("_x")).agg(F.count(F.lit(1)).alias("_n"), F.sum(y).cast("double").alias("_sum"))
    centres = per_x.groupBy("_group").agg(
        (F.sum(F.col("_n") * F.col("_x")) / F.sum("_n")).alias("_centre"), (F.max("_x") - F.min("_x")).alias("_width"),
        (F.sum("_sum") / F.sum("_n")).alias("_mean"), F.count(F.lit(1)).alias("_distinct"),
    ).where(F.col("_distinct") >= LEAST_DISTINCT)
    u, n = (F.col("_x") - F.col("_centre")) / F.col("_width"), F.col("_n")
    above = F.col("_sum") - n * F.col("_mean")
    centres = centres.withColumnRenamed("_group", "_of")
    moments = per_x.join(centres, F.col("_group").eqNullSafe(F.col("_of"))).groupBy("_of", "_centre", "_width", "_mean").agg(
        F.sum(n).alias("_all"), *[F.sum(n * F.pow(u, F.lit(k))).alias(f"_u{k}") for k in (2, 3, 4)],
        F.sum(u * above).alias("_uy"), F.sum(u * u * above).alias("_uuy"),
    )
    lean, level = F.col("_u3") / F.col("_u2"), F.col("_u2") / F.col("_all")
    curve = (F.col("_uuy") - lean * F.col("_uy")) / (F.col("_u4") - lean * F.col("_u3") - level * F.col("_u2"))
    model = moments.select("_of", "_centre", "_width", "_mean", (F.col("_uy") / F.col("_u2")).alias("_slope"), lean.alias("_lean"),
                           level.alias("_level"), curve.alias("_curve"))
    at = (F.col(x) - F.col("_centre")) / F.col("_width")
    value = F.col("_mean") + F.col("_slope") * at + F.col("_curve") * (at * at - F.col("_lean") * at - F.col("_level"))
    return points.join(model, F.col(group).eqNullSafe(F.col("_of")), "left").select(*[points[c] for c in points.columns], value.alias(fitted))
