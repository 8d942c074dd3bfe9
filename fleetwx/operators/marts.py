"""Published analytics: the vehicle fact, the regional summary and the charging signal,
plus reports built on the same rows.

Means are exact: decimal sums and counts are pre-aggregated on the map side,
then divided once and rounded half away from zero (never Spark's ``avg``,
which rounds at the input scale plus four before the final rounding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.functions import metrics as M
from fleetwx.functions.text import city_key
from fleetwx.schemas import FACT_COLUMNS, SIGNAL_COLUMNS, SUMMARY_COLUMNS

GROUP = ["region", "city", "operating_date"]


def vehicle_fact(joined: DataFrame) -> DataFrame:
    """The joined rows narrowed to the eighteen fact columns (repeats kept, or counted in ``observations``)."""
    if "observations" in joined.columns:
        return joined.select(*[c for c in FACT_COLUMNS if c in joined.columns], "observations")
    return joined.select(*FACT_COLUMNS)


def _mean_parts(col: str, counted: bool = False) -> list:
    if counted:
        times = F.col("observations")
        return [F.sum(F.col(col) * times).alias(f"_sum_{col}"), F.coalesce(F.sum(F.when(F.col(col).isNotNull(), times)), F.lit(0)).alias(f"_n_{col}")]
    return [F.sum(col).alias(f"_sum_{col}"), F.count(col).alias(f"_n_{col}")]


def _mean(col: str, places: int) -> F.Column:
    return M.exact_mean(F.col(f"_sum_{col}"), F.col(f"_n_{col}"), places)


_MEANS = (
    ("temperature_c", "avg_temperature_c", 2),
    ("observed_efficiency_kwh_per_100km", "avg_observed_efficiency_kwh_per_100km", 2),
    ("efficiency_penalty_pct", "avg_efficiency_penalty_pct", 2),
    ("estimated_range_km", "avg_estimated_range_km", 1),
)


def _summary(fact: DataFrame, vehicle_count) -> DataFrame:
    counted = "observations" in fact.columns
    parts = [p for col, _, _ in _MEANS for p in _mean_parts(col, counted)]
    elevated = F.col("operational_risk_label") != M.RISK_NORMAL
    agg = fact.groupBy(*GROUP).agg(
        vehicle_count.alias("vehicle_count"),
        *parts,
        (F.sum(F.when(elevated, F.col("observations")).otherwise(0)).cast("long") if counted else F.count_if(elevated)).alias("elevated_risk_vehicle_count"),
    )
    means = {out: _mean(col, places) for col, out, places in _MEANS}
    return agg.withColumns(means).select(*SUMMARY_COLUMNS)


def region_summary(fact: DataFrame) -> DataFrame:
    """Per region, city and day: distinct vehicles, exact rounded means and elevated-risk rows.

    Groups compare exactly (case and spaces count, null is a group).  Rows the
    join repeated count again in the means and the elevated count, also when it gives their
    number in ``observations`` instead.
    """
    return _summary(fact, F.count_distinct("vehicle_id"))


def approx_region_summary(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """As ``region_summary`` but with a HyperLogLog++ vehicle count for very large groups.

    Counts from the sketch are within a few percent.  Small groups are exact, see
    ``with_small_groups_recounted``.
    """
    return with_small_groups_recounted(sketched_summary(fact, relative_error), fact)


def sketched_summary(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """The regional summary with all vehicle counts from sketches."""
    return _summary(fact, F.approx_count_distinct("vehicle_id", relative_error))


def with_small_groups_recounted(approx: DataFrame, fact: DataFrame) -> DataFrame:
    """``approx`` with exact counts where the sketch reports at most 200 vehicles.

    It is read twice, so write it before if there is much behind it.
    """
    small = approx.where(F.col("vehicle_count") <= 200).select(*GROUP)
    exact = (
        fact.join(small, [fact[g].eqNullSafe(small[g]) for g in GROUP], "left_semi")
        .groupBy(*GROUP)
        .agg(F.count_distinct("vehicle_id").alias("_exact"))
    )
    joined = approx.join(exact, [approx[g].eqNullSafe(exact[g]) for g in GROUP], "left").select(
        *[approx[c] for c in SUMMARY_COLUMNS], exact["_exact"]
    )
    return joined.withColumn("vehicle_count", F.coalesce(F.col("_exact"), F.col("vehicle_count"))).select(
        *SUMMARY_COLUMNS
    )


def charging_signals(summary: DataFrame) -> DataFrame:
    """Per region, city and day: prioritise, monitor or leave charging capacity normal."""
    return summary.withColumn(
        "charging_planning_signal",
        M.charging_signal(F.col("avg_efficiency_penalty_pct"), F.col("avg_estimated_range_km")),
    ).select(*SIGNAL_COLUMNS)


def risk_label_counts(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct vehicles per region and risk label."""
    return fact.groupBy("region", "operational_risk_label").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("vehicle_id").alias("vehicles")
    )


def penalty_by_temperature_band(fact: DataFrame) -> DataFrame:
    """Exact mean penalty and range per model and temperature band (no weather is its own band)."""
    agg = fact.groupBy("model", "temperature_band").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *_mean_parts("efficiency_penalty_pct"),
        *_mean_parts("estimated_range_km"),
    )
    return agg.select(
        "model", "temperature_band", "fact_rows",
        _mean("efficiency_penalty_pct", 2).alias("avg_efficiency_penalty_pct"),
        _mean("estimated_range_km", 1).alias("avg_estimated_range_km"),
    )


def city_day_weather_coverage(weather_stage: DataFrame) -> DataFrame:
    """Per join city key and local day: observations, distinct queries and temperature range."""
    rows = weather_stage.where(F.col("city").isNotNull() & F.col("weather_date").isNotNull())
    return rows.groupBy(city_key(F.col("city")).alias("city_key"), "weather_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("location_query").alias("location_queries"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
    )


def model_region_efficiency(fleet_stage: DataFrame) -> DataFrame:
    """Per vehicle model and business region, without weather: vehicles and exact mean efficiency metrics.

    Separates vehicle effects from weather effects: the same means as the
    regional summary, over the clean fleet model alone.  ``high_penalty_vehicles``
    counts vehicles whose penalty is at least the high-penalty threshold.
    """
    agg = fleet_stage.groupBy("model", "region").agg(
        F.count(F.lit(1)).alias("vehicles"),
        *_mean_parts("observed_efficiency_kwh_per_100km"),
        *_mean_parts("efficiency_penalty_pct"),
        *_mean_parts("estimated_range_km"),
        F.count_if(F.col("efficiency_penalty_pct") >= M.HIGH_PENALTY_PCT).alias("high_penalty_vehicles"),
    )
    return agg.select(
        "model", "region", "vehicles",
        _mean("observed_efficiency_kwh_per_100km", 2).alias("avg_observed_efficiency_kwh_per_100km"),
        _mean("efficiency_penalty_pct", 2).alias("avg_efficiency_penalty_pct"),
        _mean("estimated_range_km", 1).alias("avg_estimated_range_km"),
        "high_penalty_vehicles",
    )
