"""What the weather does to efficiency: penalties beyond it, and signals for freezing days.

A vehicle's temperature is the mean of its city's readings on its operating day.
Readings are averaged per city and day before they meet the vehicles, so a city polled
every few minutes adds one row a day to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.functions import metrics as M
from fleetwx.functions.regression import with_quadratic_fit
from fleetwx.functions.text import city_key
from fleetwx.operators.quality import TEMPERATURE_MAX_C, TEMPERATURE_MIN_C

_MICRO = 1_000_000


def vehicle_temperatures(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Every staged vehicle with ``temperature_c``, the mean of the credible readings it meets, or null.

    Readings that the quality checks call wrong are left out.  The mean is one division
    of whole numbers, so equal means are equal doubles.
    """
    readings = weather_stage.where(F.col("temperature_c").between(TEMPERATURE_MIN_C, TEMPERATURE_MAX_C))
    total = (F.sum("temperature_c") * _MICRO).cast("long").cast("double")
    means = readings.groupBy(city_key(F.col("city")).alias("_city_key"), F.col("weather_date").alias("_day")).agg(
        (total / (F.count(F.lit(1)) * _MICRO)).alias("temperature_c"))
    met = (city_key(fleet_stage["city"]) == means["_city_key"]) & (fleet_stage["operating_date"] == means["_day"])
    return fleet_stage.join(means, met, "left").drop("_city_key", "_day")


def weather_adjusted_penalty(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Each vehicle's penalty against what its model shows at its temperature.

    The expected penalty is a parabola in the temperature, fitted per model over all
    vehicles with a positive efficiency, a penalty and a temperature; others are left
    out.  Vehicles far above it use more energy than the weather explains.  A model with
    fewer than four distinct temperatures has no expectation.
    """
    vehicles = vehicle_temperatures(fleet_stage, weather_stage).where(
        (F.col("observed_efficiency_kwh_per_100km") > 0) & F.col("efficiency_penalty_pct").isNotNull() & F.col("temperature_c").isNotNull()
    ).select("vehicle_id", "model", "temperature_c", "efficiency_penalty_pct")
    expected = with_quadratic_fit(vehicles, "model", "temperature_c", "efficiency_penalty_pct", "expected_penalty_pct")
    return expected.withColumn("excess_penalty_pct", F.col("efficiency_penalty_pct").cast("double") - F.col("expected_penalty_pct"))


def freezing_weather_signals(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Charging signals per region and city as they are, and as they would be on a freezing day.

    A vehicle's penalty on a freezing day is its own, plus what its model's mean penalty
    gains from the vehicle's temperature band to the freezing one.  Vehicles without
    weather form a band of their own.  Vehicles without a positive efficiency or a
    penalty, and models never seen in freezing weather, are left out.
    """
    band = F.when(F.col("temperature_c").isNotNull(), M.temperature_band(F.col("temperature_c")))
    vehicles = vehicle_temperatures(fleet_stage, weather_stage).where(
        (F.col("observed_efficiency_kwh_per_100km") > 0) & F.col("efficiency_penalty_pct").isNotNull()).withColumn("_band", band)
    mean = lambda col, places: M.exact_mean(F.sum(col), F.count(col), places)
    bands = vehicles.groupBy(F.col("model").alias("_model"), F.col("_band").alias("_of")).agg(mean("efficiency_penalty_pct", 2).alias("_usual"))
    freezing = bands.where(F.col("_of") == M.BAND_FREEZING).select(F.col("_model").alias("_cold_model"), F.col("_usual").alias("_cold"))
    gains = bands.join(freezing, F.col("_model").eqNullSafe(F.col("_cold_model"))).select(
        "_model", "_of", (F.col("_cold") - F.col("_usual")).cast("decimal(18,2)").alias("_gain"))
    vehicles = vehicles.join(gains, F.col("model").eqNullSafe(F.col("_model")) & F.col("_band").eqNullSafe(F.col("_of")))
    penalty = (F.col("efficiency_penalty_pct") + F.col("_gain")).cast("decimal(18,2)")
    vehicles = vehicles.withColumn("_penalty", penalty)
    # battery / (rated * (1 + penalty / 100)) * 100 in tenths of a kilometre, all in whole numbers
    used = (M.units(F.col("rated_efficiency_kwh_per_100km"), 2).cast("decimal(12,0)") * (M.units(F.col("_penalty"), 2) + 10_000).cast("decimal(20,0)"))
    tenths = M.div_round_half_away(M.units(F.col("battery_kwh"), 2).cast("decimal(12,0)") * 10_000_000, used)
    vehicles = vehicles.withColumn("_range", F.when(used > 0, tenths * F.lit(0.1).cast("decimal(2,1)")))
    cities = vehicles.groupBy("region", "city").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        mean("efficiency_penalty_pct", 2).alias("current_penalty_pct"), mean("_penalty", 2).alias("freezing_penalty_pct"),
        mean("estimated_range_km", 1).alias("current_range_km"), mean("_range", 1).alias("freezing_range_km"))
    signal = lambda when: M.charging_signal(F.col(f"{when}_penalty_pct"), F.col(f"{when}_range_km")).alias(f"{when}_signal")
    return cities.select("*", signal("current"), signal("freezing"))
