"""Charging signals that a load changes, from the groups that it touches alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwx.functions.text import city_key
from fleetwx.operators import join as joins
from fleetwx.operators import marts, staging


def _same_group(a: DataFrame, b: DataFrame) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in marts.GROUP])


def changed_days(old_weather: DataFrame, new_weather: DataFrame) -> DataFrame:
    """City keys and days of observations that only one of the clean weather models has."""
    keys = [city_key(F.col("city")).alias("_city_key"), F.col("weather_date").alias("_day")]
    gained = new_weather.join(old_weather.select("id"), "id", "left_anti").select(*keys)
    lost = old_weather.join(new_weather.select("id"), "id", "left_anti").select(*keys)
    return gained.unionByName(lost).distinct()


def groups_in(fleet: DataFrame, days: DataFrame) -> DataFrame:
    """Groups of vehicles whose city and operating day are among ``days``."""
    same_day = (city_key(F.col("city")) == F.col("_city_key")) & (F.col("operating_date") == F.col("_day"))
    return fleet.join(days, same_day, "left_semi").select(*marts.GROUP)


def groups_of(fleet: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Groups that the ``vehicles`` are in."""
    return fleet.join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi").select(*marts.GROUP)


def signals_of(groups: DataFrame, fleet: DataFrame, weather: DataFrame) -> DataFrame:
    """The charging signals of these groups alone."""
    own = fleet.join(groups, _same_group(fleet, groups), "left_semi")
    return marts.charging_signals(marts.region_summary(marts.vehicle_fact(joins.join_fleet_temperatures(staging.stage_fleet(own), weather))))


def without(signals: DataFrame, groups: DataFrame) -> DataFrame:
    """The signals of all other groups."""
    return signals.join(groups, _same_group(signals, groups), "left_anti")


def charging_signal_changes(old_fleet: DataFrame, new_fleet: DataFrame, old_weather: DataFrame, new_weather: DataFrame, touched: DataFrame) -> DataFrame:
    """Groups whose charging signal differs between two states, or that only one state has.

    ``touched`` holds the ``vehicle_id`` of vehicles that the load set.  A signal can only
    change in a group that such a vehicle leaves or joins, or whose city has new or replaced
    weather that day, so the models are computed for these groups and no others.
    """
    days = changed_days(old_weather, new_weather)
    groups = reduce(DataFrame.unionByName, [part for fleet in (old_fleet, new_fleet) for part in (groups_of(fleet, touched), groups_in(fleet, days))]).distinct()
    named = lambda signals, name: signals.select(*marts.GROUP, F.col("charging_planning_signal").alias(name))
    both = named(signals_of(groups, old_fleet, old_weather), "old_signal").unionByName(
        named(signals_of(groups, new_fleet, new_weather), "new_signal"), allowMissingColumns=True)
    # A state has one signal for each of its groups; grouping takes null keys as equal, as a join would not.
    both = both.groupBy(*marts.GROUP).agg(F.max("old_signal").alias("old_signal"), F.max("new_signal").alias("new_signal"))
    return both.where(~F.col("old_signal").eqNullSafe(F.col("new_signal")))
