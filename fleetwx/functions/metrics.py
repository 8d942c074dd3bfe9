"""Exact fleet metrics, bands, risk labels and charging signals as Column expressions.

All arithmetic is exact: decimals become whole numbers of their smallest unit
and quotients are rounded half away from zero with integer division, so no
value is rounded twice and nothing goes through floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the temperature band, risk label and charging signal rules.
FREEZING_BELOW_C = 0
COLD_BELOW_C = 10
MILD_UP_TO_C = 25
HEAT_RISK_ABOVE_C = 30
HIGH_PENALTY_PCT = 25
MODERATE_PENALTY_PCT = 10
PRIORITY_RANGE_BELOW_KM = 260

# Label texts, as published.
BAND_FREEZING, BAND_COLD, BAND_MILD, BAND_HOT = "freezing", "cold", "mild", "hot"
RISK_COLD = "high_cold_weather_risk"
RISK_HEAT = "high_heat_weather_risk"
RISK_HIGH_PENALTY = "high_efficiency_penalty"
RISK_MODERATE_PENALTY = "moderate_efficiency_penalty"
RISK_NORMAL = "normal"
SIGNAL_PRIORITIZE = "prioritize_charging_capacity"
SIGNAL_MONITOR = "monitor_capacity"
SIGNAL_NORMAL = "normal_capacity"


def units(col: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as a whole number of its smallest unit (long)."""
    return (col * F.lit(10**scale)).cast("long")


def div_round_half_away(n: Column, d: Column) -> Column:
    """``n / d`` rounded half away from zero, as a long; null when ``d`` is 0 or null.

    ``n`` and ``d`` are exact (long or decimal).  Uses
    ``sign * ((2|n| + |d|) div 2|d|)``, which never leaves integer arithmetic.
    """
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * 2 + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    return F.when(d == 0, F.lit(None)).when(negative, -q).otherwise(q)


def _from_units(q: Column, scale: int, precision: int) -> Column:
    return (q.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")


def efficiency_delta(observed: Column, rated: Column) -> Column:
    """observed - rated, exact (decimal(9,2)); may be negative."""
    return (observed - rated).cast("decimal(9,2)")


def efficiency_penalty(observed: Column, rated: Column) -> Column:
    """(observed / rated - 1) * 100 rounded half away to 2 places; null when rated is 0."""
    o, r = units(observed, 2), units(rated, 2)
    hundredths = div_round_half_away((o - r) * 10000, r)
    return _from_units(hundredths, 2, 16)


def estimated_range(battery: Column, observed: Column) -> Column:
    """battery / observed * 100 km rounded half away to 1 place; null when observed is 0."""
    b, o = units(battery, 2), units(observed, 2)
    tenths = div_round_half_away(b * 1000, o)
    return _from_units(tenths, 1, 14)


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean ``total / count`` of an exact sum, rounded half away to ``places``; null at count 0."""
    scaled = total.cast("decimal(38,6)") * F.lit(10**places)
    q = div_round_half_away(scaled, count.cast("decimal(20,0)"))
    return F.when(count > 0, _from_units(q, places, 38))


def temperature_band(temperature: Column) -> Column:
    """freezing below 0, cold below 10, mild up to 25, else hot (a null temperature is hot)."""
    return (
        F.when(temperature < FREEZING_BELOW_C, BAND_FREEZING)
        .when(temperature < COLD_BELOW_C, BAND_COLD)
        .when(temperature <= MILD_UP_TO_C, BAND_MILD)
        .otherwise(BAND_HOT)
    )


def risk_label(temperature: Column, penalty: Column) -> Column:
    """Weather risk first, then efficiency penalty; null comparisons never match."""
    return (
        F.when(temperature < FREEZING_BELOW_C, RISK_COLD)
        .when(temperature > HEAT_RISK_ABOVE_C, RISK_HEAT)
        .when(penalty >= HIGH_PENALTY_PCT, RISK_HIGH_PENALTY)
        .when(penalty >= MODERATE_PENALTY_PCT, RISK_MODERATE_PENALTY)
        .otherwise(RISK_NORMAL)
    )


def charging_signal(avg_penalty: Column, avg_range: Column) -> Column:
    """Prioritise on a high mean penalty or a short mean range, monitor a moderate penalty."""
    return (
        F.when((avg_penalty >= HIGH_PENALTY_PCT) | (avg_range < PRIORITY_RANGE_BELOW_KM), SIGNAL_PRIORITIZE)
        .when(avg_penalty >= MODERATE_PENALTY_PCT, SIGNAL_MONITOR)
        .otherwise(SIGNAL_NORMAL)
    )
