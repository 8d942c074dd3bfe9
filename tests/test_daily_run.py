"""The whole daily job on small days: a clean one, a repeated one, and ones that must stop."""

import json
from datetime import timedelta

import pytest

from fleetwx.plans import pipeline
from fleetwx.sources.warehouse import Warehouse
from tests.builders import T0, fetches_df, files_df, payload, record


def _fetches(spark, *bodies):
    return fetches_df(spark, [(i, "Marlow", body, T0, T0 + timedelta(minutes=i)) for i, body in enumerate(bodies)])


def _files(spark):
    return files_df(spark, [(1, "day.json", T0, json.dumps([record("EV-1"), record("EV-2", city="Elsewhere", observed_efficiency_kwh_per_100km=20.0)]))])


def test_days_that_succeed_and_days_that_stop(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    clean = _fetches(spark, payload(temperature=-12))
    first = sorted(map(tuple, pipeline.daily_run(wh, clean, _files(spark), T0).collect()), key=str)
    assert [(row[1], row[6]) for row in first] == [("Elsewhere", 0), ("Marlow", 1)]

    again = pipeline.daily_run(wh, clean, _files(spark), T0)
    assert sorted(map(tuple, again.collect()), key=str) == first
    assert wh.read(*pipeline.WEATHER, pipeline.WEATHER_STORE).count() == 1

    # A second observation of the day repeats the vehicle in the fact, which a column test forbids.
    with pytest.raises(pipeline.ModelTestFailure, match="vehicle_fact.vehicle_id unique"):
        pipeline.daily_run(wh, _fetches(spark, payload(localtime="2026-07-26 10:15:00")), _files(spark), T0)

    published = wh.versions(*pipeline.SIGNALS)
    with pytest.raises(pipeline.QualityGateFailure, match="weather_temperature_in_reasonable_range"):
        pipeline.daily_run(wh, _fetches(spark, payload(temperature=99)), _files(spark), T0)
    assert wh.versions(*pipeline.SIGNALS) == published
