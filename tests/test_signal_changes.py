"""Changed charging signals against both states computed in full."""

import os

import pytest

from fleetwx.operators import join as joins
from fleetwx.operators import marts, staging
from fleetwx.plans import jobs, pipeline
from fleetwx.sources.tables import read_input
from tests import builders as B


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_changes_equal_the_difference_of_full_builds(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    wh = jobs.store_warehouse(spark, data_dir, "full-build")
    signals = lambda: {tuple(r[c] for c in marts.GROUP): r.charging_planning_signal for r in pipeline.build_models(wh).signals.collect()}
    old = signals()
    pipeline.ingest_weather_batch(wh, read_input(spark, data_dir, "weather_fetches"), fail_on_rejections=False)
    pipeline.ingest_fleet_files(wh, read_input(spark, data_dir, "fleet_files"))
    new = signals()
    expected = sorted((*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k))
    got = sorted(tuple(r) for r in jobs.charging_signal_changes(spark, data_dir).collect())
    assert sorted(map(str, got)) == sorted(map(str, expected)) and got


def test_signals_over_counted_temperatures_equal_those_over_all_observations(spark):
    at = lambda hour: f"2026-07-26 {hour:02}:15:00"
    weather = [(k, "Marlow", B.payload(localtime=at(k), temperature=t), B.T0) for k, t in enumerate([-1, -1, -1, 12, 12, None, 31])]
    fleet = [B.vehicle("a"), B.vehicle("a"), B.vehicle("b", observed="26.00"), B.vehicle("c", rated="0.00"), B.vehicle("d", city="Elsewhere"), B.vehicle("e", region="North")]
    stage = staging.stage_fleet(B.fleet_df(spark, fleet)), staging.stage_weather(B.weather_df(spark, weather))
    summary = lambda join: sorted(map(str, marts.region_summary(marts.vehicle_fact(join(*stage))).collect()))
    assert summary(joins.join_fleet_temperatures) == summary(joins.join_fleet_weather)
    assert joins.join_fleet_temperatures(*stage).where("vehicle_id = 'b'").count() == 4  # temperatures, null among them
