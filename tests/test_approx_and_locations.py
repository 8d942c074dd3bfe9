"""Sketch-based summary bounds, and location cleaning with Unicode white space."""

from datetime import datetime

from fleetwx import schemas
from fleetwx.operators import join as joins
from fleetwx.operators import marts, staging
from fleetwx.plans import jobs
from fleetwx.sources import landing
from tests.builders import fleet_df, vehicle


def _check_against_exact(approx, exact):
    def key(r):
        return (r.region, r.city, r.operating_date)

    a = {key(r): r for r in approx.collect()}
    e = {key(r): r for r in exact.collect()}
    assert set(a) == set(e) and len(a) == approx.count()
    for k, want in e.items():
        got = a[k]
        assert tuple(got)[4:] == tuple(want)[4:]
        if want.vehicle_count <= 100:
            assert got.vehicle_count == want.vehicle_count
        else:
            assert abs(got.vehicle_count - want.vehicle_count) <= round(0.05 * want.vehicle_count)


def test_approx_summary_on_generated_tables(spark, sf001):
    fact = jobs.vehicle_fact(spark, sf001)
    _check_against_exact(marts.approx_region_summary(fact), marts.region_summary(fact))


def test_approx_summary_large_group(spark):
    rows = [vehicle(f"v{i}", "Big", observed=f"{20 + i % 7}.00") for i in range(6000)]
    rows += [vehicle(f"s{i}", "Small") for i in range(90)]
    fleet = fleet_df(spark, rows)
    empty = spark.createDataFrame([], schemas.WEATHER_RESPONSES)
    fact = marts.vehicle_fact(joins.join_fleet_weather(staging.stage_fleet(fleet), staging.stage_weather(empty)))
    _check_against_exact(marts.approx_region_summary(fact), marts.region_summary(fact))


def test_location_cleaning_unicode_white_space(spark):
    # Made-up configured locations with assorted white space.
    rows = [(1, " Marlow ", datetime(2026, 1, 2)), (2, "Marlow", datetime(2026, 1, 1)),
            (3, "\nMarlow\t", datetime(2026, 1, 3)), (4, "　", datetime(2026, 1, 4)),
            (5, "Saint  John", datetime(2026, 1, 5)), (6, "​Marlow", datetime(2026, 1, 6))]
    locations = spark.createDataFrame(rows, schemas.LOCATIONS)
    got = {r.location_query: (r.location_count, r.first_added_at) for r in landing.clean_locations(locations).collect()}
    assert got == {
        "Marlow": (3, datetime(2026, 1, 1)),
        "Saint  John": (1, datetime(2026, 1, 5)),
        "​Marlow": (1, datetime(2026, 1, 6)),
    }
