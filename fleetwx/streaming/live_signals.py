"""Charging signals that stay current while weather responses and fleet files arrive.

Two streams load the raw stores by the rules of the batch loads.  After each micro-batch the
signals of the groups that it touched are computed anew and published under the usual name.
The streams take turns, so readers never see a part of a fleet file.

Every start first publishes the signals of all groups from the stores.  A micro-batch that was
stopped between its load and its publication is thereby complete, and when it is
replayed it finds its payloads stored and its records applied.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fleetwx.operators import marts, signal_changes, staging
from fleetwx.operators import join as joins
from fleetwx.plans import pipeline
from fleetwx.schemas import FLEET_FILES, FLEET_VEHICLES, SIGNAL_SCHEMA, WEATHER_FETCHES
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming import fleet_ingest, weather_ingest
from fleetwx.streaming.runner import each_batch, file_stream


class LiveSignals:
    """The published signals with the state that they were computed from."""

    def __init__(self, wh: Warehouse):
        self.wh, self.turn = wh, Lock()
        self.weather, self.fleet = pipeline.refresh_clean_weather(wh), wh.read(*pipeline.FLEET, FLEET_VEHICLES)
        joined = joins.join_fleet_temperatures(staging.stage_fleet(self.fleet), self.weather)
        self._publish(marts.charging_signals(marts.region_summary(marts.vehicle_fact(joined))))

    def _publish(self, signals: DataFrame) -> None:
        self.signals = self.wh.replace(*pipeline.SIGNALS, signals, SIGNAL_SCHEMA)
        self.wh.name_table(*pipeline.SIGNALS)

    def refresh(self) -> None:
        """Publish the signals after a load: computed for the groups it touched, as they were for all others."""
        weather, fleet = pipeline.refresh_clean_weather(self.wh), self.wh.read(*pipeline.FLEET, FLEET_VEHICLES)
        row = ["vehicle_id", "operating_date", "loaded_at"]
        touched = fleet.join(self.fleet.select(*row), row, "left_anti").select("vehicle_id")
        days = signal_changes.changed_days(self.weather, weather)
        groups = signal_changes.groups_of(self.fleet, touched).unionByName(signal_changes.groups_of(fleet, touched)).unionByName(
            signal_changes.groups_in(fleet, days)).distinct()
        groups = self.wh.replace("analytics", "touched_groups", groups)
        if not groups.isEmpty():
            self._publish(signal_changes.without(self.signals, groups).unionByName(signal_changes.signals_of(groups, fleet, weather)))
        self.weather, self.fleet = weather, fleet

    def after(self, load: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def apply(batch: DataFrame, epoch_id: int) -> None:
            with self.turn:
                load(batch, epoch_id)
                self.refresh()
        return apply


def live_charging_signals(
    spark: SparkSession, fetches_path: str, files_path: str, wh: Warehouse, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Apply everything landed so far from both folders, side by side, and return the current signals."""
    live = LiveSignals(wh)
    loads = {"weather": (fetches_path, WEATHER_FETCHES, weather_ingest.load_batch(wh, "live_weather")),
             "fleet": (files_path, FLEET_FILES, fleet_ingest.load_batch(wh, "live_fleet"))}
    queries = [
        each_batch(file_stream(spark, path, schema, files_per_batch), live.after(load))
        .option("checkpointLocation", f"{checkpoint}/{name}").queryName(f"live_{name}").trigger(availableNow=True).start()
        for name, (path, schema, load) in loads.items()]
    failures = []
    for query in queries:  # both end before a failure is raised, so that a restart finds neither running
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]
    return live.signals
