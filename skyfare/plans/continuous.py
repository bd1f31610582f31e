"""Continuous upkeep: one run brings all layers of a store up to date with what has landed.

Trips, station readings and fallback responses land as files in one folder, in
any order. A run stores them in raw trips and raw weather, merges new trips into
silver, and recomputes gold for the dates that changed. The tables are those of
the full load and end where a full rebuild over everything landed would.

Every step finds out from the store what is left to do, so a stopped run is
finished by the next one, and a run with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, AnalysisWindow
from skyfare.plans import incremental, loads
from skyfare.plans.ledger import Ledger
from skyfare.sources.layers import Layers
from skyfare.streaming import trips as trip_streams
from skyfare.streaming import weather as weather_streams


def take_landed_trips(spark: SparkSession, landing_dir: str, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW,
                      files_per_batch: int | None = None) -> None:
    """Adds the trip files that landed since the last run to raw trips."""
    ledger = Ledger(spark, layers)
    trip_streams.start_raw_trip_load(
        trip_streams.trip_file_stream(spark, landing_dir, files_per_batch=files_per_batch), layers.raw_trips,
        layers.path("checkpoints", "raw_trips"), window,
        after_load=lambda load_id: ledger.note("trip load", [load_id], "stored")).awaitTermination()


def take_landed_weather(spark: SparkSession, landing_dir: str, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW,
                        station: str = DEFAULT_STATION, files_per_batch: int | None = None) -> None:
    """Adds weather that landed to raw weather: dates it lacks, and newer rows for dates that it has from here.

    So a station record that lands after a fallback record replaces it in silver
    weather. Dates stored by other loads are left alone.
    """
    ledger, staging = Ledger(spark, layers), layers.path("staging", "weather")
    weather_streams.stage_landed_weather(
        weather_streams.landed_weather_stream(spark, landing_dir, station, files_per_batch=files_per_batch), staging,
        layers.path("checkpoints", "weather"), window)
    own = [dt.date.fromisoformat(day) for day in ledger.items("weather from files", "chosen")]
    weather_streams.append_staged_weather(
        spark, staging, layers.raw_weather, window, station, revisable=own,
        before_append=lambda days: ledger.note("weather from files", [d.isoformat() for d in days], "chosen"))


def update(spark: SparkSession, landing_dir: str, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW,
           station: str = DEFAULT_STATION, files_per_batch: int | None = None) -> None:
    """Brings raw, silver and gold tables of a store up to date with all files in a landing folder."""
    loads.create_raw_tables(spark, layers)
    take_landed_trips(spark, landing_dir, layers, window, files_per_batch)
    take_landed_weather(spark, landing_dir, layers, window, station, files_per_batch)
    incremental.merge_new_loads(spark, layers)
    incremental.update_gold(spark, layers, window)
