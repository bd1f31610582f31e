"""The layers of one input folder, built lazily as DataFrames.

Nothing is computed until a job asks for a result, so Catalyst sees the whole
plan from the Parquet scans to the report and prunes columns and pushes
filters across the layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyfare import schemas
from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators import gold, raw, reports, silver, weather
from skyfare.session import prepare
from skyfare.sources.layers import Layers
from skyfare.sources.tables import SourceTables


class TripWeatherData:
    """Raw, silver and gold trips and weather derived from one folder of input tables."""

    def __init__(self, spark: SparkSession, data_dir: str, window: AnalysisWindow = DEFAULT_WINDOW):
        self.spark = prepare(spark)
        self.window = window
        self.source = SourceTables(spark, data_dir)

    @cached_property
    def raw_trips(self) -> DataFrame:
        return raw.raw_trip_rows(self.source.trip_records(), self.window)

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self.source.weather_loaded()

    @cached_property
    def silver_trips(self) -> DataFrame:
        return silver.silver_trips(self.raw_trips)

    @cached_property
    def silver_weather(self) -> DataFrame:
        return silver.silver_weather(self.raw_weather, self.window)

    @cached_property
    def trips_with_weather(self) -> DataFrame:
        return gold.trips_with_weather(self.silver_trips, self.silver_weather, self.window)

    @cached_property
    def daily(self) -> DataFrame:
        return gold.daily_summary(self.silver_trips, self.silver_weather, self.window)

    @cached_property
    def hourly(self) -> DataFrame:
        return gold.hourly_analysis(self.silver_trips, self.silver_weather, self.window)

    @cached_property
    def overview(self) -> DataFrame:
        return reports.with_condition(self.daily, self.silver_weather, self.window)


class BackfilledData(TripWeatherData):
    """The same layers with missing weather days filled in, as a full load leaves them."""

    @cached_property
    def raw_weather(self) -> DataFrame:
        stored = self.source.weather_loaded()
        added = weather.backfill_rows(self.spark, stored, self.source.station_readings(),
                                      self.source.forecast_payloads(), self.window)
        return stored.select(*added.columns).unionByName(added)


class StoredLayers:
    """The same layers read back from a layer store, for reports on tables built earlier.

    Reports then scan gold (one row per day or day and hour) instead of
    recomputing it from the trips.
    """

    def __init__(self, spark: SparkSession, root: str | Layers, window: AnalysisWindow = DEFAULT_WINDOW):
        self.spark = prepare(spark)
        self.window = window
        self.layers = root if isinstance(root, Layers) else Layers(root)

    @cached_property
    def silver_trips(self) -> DataFrame:
        return (self.spark.read.schema(schemas.SILVER_TRIPS).parquet(self.layers.silver_trips)
                .select(*schemas.SILVER_TRIP_COLUMNS))

    @cached_property
    def silver_weather(self) -> DataFrame:
        return self.spark.read.schema(schemas.SILVER_WEATHER).parquet(self.layers.silver_weather)

    @cached_property
    def daily(self) -> DataFrame:
        return self.spark.read.parquet(self.layers.daily_summary)

    @cached_property
    def hourly(self) -> DataFrame:
        return self.spark.read.parquet(self.layers.hourly_analysis)

    @cached_property
    def overview(self) -> DataFrame:
        return reports.with_condition(self.daily, self.silver_weather, self.window)
