"""Streaming jobs over the input folder, run to completion with an available-now trigger.

Each run gets its own checkpoint folder under the shared root; running the
same query again with that checkpoint would read nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import schemas
from skyfare.plans import continuous, loads
from skyfare.plans.runs import fresh_store, seeded_store
from skyfare.streaming import trips as trip_streams
from skyfare.streaming import weather as weather_streams


def streaming_raw_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips after streaming every landed trip file into the table."""
    _, layers = fresh_store(spark, data_dir, "stream-raw")
    query = trip_streams.start_raw_trip_load(trip_streams.trip_file_stream(spark, data_dir), layers.raw_trips,
                                             layers.path("checkpoints", "raw_trips"))
    query.awaitTermination()
    return loads.read_raw_trips(spark, layers)


def streaming_hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of loadable trips after the trip stream is consumed."""
    _, layers = fresh_store(spark, data_dir, "stream-hourly")
    table = layers.path("gold", "hourly_trip_counts")
    query = trip_streams.start_hourly_trip_counts(trip_streams.trip_file_stream(spark, data_dir), table,
                                                  layers.path("checkpoints", "hourly_trip_counts"))
    query.awaitTermination()
    return spark.read.schema("hour_start timestamp, trips bigint").parquet(table)


def incremental_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the weather stream appended to raw weather (which starts as the earlier loads)."""
    sources, layers = seeded_store(spark, data_dir, "stream-weather")
    weather_streams.run_incremental_weather(
        spark, weather_streams.landed_weather_stream(spark, data_dir), layers.raw_weather,
        layers.path("staging", "weather"), layers.path("checkpoints", "weather"))
    stored = spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather)
    seeded = sources.weather_loaded().select("date").distinct()
    return stored.join(seeded, "date", "left_anti")


def continuous_gold_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gold of a store that is kept current from landed trip and weather files."""
    _, layers = seeded_store(spark, data_dir, "continuous")
    continuous.update(spark, data_dir, layers)
    return spark.read.parquet(layers.hourly_analysis)
