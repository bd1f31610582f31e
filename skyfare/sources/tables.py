"""Readers for the four input tables, always with a declared schema.

A declared schema skips inference and lets the Parquet reader prune columns
and push filters down to row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyfare import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_file_stream(spark: SparkSession, landing_dir: str, pattern: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """What lands in a folder under names that match, as a stream: single files as well as folders of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reader.parquet(landing_dir)  # a missing folder is an error, while a pattern may match nothing yet
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


@dataclass
class SourceTables:
    """The input tables found in one folder: trips, station readings, landed
    fallback responses and the raw weather left by earlier loads."""

    spark: SparkSession
    data_dir: str

    def trip_records(self) -> DataFrame:
        return self.spark.read.schema(schemas.TRIP_RECORDS).parquet(table_path(self.data_dir, "trip_records"))

    def station_readings(self) -> DataFrame:
        return (self.spark.read.schema(schemas.STATION_READINGS)
                .parquet(table_path(self.data_dir, "station_readings")))

    def forecast_payloads(self) -> DataFrame:
        return (self.spark.read.schema(schemas.FORECAST_PAYLOADS)
                .parquet(table_path(self.data_dir, "forecast_payloads")))

    def weather_loaded(self) -> DataFrame:
        return self.spark.read.schema(schemas.RAW_WEATHER).parquet(table_path(self.data_dir, "weather_loaded"))
