"""Incremental upkeep over the input folder: the trip export arrives in date ranges, one after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_WINDOW
from skyfare.operators import raw
from skyfare.plans import incremental, ingest, loads
from skyfare.plans.runs import fresh_store, seeded_store

# Trips dated before each cut form one increment.
CUTS = [dt.date(2023, 8, 1), dt.date(2023, 10, 1), dt.date(2023, 11, 15)]


def increments(raw_trips: DataFrame) -> list[DataFrame]:
    """Raw trips cut into date ranges; each trip is in exactly one."""
    bounds = [DEFAULT_WINDOW.start, *CUTS, DEFAULT_WINDOW.end + dt.timedelta(days=1)]
    return [raw_trips.where((F.col("trip_date") >= low) & (F.col("trip_date") < high))
            for low, high in zip(bounds, bounds[1:])]


def incremental_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips after merging every increment, the last one twice, which changes nothing."""
    sources, layers = fresh_store(spark, data_dir, "incremental-silver")
    parts = increments(raw.raw_trip_rows(sources.trip_records()))
    for part in [*parts, parts[-1]]:
        incremental.merge_silver_trips(spark, part, layers.silver_trips)
    return incremental.read_silver_trips(spark, layers.silver_trips)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold kept current through trip increments and a later weather backfill."""
    sources, layers = seeded_store(spark, data_dir, "incremental-gold")
    for part in increments(raw.raw_trip_rows(sources.trip_records())):
        incremental.merge_trips(spark, part, layers)
        incremental.update_gold(spark, layers)
    ingest.backfill_weather(spark, sources, layers)
    incremental.update_gold(spark, layers)
    return loads.read_daily_gold(spark, layers)
