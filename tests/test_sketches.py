"""Figures from merged sketches lie within their bounds for any set of hours, and follow merged trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyfare.operators import sketches
from skyfare.plans import incremental, loads, runs
from skyfare.sources import Layers


def check(found, trips):
    """Compares one row of merged figures with the trips it stands for."""
    seconds = sorted(r.trip_seconds for r in trips.select("trip_seconds").collect())
    cabs = trips.select("taxi_id").where("taxi_id is not null").distinct().count()
    assert found.total_trips == len(seconds)
    assert abs(found.unique_taxis - cabs) <= 0.05 * cabs
    below = sum(s < found.median_trip_duration_seconds for s in seconds)
    upto = sum(s <= found.median_trip_duration_seconds for s in seconds)
    assert upto > below and below - 1 <= len(seconds) * 0.51 and upto + 1 >= len(seconds) * 0.49


def test_figures_of_periods_and_other_sets_of_hours(spark, small_dir):
    layers: Layers = runs._built_silver(spark, small_dir, "test-sketches")
    loads.build_gold(spark, layers)
    loads.build_hourly_sketches(spark, layers)
    trips = loads.read_silver_trips(spark, layers).checkpoint()
    periods = sketches.calendar_figures(spark.read.parquet(layers.hourly_sketches)).collect()
    for period in ("week", "month"):
        assert sum(r.total_trips for r in periods if r.period == period) == trips.count()
    for row in periods[::6]:
        check(row, trips.where(F.trunc("trip_date", row.period) == F.lit(row.period_start)))
    evenings = F.col("trip_hour") >= 18
    check(sketches.merged_figures(spark.read.parquet(layers.hourly_sketches).where(evenings)).first(), trips.where(evenings))

    # Made up: every trip comes again under a new key and cab.
    more = loads.read_raw_trips(spark, layers).withColumns({c: F.concat(F.lit("x"), c) for c in ("unique_key", "taxi_id")})
    incremental.merge_trips(spark, more, layers)
    incremental.update_gold(spark, layers)
    check(sketches.merged_figures(spark.read.parquet(layers.hourly_sketches)).first(), loads.read_silver_trips(spark, layers))
