"""Cab shifts on made-up trips, corrections of stored weather, and what reconciliation finds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators import reconcile, shifts
from skyfare.plans import ingest, runs
from skyfare.plans.data import TripWeatherData


def test_shift_breaks_overlaps_and_missing_totals(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2023, 6, day, hour, minute)

    # Made-up trips: (cab, start, seconds, total).
    trips = [
        ("a", at(1, 22), 7200, 5.0),       # until midnight
        ("a", at(1, 22, 30), 600, None),   # inside the trip before
        ("a", at(2, 8), 1800, 7.0),        # a break of exactly 8 hours stays within the shift
        ("a", at(2, 16, 45), 900, None),   # 8 hours 15 minutes after 8:30
        ("a", at(2, 16, 45), 300, None),   # same start
        (None, at(1, 1), 60, 1.0),
    ]
    df = spark.createDataFrame(trips, "taxi_id string, trip_start_timestamp timestamp, trip_seconds long, trip_total double")
    got = [tuple(r) for r in shifts.cab_shifts(df).orderBy("shift_start")
           .withColumn("shift_start", F.date_format("shift_start", "dd HH:mm"))
           .withColumn("shift_end", F.date_format("shift_end", "dd HH:mm")).collect()]
    assert got == [("a", "01 22:00", "02 08:30", 3, 9000, 28800, 12.0),
                   ("a", "02 16:45", "02 17:00", 2, 900, 0, None)]


def test_second_reload_appends_nothing_and_an_unavailable_day_fails(spark, small_dir):
    sources, layers = runs.seeded_store(spark, small_dir, "reload-twice")
    first = ingest.reload_weather(spark, sources, layers, DEFAULT_WINDOW)
    assert {r.reason for r in first.select("reason").distinct().collect()} == {"missing", "revised"}
    assert first.count() == first.select("date").distinct().count()
    assert ingest.reload_weather(spark, sources, layers, DEFAULT_WINDOW).isEmpty()
    with pytest.raises(RuntimeError, match="2030-01-01"):
        ingest.reload_weather(spark, sources, layers, AnalysisWindow.of("2030-01-01", "2030-01-01"))


def test_reconciliation_reports_a_lost_gold_day(spark, small_dir):
    data = TripWeatherData(spark, small_dir)
    lost = dt.date(2023, 7, 4)
    result = reconcile.reconcile_layers(data.source.trip_records(), data.raw_trips, data.silver_trips,
                                        data.daily.where(F.col("trip_date") != lost), data.hourly)
    assert [r.trip_date for r in result.where("not balanced").collect()] == [lost]


def test_reconciliation_counts_superseded_rows_in_one_pass_over_the_rivals(spark, small_dir):
    data = TripWeatherData(spark, small_dir)
    first, last = dt.datetime(2023, 6, 1, 9), dt.datetime(2023, 6, 2, 9)
    # Made-up versions: the latest start of a key stays; trips without a key count as one key.
    starts = [("a", first), ("a", first), ("a", last), ("b", last), ("b", last), ("c", first), (None, first), (None, last)]
    trip = data.source.trip_records().where("trip_seconds > 0 and trip_miles >= 0").limit(1)
    rows = spark.createDataFrame(starts, "unique_key string, trip_start_timestamp timestamp")
    source = trip.drop("unique_key", "trip_start_timestamp").crossJoin(rows).checkpoint(eager=True)
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(key):
        read.add(1)
        return True

    counted_source = source.where(counted.asNondeterministic()("unique_key"))
    nothing = data.daily.limit(0)
    result = reconcile.reconcile_layers(counted_source, data.raw_trips.limit(0), data.silver_trips.limit(0), nothing, nothing)
    assert {(r.trip_date.day, r.source_rows, r.superseded_rows) for r in result.collect()} == {(1, 4, 3), (2, 4, 1)}
    assert read.value == 3 * len(starts)  # for the totals, to find repeated keys, and for the rows that have one
