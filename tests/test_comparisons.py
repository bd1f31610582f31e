"""Days held against like days, on made-up gold rows with planted effects."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from skyfare.config import AnalysisWindow
from skyfare.operators import comparisons, confidence, fare_errors

FIRST = dt.date(2023, 6, 1)
SCHEMA = ("trip_date date, weather_category string, temperature_category string, temperature double, "
          "precipitation double, total_trips long, avg_trip_duration_seconds double")


def _gold(spark, days, trips, seconds=lambda i: 600.0, rain=lambda i: 0.0, warmth=lambda i: 20.0):
    rows = [(FIRST + dt.timedelta(i), "Clear", None, warmth(i), rain(i), trips(i), seconds(i)) for i in days]
    return spark.createDataFrame(rows, SCHEMA)


def test_weekly_rhythm_is_usual_and_spikes_and_gaps_are_not(spark):
    window = AnalysisWindow(FIRST, FIRST + dt.timedelta(83))
    rhythm = _gold(spark, range(84), lambda i: 100 + 10 * (i % 7), lambda i: 600.1 + i % 7)
    assert comparisons.unusual_days(rhythm, window).where("unusual").isEmpty()
    # Some noise, a spike on day 30 and no trips on day 50.
    noisy = _gold(spark, [i for i in range(84) if i != 50], lambda i: 100 + 10 * (i % 7) + i * 5 % 3 + 60 * (i == 30))
    found = comparisons.unusual_days(noisy, window)
    assert found.count() == 168
    assert {((r.trip_date - FIRST).days, r.measure) for r in found.where("unusual").collect()} == {(30, "trips"), (50, "trips")}


def test_planted_rain_effect_is_found(spark):
    rainy = {8, 17, 40, 41}
    gold = _gold(spark, range(60), lambda i: 200 + 20 * (i % 7) + 100 * (i in rainy),
                 lambda i: 600.0 + 90 * (i in rainy), lambda i: 2.5 * (i in rainy) if i != 59 else 2539.7)
    rows = comparisons.matched_rainy_days(gold).orderBy("trip_date").collect()
    assert [(r.trip_date - FIRST).days for r in rows] == sorted(rainy)
    # All temperatures are alike, so the nearer and then the earlier day is taken.
    assert [(r.matched_date - FIRST).days for r in rows] == [1, 10, 33, 34]
    assert {(r.extra_trips, r.extra_minutes, r.mean_extra_trips, r.mean_extra_minutes) for r in rows} == {(100, 1.5, 100.0, 1.5)}
    alone = comparisons.matched_rainy_days(gold.where("precipitation > 0")).collect()
    assert [tuple(r)[1:] for r in alone] == [(None,) * 5] * 4


def test_intervals_follow_the_spread_of_days(spark):
    random = np.random.default_rng(3)
    trips = random.normal(1_000, 100, 200).astype(int).tolist()
    gold = _gold(spark, range(200), lambda i: trips[i], rain=lambda i: 20.0 if i < 9 else 0.0)
    rows = {(r.report, r.group_label): r for r in confidence.report_confidence(gold).collect()}
    whole = rows["weather_category_summary", "Clear"]
    assert whole.days == 200 and whole.avg_trips == pytest.approx(np.mean(trips))
    half = 1.96 * np.std(trips) / 200 ** 0.5
    assert whole.trips_low == pytest.approx(np.mean(trips) - half, abs=0.2 * half)
    assert whole.trips_high == pytest.approx(np.mean(trips) + half, abs=0.2 * half)
    assert whole.duration_low == whole.duration_high == whole.avg_duration_minutes == 10.0
    assert rows["temperature_category_summary", None].trips_low is not None
    few = rows["rainy_vs_dry", "Con lluvia"]
    assert few.days == 9 and few.trips_low is few.duration_high is None
    again = {(r.report, r.group_label): r for r in confidence.report_confidence(gold.repartition(5)).collect()}
    assert again == rows


def test_fare_errors_are_judged_by_length_and_taken_out_of_revenue(spark):
    # Made-up trips: (key, day, miles, total). Those of one mile cost 10 or 12, but one costs 111 and one 110.
    rows = [(f"a{i}", 1, 1.5, 10.0 + 2 * (i > 6)) for i in range(12)]
    rows += [("wrong", 1, 1.9, 111.0), ("dear", 2, 1.0, 110.0), ("none", 2, 1.0, None), ("nan", 3, 1.0, float("nan")),
             ("free", 3, 0.2, 0.0), ("free2", 3, 0.3, 0.0), ("paid", 3, 0.4, 50.0)]
    trips = spark.createDataFrame(rows, "unique_key string, trip_date int, trip_miles double, trip_total double")
    typical = fare_errors.typical_totals(trips)
    assert {r.whole_miles: r.typical_total for r in typical.collect()} == {0: 0.0, 1: 11.0}
    judged = fare_errors.with_fare_errors(trips, typical)
    assert [r.unique_key for r in judged.where("fare_error").collect()] == ["wrong"]
    assert [tuple(r) for r in fare_errors.revenue_by_day(judged).orderBy("trip_date").collect()] == [
        (1, 241.0, 1, 111.0, 130.0), (2, 110.0, 0, 0.0, 110.0), (3, 50.0, 0, 0.0, 50.0)]
