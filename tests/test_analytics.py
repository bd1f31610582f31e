"""Analyses without reference SQL, checked against brute-force computations on collected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from skyfare.operators import analytics, stats
from skyfare.plans.data import TripWeatherData


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return TripWeatherData(spark, medium_dir)


def test_exact_quantiles_match_sorting(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), int(v)) for g, v in zip(rng.integers(0, 4, 500), rng.integers(0, 60, 500))]
    df = spark.createDataFrame(rows + [(9, 5)], "g long, v long")
    got = {r.g: (r._n, r.p25, r.p50, r.p75) for r in stats.exact_quantiles(
        stats.histogram(df, ["g"], "v"), ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    for g in {g for g, _ in rows} | {9}:
        values = sorted(v for k, v in rows + [(9, 5)] if k == g)
        n = len(values)
        expected = tuple(values[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.75))
        assert got[g] == (n,) + expected


def test_approx_unique_taxis_within_five_percent(data):
    approx = {r.trip_date: r for r in analytics.approx_daily_unique_taxis(data.silver_trips).collect()}
    exact = {r.trip_date: r.n for r in data.silver_trips.groupBy("trip_date")
             .agg(F.count_distinct("taxi_id").alias("n")).collect()}
    for day, n in exact.items():
        assert abs(approx[day].approx_unique_taxis - n) <= 0.05 * n


def test_approx_hour_quantiles_rank_within_one_percent(data):
    got = {r.trip_hour: r for r in analytics.approx_duration_quantiles_by_hour(data.silver_trips).collect()}
    seconds = {}
    for r in data.silver_trips.select("trip_hour", "trip_seconds").collect():
        seconds.setdefault(r.trip_hour, []).append(r.trip_seconds)
    for hour, values in seconds.items():
        values.sort()
        n, row = len(values), got[hour]
        assert row.trips == n and row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            low = sum(1 for x in values if x < v)
            high = sum(1 for x in values if x <= v)
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_duration_regression_matches_numpy(spark, data):
    got = {r.term: r for r in analytics.trip_duration_regression(spark, data.silver_trips, data.silver_weather)
           .collect()}
    rows = (data.trips_with_weather.where("trip_miles IS NOT NULL AND precipitation IS NOT NULL AND "
                                          "temperature IS NOT NULL")
            .select("trip_seconds", "trip_miles", "precipitation", "temperature", "trip_hour").collect())
    x = np.array([[1.0, r.trip_miles, r.precipitation, r.temperature,
                   1.0 if r.trip_hour in analytics.RUSH_HOURS else 0.0] for r in rows])
    y = np.array([float(r.trip_seconds) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    for term, b in zip(["intercept", "trip_miles", "precipitation", "temperature", "rush"], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term].rows == len(rows)


def test_demand_regression_and_r_squared(spark, data):
    got = {r.term: r for r in analytics.daily_demand_regression(spark, data.daily).collect()}
    rows = data.daily.where("temperature IS NOT NULL AND precipitation IS NOT NULL") \
        .select("trip_date", "total_trips", "temperature", "precipitation").collect()
    x = np.array([[1.0, r.temperature, r.precipitation, 1.0 if r.trip_date.isoweekday() in (6, 7) else 0.0]
                  for r in rows])
    y = np.array([float(r.total_trips) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    residual = y - x @ beta
    r2 = 1 - residual @ residual / ((y - y.mean()) @ (y - y.mean()))
    for term, b in zip(["intercept", "temperature", "precipitation", "weekend"], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term].r_squared == pytest.approx(r2, rel=1e-6) and got[term].days == len(rows)


def test_singular_design_gives_null_coefficients(spark):
    df = spark.createDataFrame([(1.0, 2.0, 2.0), (2.0, 2.0, 3.0), (3.0, 2.0, 4.0)], "y double, a double, b double")
    out = stats.least_squares(spark, df, ["a"], "y", ["intercept", "a"], "rows").collect()
    assert all(r.coefficient is None for r in out) and out[0].rows == 3


def test_correlation_matches_numpy_and_is_symmetric(data):
    got = {(r.weather_measure, r.trip_measure): r for r in analytics.weather_trip_correlation(data.daily).collect()}
    daily = data.daily.collect()
    for (w, t), row in got.items():
        pairs = [(getattr(r, w), getattr(r, t)) for r in daily if getattr(r, w) is not None]
        xs, ys = np.array([p[0] for p in pairs]), np.array([float(p[1]) for p in pairs])
        assert row.days == len(pairs)
        assert row.correlation == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-9)
        assert row.correlation == pytest.approx(np.corrcoef(ys, xs)[0, 1], rel=1e-9)
        assert -1.0 <= row.correlation <= 1.0


def test_regression_survives_one_absurd_value(spark):
    # made-up trips: y = 3 + 2 a - b, one a is a million
    rows = [(float(a), float(a * a % 7), 3 + 2.0 * a - a * a % 7) for a in [*range(50), 1_000_000]]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    result = stats.least_squares(spark, df, ["a", "b"], "y", ["intercept", "a", "b"], "n").collect()
    assert [r.coefficient for r in result] == pytest.approx([3, 2, -1], abs=1e-3)
    singular = stats.least_squares(spark, df.withColumn("b", F.col("a") * 2), ["a", "b"], "y", ["i", "a", "b"], "n")
    assert all(r.coefficient is None for r in singular.collect())


def test_fare_per_mile_without_any_fare(spark, data):
    free = data.silver_trips.withColumns({"fare": F.lit(0.0), "tips": F.lit(0.0)})
    rows = analytics.fare_per_mile_by_weather(free, data.silver_weather, data.window).collect()
    assert rows and all(r.tip_share is None for r in rows)
