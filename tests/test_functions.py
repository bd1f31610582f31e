"""Thresholds, zeros and NULLs of every scalar function."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.operators import weather


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_calendar_parts_sunday_is_one(spark):
    rows = [(dt.datetime(2023, 12, 31, 23, 59, 59),), (dt.datetime(2023, 6, 3, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    d, h, w = fx.calendar_parts(F.col("ts"))
    got = df.select(d.alias("d"), h.alias("h"), w.alias("w")).collect()
    assert [(r.d, r.h, r.w) for r in got] == [(dt.date(2023, 12, 31), 23, 1), (dt.date(2023, 6, 3), 0, 7)]


def test_speed_is_null_without_positive_seconds(spark):
    rows = [(2.0, 600), (1.0, 0), (1.0, None), (0.0, 300), (1.0, 7)]
    got = _values(spark, rows, "m double, s long", fx.speed_mph(F.col("m"), F.col("s")))
    assert got[0] == pytest.approx(12.0) and got[1] is None and got[2] is None and got[3] == 0.0
    # a double divisor, not a decimal one: 1 mile in 7 s is 514.2857... mph
    assert got[4] == pytest.approx(3600 / 7, rel=1e-12)


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), (" 7 ", 7.0), ("-3.25", -3.25), ("9999.9", 9999.9), ("1e2", 100.0),
    ("n/a", None), ("n.a.", None), ("", None), (None, None), ("NaN", None), ("inf", None), ("1.5d", None),
])
def test_safe_double_reads_decimal_text_only(spark, text, expected):
    assert _values(spark, [(text,)], "t string", fx.safe_double(F.col("t"))) == [expected]


def test_safe_double_can_drop_missing_codes(spark):
    got = _values(spark, [("9999.9",), ("12.0",)], "t string", fx.safe_double(F.col("t"), [9999.9, 999.9]))
    assert got == [None, 12.0]


def test_round_measure_rounds_the_binary_value_half_even(spark):
    # 0.25 in = 6.35 mm, stored as 6.3499...: rounds down, as Python's round does
    got = _values(spark, [(6.35,), (0.05,), (2.25,), (-0.04,), (1234.56,), (0.0,)], "x double",
                  fx.round_measure(F.col("x")))
    assert got == [round(6.35, 1), round(0.05, 1), round(2.25, 1), round(-0.04, 1), 1234.6, 0.0]
    assert _values(spark, [(0.0,), (0.04,)], "x double", fx.round_measure(F.col("x"), zero_is_null=True)) \
        == [None, 0.0]


# Hand-worked conversions: (°F, inches, knots) -> (°C, mm, m/s, condition, category, temperature band)
CONVERSIONS = [
    (68.0, 0.0, 10.0, 20.0, 0.0, 5.1, "Clear", "Clear", "Warm"),
    (50.0, 0.25, 25.0, 10.0, 6.3, 12.8, "Rain", "Rainy", "Cool"),
    (86.0, 0.19, 5.0, 30.0, 4.8, 2.6, "Drizzle", "Rainy", "Hot"),
    (41.0, 0.001, 5.0, 5.0, 0.0, 2.6, "Drizzle", "Rainy", "Cold"),
    (23.0, None, None, -5.0, 0.0, None, "Cold", "Other", "Freezing"),
    (32.0, 0.0, 0.0, None, 0.0, None, "Clear", "Clear", "Hot"),
    (0.0, 0.0, 10.0, None, 0.0, 5.1, "Clear", "Clear", "Hot"),
]


def test_station_conversions_and_categories(spark):
    rows = [(dt.date(2023, 6, 1 + i), f, p, w) for i, (f, p, w, *_rest) in enumerate(CONVERSIONS)]
    aggregates = spark.createDataFrame(rows, "date date, avg_temp double, total_precipitation double, "
                                             "avg_wind_speed double")
    records = weather.normalize_weather(aggregates).orderBy("date")
    out = records.select("temperature", "precipitation", "wind_speed", "weather_condition",
                         fx.weather_category(F.col("weather_condition")).alias("wc"),
                         fx.temperature_category(F.col("temperature")).alias("tc"), "humidity").collect()
    for row, case in zip(out, CONVERSIONS):
        assert (row.temperature, row.precipitation, row.wind_speed, row.weather_condition, row.wc, row.tc) \
            == tuple(case[3:]), case
        assert row.humidity is None


@pytest.mark.parametrize("condition,category", [
    ("Rain", "Rainy"), ("Drizzle", "Rainy"), ("Thunderstorm", "Rainy"), ("Snow", "Snowy"), ("Sleet", "Snowy"),
    ("Clear", "Clear"), ("Sun", "Clear"), ("Clouds", "Cloudy"), ("Mist", "Cloudy"), ("Fog", "Cloudy"),
    ("Cold", "Other"), ("rain", "Other"), (" Clear", "Other"), ("Rain, Overcast", "Other"), (None, "Other"),
])
def test_weather_category_is_exact(spark, condition, category):
    assert _values(spark, [(condition,)], "c string", fx.weather_category(F.col("c"))) == [category]


@pytest.mark.parametrize("celsius,band", [
    (-0.1, "Freezing"), (0.0, "Cold"), (9.9, "Cold"), (10.0, "Cool"), (19.9, "Cool"), (20.0, "Warm"),
    (29.9, "Warm"), (30.0, "Hot"), (None, "Hot"),
])
def test_temperature_category_bands(spark, celsius, band):
    assert _values(spark, [(celsius,)], "t double", fx.temperature_category(F.col("t"))) == [band]


@pytest.mark.parametrize("mm,plain,ranged,status", [
    (0.0, "Sin lluvia", "Sin lluvia", "Sin lluvia"),
    (0.1, "Lluvia ligera", "Lluvia ligera (<5mm)", "Con lluvia"),
    (5.0, "Lluvia moderada", "Lluvia moderada (5-15mm)", "Con lluvia"),
    (15.0, "Lluvia intensa", "Lluvia intensa (>15mm)", "Con lluvia"),
    (None, "Lluvia intensa", "Lluvia intensa (>15mm)", "Sin lluvia"),
])
def test_rain_labels(spark, mm, plain, ranged, status):
    df = spark.createDataFrame([(mm,)], "p double")
    row = df.select(fx.rain_category(F.col("p")).alias("a"), fx.rain_category(F.col("p"), True).alias("b"),
                    fx.rain_status(F.col("p")).alias("c")).first()
    assert (row.a, row.b, row.c) == (plain, ranged, status)


def test_day_names_sunday_first(spark):
    days = [dt.date(2023, 12, 31) + dt.timedelta(days=i) for i in range(7)]
    got = _values(spark, [(d,) for d in days], "d date", fx.day_name(F.col("d")))
    assert got == ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]


def test_date_spine_inclusive_and_reversed(spark):
    spine = fx.date_spine(spark, dt.date(2023, 6, 1), dt.date(2023, 6, 3))
    assert [r.date for r in spine.orderBy("date").collect()] == [dt.date(2023, 6, d) for d in (1, 2, 3)]
    assert fx.date_spine(spark, dt.date(2023, 6, 3), dt.date(2023, 6, 1)).isEmpty()


def test_target_date_defaults_to_yesterday_utc():
    now = dt.datetime(2024, 3, 1, 0, 30, tzinfo=dt.timezone.utc)
    assert fx.target_date(None, now) == dt.date(2024, 2, 29)
    assert fx.target_date("2023-07-04") == dt.date(2023, 7, 4)


def test_round_measure_equals_python_round_on_random_values(spark):
    rng = random.Random(11)
    values = [rng.uniform(-60, 60) for _ in range(2000)] + [rng.uniform(0, 3000) for _ in range(2000)]
    values += [k / 20 for k in range(-400, 400)]                      # many exact .x5 cases
    values += [(k * 7 - 32) * 5 / 9 for k in range(0, 120)] + [k * 0.514 for k in range(0, 60)]
    values += [k * 25.4 / 100 for k in range(0, 300)] + [float("inf"), float("-inf"), 1e300]
    got = _values(spark, [(v,) for v in values], "x double", fx.round_measure(F.col("x")))
    assert got == [round(v, 1) for v in values]
