"""Laws that hold on the test tables, and data checks that catch planted faults."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import quality, raw, silver
from skyfare.plans.data import TripWeatherData


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return TripWeatherData(spark, medium_dir)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_ignores_input_order(data):
    raw_trips = data.raw_trips
    shuffled = raw_trips.orderBy(F.rand(7)).repartition(5)
    reversed_order = raw_trips.orderBy(F.desc("unique_key"), F.asc("trip_seconds")).coalesce(1)
    expected = _rows(silver.silver_trips(raw_trips))
    assert _rows(silver.silver_trips(shuffled)) == expected
    assert _rows(silver.silver_trips(reversed_order)) == expected


def test_one_silver_row_per_key_and_one_null_key(data):
    trips = data.silver_trips
    assert trips.groupBy("unique_key").count().where("count > 1").isEmpty()
    assert trips.where(F.col("unique_key").isNull()).count() == 1


def test_trip_counts_are_kept_through_the_layers(data):
    silver_count = data.silver_trips.count()
    assert data.trips_with_weather.count() == silver_count
    assert data.daily.agg(F.sum("total_trips")).first()[0] == silver_count
    per_day = data.hourly.groupBy("trip_date").agg(F.sum("total_trips").alias("n"))
    mismatched = per_day.join(data.daily, "trip_date").where(F.col("n") != F.col("total_trips"))
    assert mismatched.isEmpty()


def test_rejection_reasons_add_up(data):
    counts = {r.reason: r.rows for r in raw.trip_rejection_counts(data.source.trip_records()).collect()}
    assert sum(counts.values()) == data.source.trip_records().count()
    assert counts["loaded"] == data.raw_trips.count()


def test_no_payment_column_after_raw(spark, data):
    from skyfare.operators import reports
    audit = {r.table_name: r for r in quality.restricted_column_audit(spark, {
        "raw_trips": data.raw_trips, "silver_trips": data.silver_trips, "silver_weather": data.silver_weather,
        "daily_summary": data.daily, "hourly_analysis": data.hourly,
        "dashboard_view": reports.dashboard_view(data.overview)}).collect()}
    assert audit["raw_trips"].has_payment_type and not audit["raw_trips"].violation
    assert not any(r.violation for r in audit.values())
    planted = data.silver_trips.withColumn("Payment_Type", F.lit("Cash"))
    flagged = quality.restricted_column_audit(spark, {"silver_trips": planted}).first()
    assert flagged.violation


def test_checks_report_the_surviving_null_key(spark, data):
    report = {(r.table_name, r.column_name, r.check_name): r for r in quality.run_checks({
        "silver_trips": data.silver_trips, "silver_weather": data.silver_weather,
        "daily_summary": data.daily}).collect()}
    assert len(report) == 7
    assert not report[("silver_trips", "unique_key", "not_null")].passed
    assert report[("silver_trips", "unique_key", "unique")].passed
    assert report[("silver_weather", "date", "unique")].passed


def test_checks_catch_planted_duplicates(spark, data):
    doubled = data.silver_weather.unionByName(data.silver_weather.limit(2))
    report = quality.run_checks({"silver_trips": data.silver_trips, "silver_weather": doubled,
                                 "daily_summary": data.daily})
    failed = {(r.table_name, r.check_name): r.failures for r in quality.failed_checks(report)}
    assert failed[("silver_weather", "unique")] == 2


def test_accepted_values_find_planted_category(spark, data):
    assert quality.accepted_category_values(data.silver_weather).isEmpty()
    planted = data.silver_weather.withColumn(
        "weather_category", F.when(F.col("date") == dt.date(2023, 6, 5), "rainy").otherwise(F.col("weather_category")))
    found = quality.accepted_category_values(planted).collect()
    assert [(r.column_name, r.value, r.rows) for r in found] == [("weather_category", "rainy", 1)]


def test_load_guard(spark):
    assert quality.needs_load(None)
    assert quality.needs_load(spark.createDataFrame([], schemas.RAW_TRIPS))


def test_duplicate_keys_count_versions(spark):
    # made-up source rows: key k1 twice identical, k2 in two versions, a NULL key twice
    base = {c.name: None for c in schemas.TRIP_RECORDS.fields}
    def row(**kw):
        values = dict(base, **kw)
        return tuple(values[c.name] for c in schemas.TRIP_RECORDS.fields)
    rows = [row(unique_key="k1", trip_miles=float("nan")), row(unique_key="k1", trip_miles=float("nan")),
            row(unique_key="k2", fare=1.0), row(unique_key="k2", fare=2.0), row(unique_key="k3"),
            row(unique_key=None), row(unique_key=None)]
    got = {r.unique_key: (r.occurrences, r.versions)
           for r in raw.duplicate_trip_keys(spark.createDataFrame(rows, schemas.TRIP_RECORDS)).collect()}
    assert got == {"k1": (2, 1), "k2": (2, 2)}


def test_dedup_matches_a_brute_force_choice(spark):
    # made-up raw rows with many ties: few keys (one NULL), few starts, NULLs in tie-break columns
    rng = random.Random(5)
    starts = [dt.datetime(2023, 6, 1, h) for h in (8, 9)]
    tie_break = [c for c in schemas.RAW_TRIP_COLUMNS
                 if c not in ("unique_key", "trip_start_timestamp", "payment_type")]

    def value(field):
        if rng.random() < 0.3:
            return None
        kind = field.dataType.simpleString()
        if kind == "string":
            return rng.choice(["a", "b", "B", " a"])
        if kind == "bigint":
            return rng.randint(0, 2)
        if kind == "double":
            return rng.choice([0.0, 0.5, 1.0, -1.0])
        if kind == "timestamp":
            return rng.choice(starts)
        return dt.date(2023, 6, 1)

    rows = []
    for _ in range(400):
        row = {f.name: value(f) for f in schemas.RAW_TRIPS.fields}
        row["unique_key"] = rng.choice(["k1", "k2", "k3", None])
        row["trip_start_timestamp"] = rng.choice(starts)
        rows.append(tuple(row[f.name] for f in schemas.RAW_TRIPS.fields))
    df = spark.createDataFrame(rows, schemas.RAW_TRIPS)
    names = [f.name for f in schemas.RAW_TRIPS.fields]

    def order(r):
        rec = dict(zip(names, r))
        return (-rec["trip_start_timestamp"].timestamp(),) + tuple((rec[c] is None, rec[c]) for c in tie_break)

    expected = {}
    for r in sorted(rows, key=order):
        expected.setdefault(r[0], r)
    got = {r.unique_key: tuple(r) for r in silver.dedup_trips(df).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        keep = [names.index(c) for c in names if c != "payment_type"]
        assert [row[i] for i in keep] == [expected[key][i] for i in keep], key
