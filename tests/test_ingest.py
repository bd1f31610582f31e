"""Weather ingestion behaviour: reruns, reversed ranges, missing tables, failures and schema checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.config import AnalysisWindow
from skyfare.operators import weather
from skyfare.plans import ingest, loads
from skyfare.session import new_workspace
from skyfare.sources.layers import Layers
from skyfare.sources.tables import SourceTables


@pytest.fixture()
def store(spark, medium_dir):
    sources = SourceTables(spark, medium_dir)
    layers = Layers(new_workspace(spark, "test-ingest"))
    loads.seed_raw_weather(spark, sources, layers)
    return sources, layers


def _stored(spark, layers):
    return spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather)


def test_second_backfill_adds_nothing(spark, store):
    sources, layers = store
    before = _stored(spark, layers).count()
    first = ingest.backfill_weather(spark, sources, layers)
    added = first.rows.count()
    assert added > 0 and _stored(spark, layers).count() == before + added
    report = first.report.first()
    assert report.inserted_days == added
    assert report.total_days == 214 == report.inserted_days + report.skipped_days + report.failed_days
    second = ingest.backfill_weather(spark, sources, layers)
    assert second.rows.isEmpty() and _stored(spark, layers).count() == before + added
    again = second.report.first()
    assert again.inserted_days == 0 and again.skipped_days == report.skipped_days + added


def test_stored_rows_are_never_touched(spark, store):
    sources, layers = store
    seeded = sorted(map(tuple, sources.weather_loaded().collect()), key=repr)
    ingest.backfill_weather(spark, sources, layers)
    kept = _stored(spark, layers).join(sources.weather_loaded().select("date").distinct(), "date", "left_semi")
    assert sorted(map(tuple, kept.collect()), key=repr) == seeded


def test_reversed_range_appends_nothing(spark, store):
    sources, layers = store
    window = AnalysisWindow(dt.date(2023, 12, 31), dt.date(2023, 6, 1))
    result = ingest.backfill_weather(spark, sources, layers, window)
    assert result.rows.isEmpty()
    assert tuple(result.report.first()) == (0, 0, 0, 0)


def test_missing_table_means_every_date_is_missing(spark):
    window = AnalysisWindow(dt.date(2023, 6, 1), dt.date(2023, 6, 30))
    assert weather.missing_dates(spark, None, window).count() == 30


def test_missing_dates_and_stored_dates_partition_the_range(spark, medium_dir):
    stored = SourceTables(spark, medium_dir).weather_loaded()
    window = AnalysisWindow(dt.date(2023, 5, 20), dt.date(2023, 10, 10))
    missing = {r.date for r in weather.missing_dates(spark, stored, window).collect()}
    have = {r.date for r in stored.where(F.col("date").between(window.start, window.end)).select("date").collect()}
    assert not missing & have and len(missing | have) == window.days


def test_one_day_load_fails_without_a_source(spark, store):
    sources, layers = store
    with pytest.raises(RuntimeError, match="no weather record"):
        ingest.ingest_weather_day(spark, sources, layers, "2030-01-01")


def test_one_day_load_of_a_stored_day_adds_nothing(spark, store):
    sources, layers = store
    stored_day = sources.weather_loaded().agg(F.min("date")).first()[0]
    before = _stored(spark, layers).count()
    assert ingest.ingest_weather_day(spark, sources, layers, stored_day.isoformat()).isEmpty()
    assert _stored(spark, layers).count() == before


def test_one_day_load_appends_once(spark, store):
    sources, layers = store
    first = ingest.ingest_weather_day(spark, sources, layers, "2023-12-31")
    assert first.count() == 1
    assert ingest.ingest_weather_day(spark, sources, layers, "2023-12-31").isEmpty()


def test_append_refuses_null_required_values_and_wrong_types(spark):
    # made-up rows for the check: one has no date
    good = (dt.date(2023, 6, 1), 1.0, None, 2.0, 0.0, "Clear", dt.datetime(2024, 1, 1))
    rows = spark.createDataFrame([good, (None,) + good[1:]],
                                 "date date, temperature double, humidity bigint, wind_speed double, "
                                 "precipitation double, weather_condition string, ingestion_timestamp timestamp")
    listed = weather.rejected_weather_rows(rows).collect()
    assert [r.reason for r in listed] == ["null_date"]
    with pytest.raises(ValueError, match="NULL"):
        weather.enforce_raw_weather(rows)
    with pytest.raises(ValueError, match="wrong or missing"):
        weather.enforce_raw_weather(rows.withColumn("humidity", F.col("humidity").cast("double")))


def test_fallback_never_replaces_a_station_record(spark, medium_dir):
    sources = SourceTables(spark, medium_dir)
    records = weather.weather_records(sources.station_readings(), sources.forecast_payloads())
    primary = {r.date for r in weather.station_day_aggregates(sources.station_readings()).collect()}
    by_source = {r.date: r.source for r in records.collect()}
    assert all(by_source[d] == "primary" for d in primary)
    assert records.count() == len(by_source)


def test_payload_precip_absent_is_zero_but_null_stays_null(spark):
    # made-up fallback responses for the test
    rows = [
        (1, dt.date(2023, 7, 1), dt.datetime(2023, 7, 2), 200, '{"days":[{"tempmax":20.5,"conditions":"Rain"}]}'),
        (2, dt.date(2023, 7, 2), dt.datetime(2023, 7, 3), 200, '{"days":[{"tempmax":1,"precip":null}]}'),
        (3, dt.date(2023, 7, 3), dt.datetime(2023, 7, 4), 200, '{"days":[]}'),
        (4, dt.date(2023, 7, 4), dt.datetime(2023, 7, 5), 200, '{"days":[{"tempmax"'),
        (5, dt.date(2023, 7, 5), dt.datetime(2023, 7, 6), 200, None),
        (6, dt.date(2023, 7, 6), dt.datetime(2023, 7, 7), 200, '{"days":[{"humidity":65.5,"precip":2.5}]}'),
        (7, dt.date(2023, 7, 6), dt.datetime(2023, 7, 7), 500, '{"days":[{"humidity":1.0}]}'),
        (8, dt.date(2023, 7, 7), dt.datetime(2023, 7, 8), 200, '{"days":[{"humidity":1.0}]}'),
        (9, dt.date(2023, 7, 7), dt.datetime(2023, 7, 9), 200, 'broken'),
        (10, dt.date(2023, 7, 8), dt.datetime(2023, 7, 9), 200, '{"days":[{"tempmax":3.0}]} trailing'),
        (11, dt.date(2023, 7, 9), dt.datetime(2023, 7, 9), 200, '{"days":[{"tempmax":3.0}]},{"days":[]}'),
    ]
    payloads = spark.createDataFrame(rows, schemas.FORECAST_PAYLOADS)
    got = {r.date.day: r for r in weather.parse_weather_payloads(payloads).collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[1].precipitation == 0.0 and got[1].temperature == 20.5 and got[1].weather_condition == "Rain"
    assert got[2].precipitation is None and got[2].temperature == 1.0
    assert got[6].humidity == 66 and got[6].precipitation == 2.5


def test_enforce_schema_checks_required_columns_of_any_table(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType(), False), T.StructField("v", T.StringType())])
    ok = spark.createDataFrame([("a", 1), (None, 2)], "v string, k long")
    assert weather.enforce_schema(ok, schema).columns == ["k", "v"]
    with pytest.raises(ValueError, match=r"NULL in required column\(s\) \['k'\]"):
        weather.enforce_schema(spark.createDataFrame([(None, "a")], "k long, v string"), schema)
    with pytest.raises(ValueError, match="wrong or missing"):
        weather.enforce_schema(spark.createDataFrame([(1,)], "k long"), schema)


def test_raw_tables_are_declared_empty_and_typed(spark):
    layers = Layers(new_workspace(spark, "test-declare"))
    loads.create_raw_tables(spark, layers)
    loads.create_raw_tables(spark, layers)
    trips = spark.read.schema(schemas.RAW_TRIPS).parquet(layers.raw_trips)
    weather_rows = spark.read.parquet(layers.raw_weather)
    assert trips.isEmpty() and weather_rows.isEmpty()
    assert [f.dataType for f in weather_rows.schema.fields] == [f.dataType for f in schemas.RAW_WEATHER.fields]


def test_station_day_filter_keeps_one_station_and_present_temperatures(spark, medium_dir):
    readings = SourceTables(spark, medium_dir).station_readings()
    kept = weather.filter_station_days(readings)
    assert kept.where((F.col("wban") != "94846") | F.col("temp").isNull()).isEmpty()
    assert kept.where(~F.col("date").between("2023-06-01", "2023-12-31")).isEmpty()
    assert kept.count() == readings.where((F.col("wban") == "94846") & F.col("temp").isNotNull()
                                          & F.col("date").between("2023-06-01", "2023-12-31")).count()
