"""Scheduled runs and table builds are safe to repeat, and exports round-trip."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import quality
from skyfare.plans import loads
from skyfare.session import new_workspace
from skyfare.sources.export import export_parquet, external_table
from skyfare.sources.layers import Layers, read_table
from skyfare.sources.tables import SourceTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def fresh(spark, small_dir):
    sources = SourceTables(spark, small_dir)
    layers = Layers(new_workspace(spark, "test-runs"))
    loads.seed_raw_weather(spark, sources, layers)
    return sources, layers


def test_first_load_raises_on_failed_checks_and_keeps_tables(spark, fresh):
    sources, layers = fresh
    with pytest.raises(quality.QualityCheckFailed, match="unique_key not_null"):
        loads.historical_load(spark, sources, layers)
    assert spark.read.parquet(layers.daily_summary).count() > 0


def test_rerun_of_first_load_changes_nothing(spark, fresh):
    sources, layers = fresh
    first = loads.historical_load(spark, sources, layers, fail_on_violation=False)
    gold, trips = _rows(first.daily), loads.read_raw_trips(spark, layers).count()
    weather_rows = spark.read.parquet(layers.raw_weather).count()
    again = loads.historical_load(spark, sources, layers, fail_on_violation=False)
    assert not again.trips_loaded and again.backfill.rows.isEmpty()
    assert loads.read_raw_trips(spark, layers).count() == trips
    assert spark.read.parquet(layers.raw_weather).count() == weather_rows
    assert _rows(again.daily) == gold


def test_daily_refresh_twice_adds_the_day_once(spark, fresh):
    sources, layers = fresh
    loads.load_raw_trips(spark, sources, layers)
    before = spark.read.parquet(layers.raw_weather).count()
    loads.daily_refresh(spark, sources, layers, "2023-12-31", fail_on_violation=False)
    loads.daily_refresh(spark, sources, layers, "2023-12-31", fail_on_violation=False)
    stored = spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather)
    assert stored.count() == before + 1
    assert stored.where(F.col("date") == "2023-12-31").count() == 1


def test_refresh_outside_the_window_changes_raw_weather_only(spark, fresh):
    sources, layers = fresh
    loads.load_raw_trips(spark, sources, layers)
    loads.build_silver(spark, layers)
    silver_before = _rows(spark.read.parquet(layers.silver_weather))
    stored = spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather).count()
    loads.daily_refresh(spark, sources, layers, "2024-01-19", fail_on_violation=False)
    assert spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather).count() == stored + 1
    assert _rows(spark.read.parquet(layers.silver_weather)) == silver_before


def test_export_round_trip_and_empty_source(spark, small_dir):
    sources = SourceTables(spark, small_dir)
    root = new_workspace(spark, "test-export")
    export_parquet(sources.trip_records(), f"{root}/full")
    back = spark.read.schema(schemas.TRIP_RECORDS).parquet(f"{root}/full")
    assert back.exceptAll(sources.trip_records()).isEmpty() and sources.trip_records().exceptAll(back).isEmpty()
    export_parquet(sources.trip_records().limit(0), f"{root}/empty")
    empty = spark.read.parquet(f"{root}/empty")
    assert empty.isEmpty() and empty.schema == back.schema
    first = external_table(spark, "test_export_table", f"{root}/full")
    second = external_table(spark, "test_export_table", f"{root}/empty")
    assert second.count() == first.count() > 0


def test_reports_from_the_store_equal_reports_from_the_sources(spark, fresh, small_dir):
    from skyfare.plans import dashboard
    from skyfare.plans.data import StoredLayers, TripWeatherData
    sources, layers = fresh
    loads.load_raw_trips(spark, sources, layers)
    loads.build_silver(spark, layers)
    loads.build_gold(spark, layers)
    stored, computed = StoredLayers(spark, layers), TripWeatherData(spark, small_dir)
    def comparable(df):
        # sums of doubles depend on the order rows are added in, so compare them rounded
        return _rows(df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]))

    for name, report in dashboard.STORED_REPORTS.items():
        got, want = report(stored), report(computed)
        assert got.columns == want.columns, name
        assert comparable(got) == comparable(want), name


def test_guard_raises_on_an_unreadable_table_instead_of_loading(spark):
    root = new_workspace(spark, "test-guard")
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(os.path.join(local, "raw", "trips"))
    # made-up corrupt file standing in for a damaged table
    with open(os.path.join(local, "raw", "trips", "part-00000.parquet"), "wb") as out:
        out.write(b"not a parquet file")
    assert read_table(spark, f"{root}/missing", schemas.RAW_TRIPS) is None
    table = read_table(spark, f"{root}/raw/trips", schemas.RAW_TRIPS)
    with pytest.raises((PySparkException, Py4JJavaError)):
        quality.needs_load(table)


def test_command_line_report_and_failed_checks(small_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    report = subprocess.run([sys.executable, "-m", "skyfare", "report", "dashboard_kpis", "--data", small_dir],
                            cwd=repo, capture_output=True, text=True, timeout=600)
    assert report.returncode == 0 and "total_days" in report.stdout
    store = tempfile.mkdtemp(prefix="skyfare-cli-")
    load = subprocess.run([sys.executable, "-m", "skyfare", "historical-load", "--data", small_dir,
                           "--store", store], cwd=repo, capture_output=True, text=True, timeout=900)
    assert load.returncode == 1 and "unique_key not_null" in load.stderr
    stored = subprocess.run([sys.executable, "-m", "skyfare", "report", "daily_overview", "--store", store],
                            cwd=repo, capture_output=True, text=True, timeout=600)
    assert stored.returncode == 0 and "avg_duration_minutes" in stored.stdout


def test_days_backfilled_after_the_gold_build_are_stale(spark, fresh):
    from skyfare.plans import ingest
    sources, layers = fresh
    loads.load_raw_trips(spark, sources, layers)
    loads.build_silver(spark, layers)
    loads.build_daily_summary(spark, layers)
    assert loads.stale_gold_days(spark, layers).isEmpty()
    added = {r.date for r in ingest.backfill_weather(spark, sources, layers).rows.collect()}
    gold_days = {r.trip_date for r in spark.read.parquet(layers.daily_summary).collect()}
    stale = loads.stale_gold_days(spark, layers).collect()
    assert {r.trip_date for r in stale} == added & gold_days and stale
    assert all(r.weather_loaded_at > r.gold_built_at for r in stale)
    loads.build_daily_summary(spark, layers)
    assert loads.stale_gold_days(spark, layers).isEmpty()
