"""Physical plans: filters reach the scan, the weather join is broadcast, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from skyfare.operators import weather
from skyfare.plans import analysis, dashboard
from skyfare.plans.data import TripWeatherData


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return TripWeatherData(spark, small_dir)


def test_trip_window_and_rules_are_pushed_to_the_scan(data):
    plan = plan_text(data.raw_trips)
    assert "GreaterThanOrEqual(trip_start_timestamp" in plan
    assert "LessThan(trip_start_timestamp" in plan
    assert "IsNotNull(trip_seconds)" in plan and "GreaterThan(trip_seconds,0)" in plan


def test_reports_read_only_needed_source_columns(data):
    plan = plan_text(dashboard.weather_category_summary(data.spark, data.source.data_dir))
    weather_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "ingestion_timestamp" in line]
    assert weather_scan and all("weather_condition" in line for line in weather_scan)
    assert "pickup_centroid_location" not in plan and "dropoff_centroid_location" not in plan


def test_weather_is_broadcast_to_day_aggregates(data):
    plan = plan_text(data.daily)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_trip_dedup_keeps_top_row_before_the_shuffle(data):
    plan = plan_text(data.silver_trips)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [dashboard.daily_overview, dashboard.hour_weather_summary,
                                 analysis.duration_quartiles_by_weather, analysis.top_pickup_areas_by_weather,
                                 analysis.trip_weighted_rain_duration])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_station_and_shard_filters_reach_the_scan(data):
    plan = plan_text(weather.station_day_aggregates(data.source.station_readings()))
    assert "EqualTo(wban,94846)" in plan and "EqualTo(year,2023)" in plan
