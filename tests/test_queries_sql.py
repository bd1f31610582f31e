"""Every job with reference SQL gives the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from skyfare.operators import analytics, backup_station, comparisons, corrected_weather, fare_errors, fleet, quality, raw, reconcile, reports, shifts, weather
from skyfare.plans import analysis, dashboard, runs, streams
from skyfare.streaming import trips as stream_sql

# (job, reference SQL, whether row order is part of the result)
PAIRS = {
    "load_raw_trips": (runs.load_raw_trips, raw.LOAD_RAW_TRIPS_SQL, False),
    "raw_trips_view": (dashboard.raw_trips_view, raw.RAW_TRIPS_VIEW_SQL, False),
    "trip_rejection_counts": (dashboard.trip_rejection_counts, raw.TRIP_REJECTION_COUNTS_SQL, False),
    "duplicate_trip_keys": (dashboard.duplicate_trip_keys, raw.DUPLICATE_TRIP_KEYS_SQL, False),
    "load_audit": (runs.load_audit, raw.LOAD_AUDIT_SQL, False),
    "trip_load_guard": (runs.trip_load_guard, raw.TRIP_LOAD_GUARD_SQL, False),
    "export_trip_source": (runs.export_trip_source, raw.EXPORT_TRIP_SOURCE_SQL, False),
    "build_silver_trips": (runs.build_silver_trips, reports.BUILD_SILVER_TRIPS_SQL, False),
    "build_silver_weather": (runs.build_silver_weather, reports.BUILD_SILVER_WEATHER_SQL, False),
    "trips_with_weather": (dashboard.trips_with_weather, reports.TRIPS_WITH_WEATHER_FULL_SQL, False),
    "build_daily_summary": (runs.build_daily_summary, reports.BUILD_DAILY_SUMMARY_SQL, False),
    "build_hourly_analysis": (runs.build_hourly_analysis, reports.BUILD_HOURLY_ANALYSIS_SQL, False),
    "daily_overview": (dashboard.daily_overview, reports.DAILY_OVERVIEW_SQL, True),
    "weather_category_summary": (dashboard.weather_category_summary, reports.WEATHER_CATEGORY_SUMMARY_SQL, False),
    "busiest_days": (dashboard.busiest_days, reports.BUSIEST_DAYS_SQL, True),
    "hour_weather_summary": (dashboard.hour_weather_summary, reports.HOUR_WEATHER_SUMMARY_SQL, True),
    "precipitation_impact": (dashboard.precipitation_impact, reports.PRECIPITATION_IMPACT_SQL, False),
    "temperature_category_summary": (dashboard.temperature_category_summary,
                                     reports.TEMPERATURE_CATEGORY_SUMMARY_SQL, False),
    "daily_time_series": (dashboard.daily_time_series, reports.DAILY_TIME_SERIES_SQL, True),
    "rainy_vs_dry": (dashboard.rainy_vs_dry, reports.RAINY_VS_DRY_SQL, False),
    "day_of_week_summary": (dashboard.day_of_week_summary, reports.DAY_OF_WEEK_SUMMARY_SQL, True),
    "dashboard_kpis": (dashboard.dashboard_kpis, reports.DASHBOARD_KPIS_SQL, False),
    "publish_dashboard_view": (dashboard.publish_dashboard_view, reports.DASHBOARD_VIEW_SQL, True),
    "run_quality_checks": (runs.run_quality_checks, reports.RUN_QUALITY_CHECKS_SQL, False),
    "accepted_category_values": (runs.accepted_category_values, reports.ACCEPTED_CATEGORY_VALUES_SQL, False),
    "restricted_column_audit": (runs.restricted_column_audit, quality.RESTRICTED_COLUMN_AUDIT_SQL, False),
    "station_day_aggregates": (runs.station_day_aggregates, weather.STATION_DAY_AGGREGATES_SQL, False),
    "missing_weather_dates": (runs.missing_weather_dates, weather.MISSING_WEATHER_DATES_SQL, False),
    "backfill_report": (runs.backfill_report, weather.BACKFILL_REPORT_SQL, False),
    "weather_coverage": (runs.weather_coverage, weather.WEATHER_COVERAGE_SQL, False),
    "validate_weather_rows": (runs.validate_weather_rows, weather.VALIDATE_WEATHER_ROWS_SQL, False),
    "weather_trip_correlation": (analysis.weather_trip_correlation, analytics.WEATHER_TRIP_CORRELATION_SQL, False),
    "trip_weighted_rain_duration": (analysis.trip_weighted_rain_duration,
                                    analytics.TRIP_WEIGHTED_RAIN_DURATION_SQL, False),
    "hourly_demand_profile": (analysis.hourly_demand_profile, analytics.HOURLY_DEMAND_PROFILE_SQL, False),
    "community_area_flows": (analysis.community_area_flows, analytics.COMMUNITY_AREA_FLOWS_SQL, False),
    "top_pickup_areas_by_weather": (analysis.top_pickup_areas_by_weather,
                                    analytics.TOP_PICKUP_AREAS_BY_WEATHER_SQL, False),
    "duration_quartiles_by_weather": (analysis.duration_quartiles_by_weather,
                                      analytics.DURATION_QUARTILES_BY_WEATHER_SQL, False),
    "daily_median_duration_exact": (analysis.daily_median_duration_exact,
                                    analytics.DAILY_MEDIAN_DURATION_EXACT_SQL, False),
    "company_trip_share": (analysis.company_trip_share, analytics.COMPANY_TRIP_SHARE_SQL, False),
    "taxi_activity": (analysis.taxi_activity, analytics.TAXI_ACTIVITY_SQL, False),
    "rolling_7day_trips": (analysis.rolling_7day_trips, analytics.ROLLING_7DAY_TRIPS_SQL, False),
    "day_over_day_change": (analysis.day_over_day_change, analytics.DAY_OVER_DAY_CHANGE_SQL, False),
    "speed_by_rain_and_hour": (analysis.speed_by_rain_and_hour, analytics.SPEED_BY_RAIN_AND_HOUR_SQL, False),
    "weather_after_rain_effect": (analysis.weather_after_rain_effect, analytics.WEATHER_AFTER_RAIN_EFFECT_SQL, False),
    "active_cab_share_by_weather": (analysis.active_cab_share_by_weather,
                                    analytics.ACTIVE_CAB_SHARE_BY_WEATHER_SQL, False),
    "fare_per_mile_by_weather": (analysis.fare_per_mile_by_weather, analytics.FARE_PER_MILE_BY_WEATHER_SQL, False),
    "rush_hour_delay_by_rain": (analysis.rush_hour_delay_by_rain, analytics.RUSH_HOUR_DELAY_BY_RAIN_SQL, False),
    "cab_shifts": (analysis.cab_shifts, shifts.CAB_SHIFTS_SQL, False),
    "cabs_in_use": (analysis.cabs_in_use, fleet.CABS_IN_USE_SQL, False),
    "unusual_days": (analysis.unusual_days, comparisons.UNUSUAL_DAYS_SQL, False),
    "matched_rainy_days": (analysis.matched_rainy_days, comparisons.MATCHED_RAINY_DAYS_SQL, False),
    "daily_slowdown": (analysis.daily_slowdown, comparisons.DAILY_SLOWDOWN_SQL, False),
    "revenue_without_fare_errors": (runs.revenue_without_fare_errors, fare_errors.REVENUE_WITHOUT_FARE_ERRORS_SQL, False),
    "corrected_weather": (runs.corrected_weather, corrected_weather.CORRECTED_WEATHER_SQL, False),
    "reconcile_layers": (runs.reconcile_layers, reconcile.RECONCILE_LAYERS_SQL, False),
    "weather_from_backup_station": (runs.weather_from_backup_station,
                                    backup_station.WEATHER_FROM_BACKUP_STATION_SQL, False),
    "weather_source_audit": (runs.weather_source_audit, weather.WEATHER_SOURCE_AUDIT_SQL, False),
    "streaming_raw_trip_load": (streams.streaming_raw_trip_load, raw.LOAD_RAW_TRIPS_SQL, False),
    "streaming_hourly_trip_counts": (streams.streaming_hourly_trip_counts,
                                     stream_sql.STREAMING_HOURLY_TRIP_COUNTS_SQL, False),
    "continuous_gold_update": (streams.continuous_gold_update, reports.CONTINUOUS_GOLD_SQL, False),
    "historical_load": (runs.historical_load, reports.HISTORICAL_LOAD_SQL, False),
    "daily_refresh": (runs.daily_refresh, reports.DAILY_REFRESH_SQL, False),
}

# Jobs whose load time is set at run time: every other column is compared.
OPEN_LOAD_TIME = {
    "normalize_weather": (runs.normalize_weather, weather.NORMALIZE_WEATHER_SQL),
    "parse_weather_payloads": (runs.parse_weather_payloads, weather.PARSE_WEATHER_PAYLOADS_SQL),
    "weather_with_fallback": (runs.weather_with_fallback, weather.WEATHER_WITH_FALLBACK_SQL),
    "backfill_weather": (runs.backfill_weather, weather.BACKFILL_WEATHER_SQL),
    "reload_weather": (runs.reload_weather, weather.RELOAD_WEATHER_SQL),
    "incremental_weather": (streams.incremental_weather, weather.BACKFILL_WEATHER_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, name):
    job, sql, ordered = PAIRS[name]
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


@pytest.mark.parametrize("name", sorted(OPEN_LOAD_TIME))
def test_matches_reference_sql_but_load_time(spark, folder, name):
    job, sql = OPEN_LOAD_TIME[name]
    result = job(spark, folder)
    assert result.where("ingestion_timestamp IS NULL").isEmpty()
    assert_same_rows(result.drop("ingestion_timestamp"), folder, sql)
