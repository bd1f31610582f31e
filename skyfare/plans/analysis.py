"""Analysis jobs over the input folder: correlations, distributions, shares, trends and models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyfare.config import AnalysisWindow
from skyfare.operators import analytics, comparisons, confidence, fleet, models, shifts, silver
from skyfare.plans.data import BackfilledData, TripWeatherData


def weather_trip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weather_trip_correlation(TripWeatherData(spark, data_dir).daily)


def trip_weighted_rain_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.trip_weighted_rain_duration(data.silver_trips, data.silver_weather, data.window)


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_demand_profile(TripWeatherData(spark, data_dir).silver_trips)


def community_area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.community_area_flows(TripWeatherData(spark, data_dir).silver_trips)


def top_pickup_areas_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.top_pickup_areas_by_weather(data.silver_trips, data.silver_weather, data.window)


def duration_quartiles_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.duration_quartiles_by_weather(data.silver_trips, data.silver_weather, data.window)


def daily_median_duration_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_median_duration_exact(TripWeatherData(spark, data_dir).silver_trips)


def company_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.company_trip_share(TripWeatherData(spark, data_dir).silver_trips)


def taxi_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.taxi_activity(TripWeatherData(spark, data_dir).silver_trips)


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_trips(TripWeatherData(spark, data_dir).daily)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.day_over_day_change(TripWeatherData(spark, data_dir).daily)


def approx_daily_unique_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_unique_taxis(TripWeatherData(spark, data_dir).silver_trips)


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles_by_hour(TripWeatherData(spark, data_dir).silver_trips)


def trip_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.trip_duration_regression(spark, data.silver_trips, data.silver_weather, data.window)


def daily_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_demand_regression(spark, TripWeatherData(spark, data_dir).daily)


def weather_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.weather_day_clusters(TripWeatherData(spark, data_dir).daily)


def next_day_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    widened = AnalysisWindow(data.window.start, data.window.end + dt.timedelta(days=1))
    weather_days = silver.silver_weather(data.raw_weather, widened)
    return models.next_day_demand_forecast(spark, data.daily, weather_days, data.window)


def speed_by_rain_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.speed_by_rain_and_hour(data.silver_trips, data.silver_weather, data.window)


def weather_after_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.weather_after_rain_effect(data.daily, data.silver_weather, data.window)


def active_cab_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.active_cab_share_by_weather(data.silver_trips, data.silver_weather, data.window)


def fare_per_mile_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.fare_per_mile_by_weather(data.silver_trips, data.silver_weather, data.window)


def rush_hour_delay_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return analytics.rush_hour_delay_by_rain(data.silver_trips, data.silver_weather, data.window)


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.cab_shifts(TripWeatherData(spark, data_dir).silver_trips)


def cabs_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy cabs for each quarter hour of the window."""
    return fleet.cabs_in_use(TripWeatherData(spark, data_dir).silver_trips)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose trips or durations break the usual weekly and seasonal course."""
    return comparisons.unusual_days(BackfilledData(spark, data_dir).daily)


def matched_rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rain does to trips and durations, by like dry days."""
    return comparisons.matched_rainy_days(BackfilledData(spark, data_dir).daily)


def daily_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much slower each day was than others on the same routes and hours."""
    data = BackfilledData(spark, data_dir)
    return comparisons.daily_slowdown(data.silver_trips, data.silver_weather, data.window)


def report_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's group means with their 95 % intervals."""
    return confidence.report_confidence(TripWeatherData(spark, data_dir).daily)
