"""Dashboard jobs: the gold tables and the reports on them, straight from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import raw, reports
from skyfare.plans.data import StoredLayers, TripWeatherData


def load_raw_trips_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the raw trip load keeps (window, validity rules, conformed types)."""
    return TripWeatherData(spark, data_dir).raw_trips


def raw_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst view of the window's raw trip source, registered as `raw_trips_view`."""
    data = TripWeatherData(spark, data_dir)
    view = raw.raw_trips_view(data.source.trip_records(), data.window)
    view.createOrReplaceTempView("raw_trips_view")
    return view


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWeatherData(spark, data_dir).trips_with_weather


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWeatherData(spark, data_dir).daily


def hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWeatherData(spark, data_dir).hourly


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return reports.daily_overview(data.daily, data.silver_weather, data.window)


def weather_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weather_category_summary(TripWeatherData(spark, data_dir).daily)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_days(TripWeatherData(spark, data_dir).overview)


def hour_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_weather_summary(TripWeatherData(spark, data_dir).hourly)


def precipitation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.precipitation_impact(TripWeatherData(spark, data_dir).daily)


def temperature_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.temperature_category_summary(TripWeatherData(spark, data_dir).daily)


def daily_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_time_series(TripWeatherData(spark, data_dir).overview)


def rainy_vs_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rainy_vs_dry(TripWeatherData(spark, data_dir).daily)


def day_of_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_of_week_summary(TripWeatherData(spark, data_dir).daily)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_kpis(TripWeatherData(spark, data_dir).daily)


def publish_dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI view, registered as the temporary view `dashboard_view`."""
    return reports.publish_dashboard_view(TripWeatherData(spark, data_dir).overview)


def trip_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripWeatherData(spark, data_dir)
    return raw.trip_rejection_counts(data.source.trip_records(), data.window)


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.duplicate_trip_keys(TripWeatherData(spark, data_dir).source.trip_records())


# Reports over any object with `daily`, `hourly`, `overview` and `silver_weather` layers:
# TripWeatherData (computed from the input tables) or StoredLayers (read from a layer store).
STORED_REPORTS = {
    "daily_overview": lambda d: reports.daily_overview(d.daily, d.silver_weather, d.window),
    "weather_category_summary": lambda d: reports.weather_category_summary(d.daily),
    "busiest_days": lambda d: reports.busiest_days(d.overview),
    "hour_weather_summary": lambda d: reports.hour_weather_summary(d.hourly),
    "precipitation_impact": lambda d: reports.precipitation_impact(d.daily),
    "temperature_category_summary": lambda d: reports.temperature_category_summary(d.daily),
    "daily_time_series": lambda d: reports.daily_time_series(d.overview),
    "rainy_vs_dry": lambda d: reports.rainy_vs_dry(d.daily),
    "day_of_week_summary": lambda d: reports.day_of_week_summary(d.daily),
    "dashboard_kpis": lambda d: reports.dashboard_kpis(d.daily),
    "dashboard_view": lambda d: reports.dashboard_view(d.overview),
}


def stored_report(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """A dashboard report read from the gold and silver tables of a layer store."""
    return STORED_REPORTS[name](StoredLayers(spark, store_root))
