"""Dashboard reports over the gold tables.

The gold tables hold one row per day (or day and hour), so every report here
works on at most a few thousand rows per year of data, whatever the trip
volume. Grouped reports average the days' own means without weighting them
by trips, as the dashboard does; `trip_weighted_rain_duration` in
skyfare.operators.analytics shows the weighted figure beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.gold import DAILY_SUMMARY_SQL, HOURLY_ANALYSIS_SQL, TRIPS_WITH_WEATHER_SQL, day_weather
from skyfare.operators.quality import ACCEPTED_CATEGORY_VALUES_TEMPLATE, checks_sql
from skyfare.operators.raw import RAW_TRIPS_SQL
from skyfare.operators.silver import SILVER_TRIPS_SQL, SILVER_WEATHER_SQL
from skyfare.operators.weather import raw_weather_after_backfill_ctes

OVERVIEW_COLUMNS = [
    "date", "total_trips", "avg_duration_minutes", "avg_trip_miles", "temperature", "weather_condition",
    "weather_category", "temperature_category", "precipitation", "wind_speed", "humidity", "total_revenue",
]


def _mean_minutes() -> F.Column:
    return (F.avg("avg_trip_duration_seconds") / F.lit(60.0)).alias("avg_duration_minutes")


def with_condition(daily: DataFrame, silver_weather: DataFrame,
                   window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily gold plus `date` (= trip_date) and the day's weather_condition (NULL without weather)."""
    dim = day_weather(silver_weather, window, ["weather_condition"]).withColumnRenamed("date", "_wd")
    return (daily.join(dim, daily["trip_date"] == dim["_wd"], "left").drop("_wd")
            .withColumn("date", F.col("trip_date"))
            .withColumn("avg_duration_minutes", fx.seconds_to_minutes(F.col("avg_trip_duration_seconds"))))


def daily_overview(daily: DataFrame, silver_weather: DataFrame,
                   window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every trip date with trips, duration, distance, revenue and weather, by date."""
    return with_condition(daily, silver_weather, window).select(*OVERVIEW_COLUMNS).orderBy("date")


def weather_category_summary(daily: DataFrame) -> DataFrame:
    """Trip volume and duration per weather category; days without weather form a NULL group."""
    return (daily.groupBy("weather_category").agg(
        F.count_distinct("trip_date").alias("days_count"),
        F.sum("total_trips").alias("total_trips"),
        F.avg("total_trips").alias("avg_trips_per_day"),
        _mean_minutes(),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("precipitation").alias("avg_precipitation"),
    ).orderBy(F.desc("total_trips")))


def busiest_days(overview: DataFrame, k: int = 20) -> DataFrame:
    """The k dates with most trips; ties go to the earlier date."""
    return (overview.select("date", "total_trips", "weather_condition", "temperature", "precipitation",
                            "avg_duration_minutes", "total_revenue")
            .orderBy(F.desc("total_trips"), F.asc("date")).limit(k))


def hour_weather_summary(hourly: DataFrame) -> DataFrame:
    """Trips and mean duration by start hour and weather category."""
    return (hourly.groupBy("trip_hour", "weather_category")
            .agg(F.sum("trips_by_hour").alias("total_trips"), _mean_minutes())
            .orderBy(F.asc("trip_hour"), F.asc_nulls_first("weather_category")))


def precipitation_impact(daily: DataFrame) -> DataFrame:
    """Days, trips, duration and revenue per rain band, band limits in the label."""
    return (daily.groupBy(fx.rain_category(F.col("precipitation"), with_ranges=True).alias("rain_category"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("total_trips").alias("avg_trips_per_day"),
                 _mean_minutes(),
                 F.avg("total_revenue").alias("avg_revenue"))
            .orderBy(F.desc("avg_trips_per_day")))


def temperature_category_summary(daily: DataFrame) -> DataFrame:
    """Trip volume and duration per temperature category."""
    return (daily.groupBy("temperature_category").agg(
        F.count_distinct("trip_date").alias("days"),
        F.sum("total_trips").alias("total_trips"),
        F.avg("total_trips").alias("avg_trips_per_day"),
        _mean_minutes(),
        F.avg("temperature").alias("avg_temperature"),
    ).orderBy(F.desc("avg_trips_per_day")))


def daily_time_series(overview: DataFrame) -> DataFrame:
    """Date-ordered trips, duration, temperature, rainfall and condition."""
    return (overview.select("date", "total_trips", "avg_duration_minutes", "temperature", "precipitation",
                            "weather_condition").orderBy("date"))


def rainy_vs_dry(daily: DataFrame) -> DataFrame:
    """Days with rain against days without (NULL precipitation counts as dry)."""
    return (daily.groupBy(fx.rain_status(F.col("precipitation")).alias("rain_status"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("total_trips").alias("avg_trips"),
                 _mean_minutes(),
                 F.avg("total_revenue").alias("avg_revenue")))


def day_of_week_summary(daily: DataFrame) -> DataFrame:
    """Mean daily trips and duration per weekday, Sunday first, with Spanish names."""
    return (daily.groupBy(F.dayofweek("trip_date").cast("long").alias("day_of_week"),
                          fx.day_name(F.col("trip_date")).alias("day_name"))
            .agg(F.avg("total_trips").alias("avg_trips"), _mean_minutes())
            .orderBy("day_of_week"))


def dashboard_kpis(daily: DataFrame) -> DataFrame:
    """One row of headline figures over all days."""
    return daily.agg(
        F.count_distinct("trip_date").alias("total_days"),
        F.sum("total_trips").alias("total_trips"),
        F.avg("total_trips").alias("avg_trips_per_day"),
        _mean_minutes(),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("total_revenue").alias("avg_revenue_per_day"),
    )


def dashboard_view(overview: DataFrame) -> DataFrame:
    """The BI view: overview columns plus rain band, weekday number and Spanish name."""
    return (overview.select(
        *OVERVIEW_COLUMNS,
        fx.rain_category(F.col("precipitation")).alias("rain_category"),
        F.dayofweek("date").cast("long").alias("day_of_week"),
        fx.day_name(F.col("date")).alias("day_name"),
    ).orderBy("date"))


def publish_dashboard_view(overview: DataFrame, name: str = "dashboard_view") -> DataFrame:
    """Registers the BI view under a name and returns it."""
    view = dashboard_view(overview)
    view.createOrReplaceTempView(name)
    return view


# --- Reference SQL (DuckDB). Each builds the layers from the source tables, then reports. ---

DAILY_CHAIN_SQL = "WITH " + ",".join([RAW_TRIPS_SQL, SILVER_TRIPS_SQL, SILVER_WEATHER_SQL, DAILY_SUMMARY_SQL])
HOURLY_CHAIN_SQL = "WITH " + ",".join([RAW_TRIPS_SQL, SILVER_TRIPS_SQL, SILVER_WEATHER_SQL, HOURLY_ANALYSIS_SQL])

BUILD_DAILY_SUMMARY_SQL = DAILY_CHAIN_SQL + "\nSELECT * FROM daily_summary"
BUILD_HOURLY_ANALYSIS_SQL = HOURLY_CHAIN_SQL + "\nSELECT * FROM hourly_analysis"

_OVERVIEW_SELECT = """
SELECT d.trip_date AS date, d.total_trips, d.avg_trip_duration_seconds / 60 AS avg_duration_minutes,
       d.avg_trip_miles, d.temperature, w.weather_condition, d.weather_category, d.temperature_category,
       d.precipitation, d.wind_speed, d.humidity, d.total_revenue
FROM daily_summary d LEFT JOIN silver_weather w ON d.trip_date = w.date"""

DAILY_OVERVIEW_SQL = DAILY_CHAIN_SQL + _OVERVIEW_SELECT + "\nORDER BY date"

WEATHER_CATEGORY_SUMMARY_SQL = DAILY_CHAIN_SQL + """
SELECT weather_category, count(DISTINCT trip_date) AS days_count, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       avg(total_trips) AS avg_trips_per_day, avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes,
       avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation
FROM daily_summary GROUP BY weather_category ORDER BY total_trips DESC
"""

BUSIEST_DAYS_SQL = DAILY_CHAIN_SQL + """
SELECT date, total_trips, weather_condition, temperature, precipitation, avg_duration_minutes, total_revenue
FROM (""" + _OVERVIEW_SELECT + """)
ORDER BY total_trips DESC, date ASC LIMIT 20
"""

HOUR_WEATHER_SUMMARY_SQL = HOURLY_CHAIN_SQL + """
SELECT trip_hour, weather_category, CAST(sum(trips_by_hour) AS BIGINT) AS total_trips,
       avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes
FROM hourly_analysis GROUP BY trip_hour, weather_category
ORDER BY trip_hour ASC, weather_category ASC NULLS FIRST
"""

PRECIPITATION_IMPACT_SQL = DAILY_CHAIN_SQL + """
SELECT CASE WHEN precipitation = 0 THEN 'Sin lluvia'
            WHEN precipitation < 5 THEN 'Lluvia ligera (<5mm)'
            WHEN precipitation < 15 THEN 'Lluvia moderada (5-15mm)'
            ELSE 'Lluvia intensa (>15mm)' END AS rain_category,
       count(*) AS days, avg(total_trips) AS avg_trips_per_day,
       avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes, avg(total_revenue) AS avg_revenue
FROM daily_summary GROUP BY 1 ORDER BY avg_trips_per_day DESC
"""

TEMPERATURE_CATEGORY_SUMMARY_SQL = DAILY_CHAIN_SQL + """
SELECT temperature_category, count(DISTINCT trip_date) AS days, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       avg(total_trips) AS avg_trips_per_day, avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes,
       avg(temperature) AS avg_temperature
FROM daily_summary GROUP BY temperature_category ORDER BY avg_trips_per_day DESC
"""

DAILY_TIME_SERIES_SQL = DAILY_CHAIN_SQL + """
SELECT date, total_trips, avg_duration_minutes, temperature, precipitation, weather_condition
FROM (""" + _OVERVIEW_SELECT + """) ORDER BY date
"""

RAINY_VS_DRY_SQL = DAILY_CHAIN_SQL + """
SELECT CASE WHEN precipitation > 0 THEN 'Con lluvia' ELSE 'Sin lluvia' END AS rain_status,
       count(*) AS days, avg(total_trips) AS avg_trips,
       avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes, avg(total_revenue) AS avg_revenue
FROM daily_summary GROUP BY 1
"""

DAY_OF_WEEK_SUMMARY_SQL = DAILY_CHAIN_SQL + """
SELECT CAST(dayofweek(trip_date) + 1 AS BIGINT) AS day_of_week,
       ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dayofweek(trip_date) + 1]
         AS day_name,
       avg(total_trips) AS avg_trips, avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes
FROM daily_summary GROUP BY 1, 2 ORDER BY day_of_week
"""

DASHBOARD_KPIS_SQL = DAILY_CHAIN_SQL + """
SELECT count(DISTINCT trip_date) AS total_days, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       avg(total_trips) AS avg_trips_per_day, avg(avg_trip_duration_seconds) / 60 AS avg_duration_minutes,
       avg(temperature) AS avg_temperature, sum(total_revenue) AS total_revenue,
       avg(total_revenue) AS avg_revenue_per_day
FROM daily_summary
"""

DASHBOARD_VIEW_SQL = DAILY_CHAIN_SQL + """
SELECT *,
       CASE WHEN precipitation = 0 THEN 'Sin lluvia' WHEN precipitation < 5 THEN 'Lluvia ligera'
            WHEN precipitation < 15 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category,
       CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week,
       ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dayofweek(date) + 1] AS day_name
FROM (""" + _OVERVIEW_SELECT + """) ORDER BY date
"""

BUILD_SILVER_TRIPS_SQL = "WITH " + ",".join([RAW_TRIPS_SQL, SILVER_TRIPS_SQL]) + "\nSELECT * FROM silver_trips"
BUILD_SILVER_WEATHER_SQL = "WITH " + SILVER_WEATHER_SQL + "\nSELECT * FROM silver_weather"
TRIPS_WITH_WEATHER_FULL_SQL = ("WITH " + ",".join([RAW_TRIPS_SQL, SILVER_TRIPS_SQL, SILVER_WEATHER_SQL,
                                                   TRIPS_WITH_WEATHER_SQL]) + "\nSELECT * FROM trips_with_weather")

RUN_QUALITY_CHECKS_SQL = checks_sql(DAILY_CHAIN_SQL)
ACCEPTED_CATEGORY_VALUES_SQL = "WITH " + SILVER_WEATHER_SQL + ACCEPTED_CATEGORY_VALUES_TEMPLATE


def _gold_after_backfill_sql(first: str, last: str, table: str = "daily_summary", ctes: str = DAILY_SUMMARY_SQL) -> str:
    weather_days = SILVER_WEATHER_SQL.replace("FROM weather_loaded", "FROM raw_weather")
    return ("WITH " + ",".join([RAW_TRIPS_SQL, SILVER_TRIPS_SQL, raw_weather_after_backfill_ctes(first, last),
                                weather_days, ctes]) + f"\nSELECT * FROM {table}")


# Daily gold after a window backfill (first full load) and after a one-day load of the window's last day.
HISTORICAL_LOAD_SQL = _gold_after_backfill_sql("2023-06-01", "2023-12-31")
DAILY_REFRESH_SQL = _gold_after_backfill_sql("2023-12-31", "2023-12-31")
CONTINUOUS_GOLD_SQL = _gold_after_backfill_sql("2023-06-01", "2023-12-31", "hourly_analysis", HOURLY_ANALYSIS_SQL)
