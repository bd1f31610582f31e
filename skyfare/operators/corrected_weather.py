"""Daily weather without the known errors of the load, next to which days they change.

The load reads a station's codes for missing values as weather, loses calm and
zero degrees, adds up the rain of repeated readings, and takes a fallback day's
maximum for its mean. Raw weather keeps those values; these are corrected ones.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.backup_station import MISSING_CODES, reading
from skyfare.operators.raw import RAW_TRIPS_SQL
from skyfare.operators.silver import SILVER_TRIPS_SQL
from skyfare.operators.weather import (FALLBACK_ROWS_CTE, PRIMARY_ROWS_CTE, RECORDS_CTE, STATION_DAY_AGGREGATES_CTE,
                                       WINDOW_DATES_CTE, filter_station_days, payload_days, weather_records)

MEASURES = ["temperature", "wind_speed", "precipitation"]
KMH_PER_MPS = 3.6


def corrected_weather(readings: DataFrame, payloads: DataFrame, silver_trips: DataFrame,
                      window: AnalysisWindow = DEFAULT_WINDOW, station: str = DEFAULT_STATION,
                      tolerance: float = 0.1) -> DataFrame:
    """One row per date of the window: source, °C, m/s, mm, temperature category, changed and trips.

    Station readings without a temperature are left out and the others averaged;
    dates without any take the fallback's first day, and dates without either are
    NULL. `changed` is true where a measure is more than tolerance from what the
    load gives, or only one of the two is NULL.
    """
    by_station = (filter_station_days(readings, window, station).select("date", *[reading(c).alias(c) for c in MISSING_CODES])
                  .where("temp is not null").groupBy("date").agg(
        F.lit("station").alias("source"),
        fx.fahrenheit_to_celsius(F.avg("temp"), zero_is_null=False).alias("temperature"),
        fx.knots_to_mps(F.avg("wdsp"), zero_is_null=False).alias("wind_speed"),
        (F.avg("prcp") * 25.4).alias("precipitation")))
    by_fallback = payload_days(payloads).select(
        "date", F.lit("fallback").alias("source"), fx.safe_double(F.col("day_keys")["temp"]).alias("temperature"),
        (F.col("day")["windspeed"] / KMH_PER_MPS).alias("wind_speed"), "precipitation")
    records = by_station.unionByName(by_fallback.join(by_station.select("date"), "date", "left_anti"))

    loaded = weather_records(readings, payloads, window, station).select(
        "date", *[F.col(m).alias(f"loaded_{m}") for m in MEASURES])
    trips = silver_trips.groupBy(F.col("trip_date").alias("date")).agg(F.count("*").alias("total_trips"))
    days = fx.date_spine(readings.sparkSession, window.start, window.end)
    for part in (records, loaded, trips):
        days = days.join(part, "date", "left")
    changed = [F.coalesce(F.abs(F.col(m) - F.col(f"loaded_{m}")) > tolerance,
                          F.col(m).isNull() != F.col(f"loaded_{m}").isNull()) for m in MEASURES]
    return days.select(
        "date", "source", *MEASURES,
        F.when(F.col("temperature").isNotNull(), fx.temperature_category(F.col("temperature"))).alias("temperature_category"),
        reduce(or_, changed).alias("changed"), F.coalesce("total_trips", F.lit(0).cast("long")).alias("total_trips"))


# --- Reference SQL (DuckDB) ---

CORRECTED_WEATHER_SQL = "WITH " + ",".join([
    RAW_TRIPS_SQL, SILVER_TRIPS_SQL, STATION_DAY_AGGREGATES_CTE, PRIMARY_ROWS_CTE, FALLBACK_ROWS_CTE, RECORDS_CTE,
    WINDOW_DATES_CTE]) + """,
numbers AS (
  SELECT date, nullif(TRY_CAST(temp AS DOUBLE), 9999.9) AS t, nullif(TRY_CAST(wdsp AS DOUBLE), 999.9) AS w,
         nullif(TRY_CAST(prcp AS DOUBLE), 99.99) AS p
  FROM station_readings WHERE wban = '94846'
), station_means AS (
  SELECT date, 'station' AS source, (avg(t) - 32) * 5 / 9 AS temperature,
         avg(w) FILTER (isfinite(w)) * 0.514 AS wind_speed, avg(p) FILTER (isfinite(p)) * 25.4 AS precipitation
  FROM numbers WHERE isfinite(t) GROUP BY date
), days AS (
  SELECT * FROM station_means
  UNION ALL
  SELECT date, 'fallback', CAST(d->>'temp' AS DOUBLE), wind_speed / 3.6, precipitation
  FROM fallback_rows JOIN first_day USING (date) WHERE date NOT IN (SELECT date FROM station_means)
), trips AS (
  SELECT trip_date AS date, count(*) AS n FROM silver_trips GROUP BY trip_date
)
SELECT date, s.source, s.temperature, s.wind_speed, s.precipitation,
       CASE WHEN s.temperature < 0 THEN 'Freezing' WHEN s.temperature < 10 THEN 'Cold' WHEN s.temperature < 20 THEN 'Cool'
            WHEN s.temperature < 30 THEN 'Warm' WHEN s.temperature >= 30 THEN 'Hot' END AS temperature_category,
       coalesce(abs(s.temperature - l.temperature) > 0.1, (s.temperature IS NULL) <> (l.temperature IS NULL))
       OR coalesce(abs(s.wind_speed - l.wind_speed) > 0.1, (s.wind_speed IS NULL) <> (l.wind_speed IS NULL))
       OR coalesce(abs(s.precipitation - l.precipitation) > 0.1, (s.precipitation IS NULL) <> (l.precipitation IS NULL)) AS changed,
       coalesce(n, 0) AS total_trips
FROM window_dates LEFT JOIN days s USING (date) LEFT JOIN weather_records l USING (date) LEFT JOIN trips USING (date)
"""
