"""Weather for days the usual station missed, from the station that otherwise tracks it best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.weather import PRIMARY_ROWS_CTE, WINDOW_DATES_CTE, normalize_weather

# Values that stand for a missing reading.
MISSING_CODES = {"temp": 9999.9, "wdsp": 999.9, "prcp": 99.99}
LEAST_SHARED_DAYS = 30


def reading(column: str) -> Column:
    """A station reading as a number; codes for missing values and text that is no finite number are NULL."""
    value = fx.safe_double(F.col(column), (MISSING_CODES[column],))
    return F.when(F.abs(value) < float("inf"), value)


def weather_from_backup_station(spark: SparkSession, readings: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                                station: str = DEFAULT_STATION,
                                least_shared_days: int = LEAST_SHARED_DAYS) -> DataFrame:
    """One row per window date without a temperature from the station, with a stand-in's weather.

    The stand-in has a temperature on that date and the smallest mean absolute
    difference in daily temperature over all dates shared with the station, at
    least least_shared_days of them. Without one, all columns but date are NULL.
    """
    station_days = (readings.select("wban", "date", *[reading(c).alias(c) for c in MISSING_CODES])
                    .where("temp is not null").groupBy("wban", "date")
                    .agg(F.avg("temp").alias("avg_temp"), F.avg("wdsp").alias("avg_wind_speed"),
                         F.sum("prcp").alias("total_precipitation")).checkpoint())
    own = station_days.where(F.col("wban") == station).select("date", F.col("avg_temp").alias("own_temp"))
    others = station_days.where(F.col("wban") != station)
    similarity = (others.join(own, "date").groupBy("wban")
                  .agg(F.count("*").alias("shared_days"),
                       F.avg(F.abs(F.col("avg_temp") - F.col("own_temp"))).alias("mean_abs_difference"))
                  .where(F.col("shared_days") >= least_shared_days))
    gaps = fx.date_spine(spark, window.start, window.end).join(own, "date", "left_anti")
    closest = F.min_by(F.struct("wban", "shared_days", "mean_abs_difference", "avg_temp", "avg_wind_speed",
                                "total_precipitation"), F.struct("mean_abs_difference", "wban"))
    chosen = (others.join(gaps, "date", "left_semi").join(similarity, "wban")
              .groupBy("date").agg(closest.alias("best")).select("date", "best.*"))
    records = normalize_weather(chosen)
    return (gaps.join(chosen, "date", "left").join(records, "date", "left")
            .select("date", F.col("wban").alias("backup_wban"), "shared_days", "mean_abs_difference",
                    "temperature", "wind_speed", "precipitation", "weather_condition"))


def _reading_sql(column: str) -> str:
    return (f"CASE WHEN isfinite(TRY_CAST({column} AS DOUBLE)) AND TRY_CAST({column} AS DOUBLE) <> "
            f"{MISSING_CODES[column]}e0 THEN TRY_CAST({column} AS DOUBLE) END AS {column}")


# Reference SQL (DuckDB). The chosen stand-in's readings take the name that the conversion to metric units reads.
WEATHER_FROM_BACKUP_STATION_SQL = f"""
WITH readings AS (
  SELECT wban, date, {", ".join(_reading_sql(c) for c in MISSING_CODES)} FROM station_readings
),
days AS (SELECT wban, date, avg(temp) AS temp FROM readings WHERE temp IS NOT NULL GROUP BY ALL),
own AS (SELECT * FROM days WHERE wban = '{DEFAULT_STATION}'),
similar_stations AS (
  SELECT d.wban, count(*) AS shared_days, avg(abs(d.temp - own.temp)) AS mean_abs_difference
  FROM days d JOIN own USING (date) WHERE d.wban <> own.wban GROUP BY 1 HAVING count(*) >= {LEAST_SHARED_DAYS}
),
{WINDOW_DATES_CTE},
chosen AS (
  SELECT date, wban, shared_days, mean_abs_difference FROM days JOIN similar_stations USING (wban)
  WHERE date IN (SELECT date FROM window_dates) AND date NOT IN (SELECT date FROM own)
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY mean_abs_difference, wban) = 1
),
station_day_aggregates AS (
  SELECT date, avg(temp) AS avg_temp, avg(wdsp) AS avg_wind_speed, sum(prcp) AS total_precipitation
  FROM readings JOIN chosen USING (wban, date) WHERE temp IS NOT NULL GROUP BY date
),
{PRIMARY_ROWS_CTE}
SELECT date, wban AS backup_wban, shared_days, mean_abs_difference, temperature, wind_speed, precipitation,
       weather_condition
FROM window_dates LEFT JOIN chosen USING (date) LEFT JOIN primary_rows USING (date)
WHERE date NOT IN (SELECT date FROM own)
"""
