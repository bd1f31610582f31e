"""Silver layer: one row per trip key and one row per weather date.

Both deduplications keep the first row of each key under a total order
(latest first, then the remaining output columns ascending with NULLs last),
so the survivor never depends on input order. The `row_number() == 1` filter
sits right on the window, which lets Spark run a partial top-1 per key before
the shuffle: a key repeated on a third of all rows ships one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.config import DEFAULT_WINDOW, RESTRICTED_COLUMNS, AnalysisWindow
from skyfare.schemas import RAW_TRIP_COLUMNS, RAW_WEATHER_COLUMNS, SILVER_WEATHER_COLUMNS


def keep_latest(df: DataFrame, key: str, latest_by: str, tie_break: Sequence[str]) -> DataFrame:
    """One row per key: the latest by `latest_by`, ties to the smallest tie_break columns."""
    order = [F.col(latest_by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def drop_restricted_columns(df: DataFrame, restricted: Sequence[str] = RESTRICTED_COLUMNS) -> DataFrame:
    """Removes restricted columns (compared case-insensitively) from a table."""
    lowered = {r.lower() for r in restricted}
    return df.drop(*[c for c in df.columns if c.lower() in lowered])


def dedup_trips(raw_trips: DataFrame) -> DataFrame:
    """Latest start per unique_key; all NULL keys form one group."""
    tie_break = [c for c in RAW_TRIP_COLUMNS
                 if c not in ("unique_key", "trip_start_timestamp") and c not in RESTRICTED_COLUMNS]
    return keep_latest(raw_trips, "unique_key", "trip_start_timestamp", tie_break)


def silver_trips(raw_trips: DataFrame) -> DataFrame:
    """Deduplicated trips with calendar parts and speed, without restricted columns.

    It applies no validity or window rule of its own: the raw load already did.
    """
    return silver_columns(dedup_trips(raw_trips))


# Up to this many hashes of keys are copied to every executor, where they take less than half a GB.
MAX_COPIED_KEYS = 4_000_000


def key_hash() -> Column:
    """A short stand-in for unique_key. Few keys share one, so it finds candidates; the keys themselves decide."""
    return F.xxhash64("unique_key")


def repeated_hashes(rows: DataFrame, key: Column) -> DataFrame:
    """The hashes, as _hash, that several rows have: all repeated keys are among those rows, and few others."""
    return (rows.groupBy(key.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
            .where("_rows > 1").select("_hash").checkpoint(eager=True))


def with_repeated_hash(rows: DataFrame, key: Column) -> DataFrame:
    """The rows that share their hash with another row. The others are not shuffled."""
    return rows.withColumn("_hash", key).join(copied(repeated_hashes(rows, key)), "_hash", "left_semi").drop("_hash")


def copied(hashes: DataFrame) -> DataFrame:
    """Stored hashes, copied to every executor for a join unless they are too many."""
    return F.broadcast(hashes) if hashes.count() <= MAX_COPIED_KEYS else hashes


def version_hash(trips: DataFrame) -> Column:
    """Tells versions of a trip apart. Hashing skips NULLs, so which columns are NULL counts as well."""
    return F.xxhash64(*trips.columns, *[F.col(c).isNull() for c in trips.columns])


def silver_trips_in_place(raw_trips: DataFrame) -> DataFrame:
    """The rows of silver_trips, most of them still in the tasks that read them.

    Only rows whose key may occur again are shuffled and compared; those that
    remain are gathered by trip_date. The repeated keys are found from hashes.
    Where they are too many to copy to every executor, all rows are compared.
    """
    repeated = repeated_hashes(raw_trips, key_hash())
    if repeated.count() > MAX_COPIED_KEYS:
        return silver_trips(raw_trips).hint("rebalance", "trip_date")
    trips, repeated = raw_trips.withColumn("_hash", key_hash()), F.broadcast(repeated)
    return silver_columns(trips.join(repeated, "_hash", "left_anti")).unionByName(
        silver_trips(trips.join(repeated, "_hash", "left_semi")).hint("rebalance", "trip_date"))


def silver_columns(trips: DataFrame) -> DataFrame:
    """Raw trips with the columns of silver trips."""
    trips = drop_restricted_columns(trips)
    base = [c for c in RAW_TRIP_COLUMNS if c in trips.columns]
    trip_date, trip_hour, day_of_week = fx.calendar_parts(F.col("trip_start_timestamp"))
    return trips.select(
        *base,
        trip_date.alias("trip_date"),
        trip_hour.alias("trip_hour"),
        day_of_week.alias("trip_day_of_week"),
        fx.speed_mph(F.col("trip_miles"), F.col("trip_seconds")).alias("avg_speed_mph"),
    )


def filter_weather_window(weather: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return weather.where(F.col("date").between(F.lit(window.start), F.lit(window.end)))


def dedup_weather(raw_weather: DataFrame) -> DataFrame:
    """Most recently ingested row per date."""
    tie_break = [c for c in RAW_WEATHER_COLUMNS if c not in ("date", "ingestion_timestamp")]
    return keep_latest(raw_weather, "date", "ingestion_timestamp", tie_break)


def silver_weather(raw_weather: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per window date with weather and temperature categories.

    The window filter runs before the dedup, so a row outside it never wins.
    """
    latest = dedup_weather(filter_weather_window(raw_weather, window))
    return latest.select(
        *[c for c in SILVER_WEATHER_COLUMNS if c in RAW_WEATHER_COLUMNS],
        fx.weather_category(F.col("weather_condition")).alias("weather_category"),
        fx.temperature_category(F.col("temperature")).alias("temperature_category"),
    )


# --- Reference SQL (DuckDB), built on the raw trips fragment of skyfare.operators.raw. ---

SILVER_TRIPS_SQL = """
silver_trips AS (
  SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
         pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
         fare, tips, tolls, extras, trip_total, company,
         pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
         trip_date,
         CAST(hour(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_hour,
         CAST(dayofweek(timezone('UTC', trip_start_timestamp)) + 1 AS BIGINT) AS trip_day_of_week,
         CASE WHEN trip_seconds > 0 THEN trip_miles / (trip_seconds / 3600e0) END AS avg_speed_mph
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY unique_key
      ORDER BY trip_start_timestamp DESC NULLS LAST,
        taxi_id ASC NULLS LAST, trip_end_timestamp ASC NULLS LAST, trip_seconds ASC NULLS LAST,
        trip_miles ASC NULLS LAST, pickup_census_tract ASC NULLS LAST, dropoff_census_tract ASC NULLS LAST,
        pickup_community_area ASC NULLS LAST, dropoff_community_area ASC NULLS LAST, fare ASC NULLS LAST,
        tips ASC NULLS LAST, tolls ASC NULLS LAST, extras ASC NULLS LAST, trip_total ASC NULLS LAST,
        company ASC NULLS LAST, pickup_latitude ASC NULLS LAST, pickup_longitude ASC NULLS LAST,
        dropoff_latitude ASC NULLS LAST, dropoff_longitude ASC NULLS LAST) AS rn
    FROM raw_trips)
  WHERE rn = 1
)"""

SILVER_WEATHER_SQL = """
silver_weather AS (
  SELECT date, temperature, humidity, wind_speed, precipitation, weather_condition,
    CASE WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
         WHEN weather_condition IN ('Snow', 'Sleet') THEN 'Snowy'
         WHEN weather_condition IN ('Clear', 'Sun') THEN 'Clear'
         WHEN weather_condition IN ('Clouds', 'Mist', 'Fog') THEN 'Cloudy'
         ELSE 'Other' END AS weather_category,
    CASE WHEN temperature < 0 THEN 'Freezing' WHEN temperature < 10 THEN 'Cold'
         WHEN temperature < 20 THEN 'Cool' WHEN temperature < 30 THEN 'Warm'
         ELSE 'Hot' END AS temperature_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date
      ORDER BY ingestion_timestamp DESC NULLS LAST, temperature ASC NULLS LAST, humidity ASC NULLS LAST,
        wind_speed ASC NULLS LAST, precipitation ASC NULLS LAST, weather_condition ASC NULLS LAST) AS rn
    FROM weather_loaded
    WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31')
  WHERE rn = 1
)"""
