"""Raw trips: conform the export, keep window trips that pass the load rules.

The window test is written as a range on the start timestamp itself
(midnight UTC of the first day up to, not including, midnight after the last),
so the Parquet reader can skip row groups by their timestamp statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.schemas import RAW_TRIP_COLUMNS

# Source columns the raw table takes its four coordinates from.
_COORDINATES = {
    "pickup_latitude": "pickup_centroid_latitude",
    "pickup_longitude": "pickup_centroid_longitude",
    "dropoff_latitude": "dropoff_centroid_latitude",
    "dropoff_longitude": "dropoff_centroid_longitude",
}
_CENSUS_TRACTS = ("pickup_census_tract", "dropoff_census_tract")

# Load rules in the order they are checked, with the reason a failing row is counted under.
REJECTION_REASONS = [
    "no_start", "outside_window", "no_seconds", "nonpositive_seconds", "no_miles", "negative_miles",
]
LOADED = "loaded"


def _source_column(name: str, cast_tracts: bool) -> Column:
    if name in _COORDINATES:
        return F.col(_COORDINATES[name]).alias(name)
    if cast_tracts and name in _CENSUS_TRACTS:
        return F.col(name).cast("string").alias(name)
    return F.col(name)


def conform_trips(source: DataFrame, cast_tracts: bool = True) -> DataFrame:
    """The 21 raw columns in table order; census tracts become decimal text."""
    return source.select(*[_source_column(c, cast_tracts) for c in RAW_TRIP_COLUMNS])


def in_window(ts: Column, window: AnalysisWindow) -> Column:
    """True when the UTC date of ts lies in the window (NULL when ts is NULL)."""
    first = F.lit(dt.datetime.combine(window.start, dt.time()))
    after_last = F.lit(dt.datetime.combine(window.end + dt.timedelta(days=1), dt.time()))
    return (ts >= first) & (ts < after_last)


def filter_trip_window(trips: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Trips whose start date is in the window; NULL starts drop out."""
    return trips.where(in_window(F.col("trip_start_timestamp"), window))


def valid_trip(seconds: Column, miles: Column) -> Column:
    """A positive duration and a known, non-negative distance (zero passes, NaN does not)."""
    return (seconds.isNotNull() & (seconds > 0)
            & miles.isNotNull() & ~F.isnan(miles) & (miles >= 0))


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("trip_start_timestamp").isNotNull()
                       & valid_trip(F.col("trip_seconds"), F.col("trip_miles")))


def loadable(source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Source rows the raw load keeps, with source columns unchanged."""
    return filter_valid_trips(filter_trip_window(source, window))


def raw_trip_rows(source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """The rows the raw load appends: window trips passing the rules, conformed, plus trip_date.

    Repeated rows and keys all stay; deduplication is the silver layer's job.
    """
    return (conform_trips(loadable(source, window))
            .withColumn("trip_date", F.to_date("trip_start_timestamp")))


def raw_trips_view(source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Analyst view of the window's trips: 21 columns, source types, no validity rules."""
    return conform_trips(filter_trip_window(source, window), cast_tracts=False)


def rejection_reason(window: AnalysisWindow = DEFAULT_WINDOW) -> Column:
    """The first load rule a source row fails, or 'loaded'."""
    start, seconds, miles = F.col("trip_start_timestamp"), F.col("trip_seconds"), F.col("trip_miles")
    return (F.when(start.isNull(), "no_start")
            .when(~in_window(start, window), "outside_window")
            .when(seconds.isNull(), "no_seconds")
            .when(seconds <= 0, "nonpositive_seconds")
            .when(miles.isNull() | F.isnan(miles), "no_miles")
            .when(miles < 0, "negative_miles")
            .otherwise(LOADED))


def trip_rejection_counts(source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Source rows counted under the first load rule they fail."""
    return (source.select(rejection_reason(window).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def load_audit(raw_trips: DataFrame) -> DataFrame:
    """One row: row count and first and last start date of a raw trips table."""
    start_date = F.to_date("trip_start_timestamp")
    return raw_trips.agg(F.count(F.lit(1)).alias("total"),
                         F.min(start_date).alias("min_date"), F.max(start_date).alias("max_date"))


def duplicate_trip_keys(source: DataFrame) -> DataFrame:
    """Keys found on more than one source row, with row and distinct-version counts.

    Keys are counted first, from their column alone. Only rows with a repeated
    key are then compared as a whole, NULL equal to NULL and NaN equal to NaN,
    which is how grouping treats them.
    """
    repeated = (source.where(F.col("unique_key").isNotNull()).groupBy("unique_key")
                .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
    versions = source.join(repeated.select("unique_key"), "unique_key", "left_semi").distinct()
    return (versions.groupBy("unique_key").agg(F.count(F.lit(1)).alias("versions")).join(repeated, "unique_key")
            .select("unique_key", "occurrences", "versions"))


# --- Reference SQL (DuckDB) over the source table, used to test the jobs above. ---

RAW_TRIPS_SQL = """
raw_trips AS (
  SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
         CAST(pickup_census_tract AS VARCHAR) AS pickup_census_tract,
         CAST(dropoff_census_tract AS VARCHAR) AS dropoff_census_tract,
         pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
         payment_type, company,
         pickup_centroid_latitude AS pickup_latitude, pickup_centroid_longitude AS pickup_longitude,
         dropoff_centroid_latitude AS dropoff_latitude, dropoff_centroid_longitude AS dropoff_longitude,
         CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date
  FROM trip_records
  WHERE trip_start_timestamp IS NOT NULL
    AND CAST(timezone('UTC', trip_start_timestamp) AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
    AND trip_seconds IS NOT NULL AND trip_seconds > 0
    AND trip_miles IS NOT NULL AND NOT isnan(trip_miles) AND trip_miles >= 0
)"""

LOAD_RAW_TRIPS_SQL = "WITH " + RAW_TRIPS_SQL + "\nSELECT * FROM raw_trips"

RAW_TRIPS_VIEW_SQL = """
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
       pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
       fare, tips, tolls, extras, trip_total, payment_type, company,
       pickup_centroid_latitude AS pickup_latitude, pickup_centroid_longitude AS pickup_longitude,
       dropoff_centroid_latitude AS dropoff_latitude, dropoff_centroid_longitude AS dropoff_longitude
FROM trip_records
WHERE CAST(timezone('UTC', trip_start_timestamp) AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
"""

TRIP_REJECTION_COUNTS_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN trip_start_timestamp IS NULL THEN 'no_start'
    WHEN CAST(timezone('UTC', trip_start_timestamp) AS DATE) NOT BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
      THEN 'outside_window'
    WHEN trip_seconds IS NULL THEN 'no_seconds'
    WHEN trip_seconds <= 0 THEN 'nonpositive_seconds'
    WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 'no_miles'
    WHEN trip_miles < 0 THEN 'negative_miles'
    ELSE 'loaded' END AS reason
  FROM trip_records)
GROUP BY reason
"""

LOAD_AUDIT_SQL = "WITH " + RAW_TRIPS_SQL + """
SELECT count(*) AS total,
       min(CAST(timezone('UTC', trip_start_timestamp) AS DATE)) AS min_date,
       max(CAST(timezone('UTC', trip_start_timestamp) AS DATE)) AS max_date
FROM raw_trips
"""

DUPLICATE_TRIP_KEYS_SQL = """
SELECT unique_key, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS versions FROM (
  SELECT unique_key, count(*) AS n FROM trip_records WHERE unique_key IS NOT NULL
  GROUP BY unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
           pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
           fare, tips, tolls, extras, trip_total, payment_type, company,
           pickup_centroid_latitude, pickup_centroid_longitude, pickup_centroid_location,
           dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_centroid_location
) GROUP BY unique_key HAVING sum(n) > 1
"""

TRIP_LOAD_GUARD_SQL = "WITH " + RAW_TRIPS_SQL + "\nSELECT count(*) = 0 AS needs_load FROM raw_trips"

EXPORT_TRIP_SOURCE_SQL = "SELECT * FROM trip_records"
