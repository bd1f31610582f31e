"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(f[0], f[1], f[2] if len(f) > 2 else True) for f in fields])


# Trip export as delivered by the source: 23 columns, nothing checked yet.
TRIP_RECORDS = _struct(
    ("unique_key", _S), ("taxi_id", _S),
    ("trip_start_timestamp", _TS), ("trip_end_timestamp", _TS),
    ("trip_seconds", _L), ("trip_miles", _D),
    ("pickup_census_tract", _L), ("dropoff_census_tract", _L),
    ("pickup_community_area", _L), ("dropoff_community_area", _L),
    ("fare", _D), ("tips", _D), ("tolls", _D), ("extras", _D), ("trip_total", _D),
    ("payment_type", _S), ("company", _S),
    ("pickup_centroid_latitude", _D), ("pickup_centroid_longitude", _D), ("pickup_centroid_location", _S),
    ("dropoff_centroid_latitude", _D), ("dropoff_centroid_longitude", _D), ("dropoff_centroid_location", _S),
)

# The 21 columns of the raw trips table, in table order (before the partition column).
RAW_TRIP_COLUMNS = [
    "unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "pickup_census_tract", "dropoff_census_tract", "pickup_community_area", "dropoff_community_area",
    "fare", "tips", "tolls", "extras", "trip_total", "payment_type", "company",
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
]

RAW_TRIPS = _struct(
    ("unique_key", _S), ("taxi_id", _S),
    ("trip_start_timestamp", _TS), ("trip_end_timestamp", _TS),
    ("trip_seconds", _L), ("trip_miles", _D),
    ("pickup_census_tract", _S), ("dropoff_census_tract", _S),
    ("pickup_community_area", _L), ("dropoff_community_area", _L),
    ("fare", _D), ("tips", _D), ("tolls", _D), ("extras", _D), ("trip_total", _D),
    ("payment_type", _S), ("company", _S),
    ("pickup_latitude", _D), ("pickup_longitude", _D), ("dropoff_latitude", _D), ("dropoff_longitude", _D),
    ("trip_date", _DATE),
)

# Daily station observations; readings arrive as text.
STATION_READINGS = _struct(
    ("stn", _S), ("wban", _S), ("date", _DATE), ("year", _S),
    ("temp", _S), ("count_temp", _L), ("dewp", _S), ("slp", _S), ("visib", _S),
    ("wdsp", _S), ("gust", _S), ("max", _S), ("min", _S),
    ("prcp", _S), ("flag_prcp", _S), ("sndp", _S), ("frshtt", _S),
)

# Landed responses of the fallback weather service.
FORECAST_PAYLOADS = _struct(
    ("fetch_id", _L), ("requested_date", _DATE), ("fetched_at", _TS),
    ("status_code", _L), ("payload", _S),
)

# Raw weather: one record per stored load of a day. date and load time are required.
RAW_WEATHER = _struct(
    ("date", _DATE, False), ("temperature", _D), ("humidity", _L), ("wind_speed", _D),
    ("precipitation", _D), ("weather_condition", _S), ("ingestion_timestamp", _TS, False),
)
RAW_WEATHER_COLUMNS = [f.name for f in RAW_WEATHER.fields]

# The part of a fallback response the loader reads: the first element of `days`.
PAYLOAD_DAYS = T.StructType([
    T.StructField("days", T.ArrayType(_struct(
        ("tempmax", _D), ("humidity", _D), ("windspeed", _D), ("precip", _D), ("conditions", _S),
    ))),
])
# The same array with every field as text, used only to tell an absent key from an explicit null.
PAYLOAD_DAY_KEYS = T.StructType([T.StructField("days", T.ArrayType(T.MapType(_S, _S)))])

SILVER_WEATHER_COLUMNS = [
    "date", "temperature", "humidity", "wind_speed", "precipitation", "weather_condition",
    "weather_category", "temperature_category",
]

SILVER_TRIP_COLUMNS = [c for c in RAW_TRIP_COLUMNS if c != "payment_type"] + [
    "trip_date", "trip_hour", "trip_day_of_week", "avg_speed_mph",
]

# Columns of a day that come from its weather row.
DAY_WEATHER_COLUMNS = [
    "weather_category", "temperature_category", "temperature", "precipitation", "wind_speed", "humidity",
]
DAY_KEYS = ["trip_date"] + DAY_WEATHER_COLUMNS

SILVER_TRIPS = T.StructType(
    [f for f in RAW_TRIPS.fields if f.name not in ("payment_type", "trip_date")]
    + [T.StructField("trip_date", _DATE), T.StructField("trip_hour", _L),
       T.StructField("trip_day_of_week", _L), T.StructField("avg_speed_mph", _D)]
)

SILVER_WEATHER = T.StructType(
    [f for f in RAW_WEATHER.fields if f.name != "ingestion_timestamp"]
    + [T.StructField("weather_category", _S), T.StructField("temperature_category", _S)]
)
