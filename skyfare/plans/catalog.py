"""Names for the stored layers, so that analysts and BI tools can query them with SQL.

Each layer is a database of the session's catalog, and each table names a folder of
the store. With a shared metastore the names outlast the session that gave them.
A session that has read a table before sees later loads after REFRESH TABLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import schemas
from skyfare.functions.calendar import DAY_NAMES
from skyfare.functions.labels import RAIN_BANDS
from skyfare.plans import loads
from skyfare.sources.layers import Layers, overwrite, read_or_empty

DRY, LIGHT, MODERATE, HEAVY = RAIN_BANDS
DASHBOARD_VIEW = f"""
SELECT daily.trip_date AS date, total_trips, avg_trip_duration_seconds / 60D AS avg_duration_minutes, avg_trip_miles,
       daily.temperature, weather.weather_condition, daily.weather_category, daily.temperature_category,
       daily.precipitation, daily.wind_speed, daily.humidity, total_revenue,
       CASE WHEN daily.precipitation = 0 THEN '{DRY}' WHEN daily.precipitation < 5 THEN '{LIGHT}'
            WHEN daily.precipitation < 15 THEN '{MODERATE}' ELSE '{HEAVY}' END AS rain_category,
       CAST(dayofweek(daily.trip_date) AS BIGINT) AS day_of_week,
       element_at(array({", ".join(f"'{name}'" for name in DAY_NAMES)}), dayofweek(daily.trip_date)) AS day_name
FROM {{gold}}.daily_summary AS daily LEFT JOIN {{silver}}.weather AS weather ON daily.trip_date = weather.date
"""


def _declare(spark: SparkSession, name: str, rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Names a folder of Parquet files as a table. Only a name given before is dropped, never files."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a table of its own, which publishing would delete")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    partitions = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    # Partitions are then found in the folder whenever a session first reads the table, so new days need no repair.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitions} LOCATION '{path}'")
    finally:
        spark.conf.set(setting, before)


def publish_layers(spark: SparkSession, layers: Layers, prefix: str = "") -> list[str]:
    """Names the tables of a layer store and the dashboard view in the catalog, and returns the names.

    The databases are raw, silver and gold, each with `prefix` before its name.
    gold.dashboard_view is the view for BI tools: one row per day with labels.
    Publishing again replaces names and contents.

    Tables are the store's own folders, so sessions started after a load see it.
    Only raw.trips is as new as the last publishing, as each load has a folder of its
    own in the store: it is the folder of a single load, or a copy of several.
    """
    raw_trips = loads.read_raw_trips(spark, layers)
    raw_folder = loads.only_trip_load(spark, layers)
    if raw_folder is None:
        raw_folder = layers.path("published", "raw_trips")
        overwrite(raw_trips, raw_folder, ["trip_date"])
    trips, weather_days = loads.read_silver(spark, layers)
    tables = {
        "raw.trips": (raw_trips, raw_folder, "trip_date"),
        "raw.weather": (read_or_empty(spark, layers.raw_weather, schemas.RAW_WEATHER), layers.raw_weather, None),
        # A table's partition columns come last.
        "silver.trips": (trips.select(*[c for c in trips.columns if c != "trip_date"], "trip_date"),
                         layers.silver_trips, "trip_date"),
        "silver.weather": (weather_days, layers.silver_weather, None),
        "gold.daily_summary": (loads.read_daily_gold(spark, layers), layers.daily_summary, None),
        "gold.hourly_analysis": (spark.read.parquet(layers.hourly_analysis), layers.hourly_analysis, None),
    }
    for layer in ("raw", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer}")
    for name, (rows, path, partition_by) in tables.items():
        _declare(spark, prefix + name, rows, path, partition_by)
    view = f"{prefix}gold.dashboard_view"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS " + DASHBOARD_VIEW.format(gold=f"{prefix}gold", silver=f"{prefix}silver"))
    return [*(prefix + name for name in tables), view]


def published_objects(spark: SparkSession, names: list[str]) -> DataFrame:
    """What a new session finds under published names: layer, name, kind, column_count and row_count."""
    reader, found = spark.newSession(), []
    for full_name in names:
        layer, name = full_name.split(".")
        table = reader.table(full_name)
        kind = "view" if reader.catalog.getTable(full_name).tableType == "VIEW" else "table"
        found.append((layer, name, kind, len(table.columns), table.count()))
    return spark.createDataFrame(found, "layer string, name string, kind string, column_count long, row_count long")
