"""Table builds and the two scheduled runs: the first full load and the daily refresh.

Each layer is written before the next one reads it, so a rerun starts from
stored tables rather than from a long lineage, and a lost executor costs at
most the stage it was running.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare import schemas
from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, MIN_WEATHER_DAYS, AnalysisWindow
from skyfare.operators import fare_errors, gold, quality, raw, silver, sketches, weather
from skyfare.plans.ingest import BackfillResult, backfill_weather, ingest_weather_day
from skyfare.plans.ledger import Ledger
from skyfare.sources.layers import Layers, append, declare, overwrite, read_or_empty
from skyfare.sources.tables import SourceTables


def create_raw_tables(spark: SparkSession, layers: Layers) -> None:
    """Declares the raw trips table (partitioned by trip_date) and the raw weather table, if absent.

    Raw weather stays unpartitioned: it holds one small row per loaded day.
    """
    declare(spark, layers.raw_trips, schemas.RAW_TRIPS, ["trip_date"])
    declare(spark, layers.raw_weather, schemas.RAW_WEATHER)


FIRST_LOAD = "first"


def trip_load_path(layers: Layers, load_id: str) -> str:
    """Each load of trips has a folder of its own in the raw trips table, so a repeated load replaces itself."""
    return f"{layers.raw_trips}/load_id={load_id}"


def load_raw_trips(spark: SparkSession, sources: SourceTables, layers: Layers,
                   window: AnalysisWindow = DEFAULT_WINDOW) -> bool:
    """Declares raw trips if absent and loads the export into it when it is missing or empty.

    Returns whether rows were loaded. Files of an interrupted write may stay
    visible, so the store notes when a load starts and ends; a load that only
    started is done again from scratch, replacing what it left.
    """
    create_raw_tables(spark, layers)
    ledger = Ledger(spark, layers)
    if not ledger.cut_off("first trip load") and not quality.needs_load(read_raw_trips(spark, layers)):
        return False
    with ledger.rewriting("first trip load"):
        overwrite(raw.raw_trip_rows(sources.trip_records(), window), trip_load_path(layers, FIRST_LOAD), ["trip_date"])
    ledger.note("trip load", [FIRST_LOAD], "stored")
    return True


def build_silver_trips(spark: SparkSession, layers: Layers) -> None:
    """Replaces silver trips, partitioned by trip_date, from all loads of raw trips.

    A single load lies in the same day folders already, so its rows are written where they are
    read. Those of several loads are gathered by day, so that small loads do not leave small files.
    """
    ledger = Ledger(spark, layers)
    new = ledger.items("trip load", "stored", but_not="merged")
    in_place = count_trip_loads(spark, layers) <= 1
    with ledger.rewriting("silver trips"):
        overwrite(silver.silver_trips_in_place(read_raw_trips(spark, layers)), layers.silver_trips, ["trip_date"],
                  in_place)
    ledger.note("trip load", new, "merged")


def build_silver_weather(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Replaces silver weather from raw weather."""
    raw_weather = read_or_empty(spark, layers.raw_weather, schemas.RAW_WEATHER)
    overwrite(silver.silver_weather(raw_weather, window), layers.silver_weather)


def build_silver(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Replaces both silver tables from the raw tables."""
    build_silver_trips(spark, layers)
    build_silver_weather(spark, layers, window)


def read_silver_trips(spark: SparkSession, layers: Layers) -> DataFrame:
    """Stored silver trips, columns in table order (the partition column included)."""
    return spark.read.schema(schemas.SILVER_TRIPS).parquet(layers.silver_trips).select(*schemas.SILVER_TRIP_COLUMNS)


def read_silver(spark: SparkSession, layers: Layers) -> tuple[DataFrame, DataFrame]:
    """Stored silver trips and weather."""
    return read_silver_trips(spark, layers), spark.read.schema(schemas.SILVER_WEATHER).parquet(layers.silver_weather)


def read_raw_trips(spark: SparkSession, layers: Layers) -> DataFrame:
    """Stored raw trips of all loads, without the folders' load_id; empty where the table is missing."""
    return read_or_empty(spark, layers.raw_trips, schemas.RAW_TRIPS).select(*schemas.RAW_TRIPS.names)


def _trip_load_ids(spark: SparkSession, layers: Layers) -> DataFrame:
    with_load = T.StructType([*schemas.RAW_TRIPS.fields, T.StructField("load_id", T.StringType())])
    return read_or_empty(spark, layers.raw_trips, with_load).select("load_id").distinct()


def count_trip_loads(spark: SparkSession, layers: Layers) -> int:
    return _trip_load_ids(spark, layers).count()


def only_trip_load(spark: SparkSession, layers: Layers) -> str | None:
    """The folder that holds all raw trips, if they came in a single load."""
    ids = [row.load_id for row in _trip_load_ids(spark, layers).limit(2).collect()]
    return trip_load_path(layers, ids[0]) if len(ids) == 1 and ids[0] is not None else None


def read_daily_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    return spark.read.parquet(layers.daily_summary)


def write_gold(rows: DataFrame, path: str) -> None:
    """Replaces a gold table with one file: it has at most one row for each hour of the window."""
    overwrite(rows.coalesce(1), path)


# A null date stands for a build of the whole table.
BUILD_LOG_SCHEMA = "table_name string, built_at timestamp, trip_date date"


def log_build(spark: SparkSession, layers: Layers, table: str, built_at: DataFrame,
              dates: DataFrame | None = None) -> None:
    """Logs when a table was built: as a whole, or for each of the given dates (trip_date)."""
    rows = built_at.select(F.lit(table).alias("table_name"), "built_at")
    rows = (rows.withColumn("trip_date", F.lit(None).cast("date")) if dates is None
            else dates.select("trip_date").join(F.broadcast(rows)).select("table_name", "built_at", "trip_date"))
    append(rows, layers.path("meta", "builds"))


def start_time(spark: SparkSession) -> DataFrame:
    """The current time as one stored row, built_at."""
    return spark.range(1).select(F.current_timestamp().alias("built_at")).checkpoint(eager=True)


def build_daily_summary(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Replaces the daily gold table from stored silver and logs the build's start time."""
    started = start_time(spark)
    trips, weather_days = read_silver(spark, layers)
    rows = gold.daily_summary(trips, weather_days, window).checkpoint()  # so that the one writer does not compute
    with Ledger(spark, layers).rewriting("daily gold"):
        write_gold(rows, layers.daily_summary)
    log_build(spark, layers, "daily_summary", started)


def build_hourly_analysis(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Replaces the hourly gold table from stored silver."""
    trips, weather_days = read_silver(spark, layers)
    rows = gold.hourly_analysis(trips, weather_days, window).checkpoint()
    with Ledger(spark, layers).rewriting("hourly gold"):
        write_gold(rows, layers.hourly_analysis)


def build_hourly_sketches(spark: SparkSession, layers: Layers) -> None:
    """Replaces the mergeable summaries next to hourly gold. A store that has them keeps them current from then on."""
    rows = sketches.hourly_sketches(read_silver_trips(spark, layers)).checkpoint()
    with Ledger(spark, layers).rewriting("hourly sketches"):
        write_gold(rows, layers.hourly_sketches)


def build_gold(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Replaces the daily and hourly gold tables from stored silver, and the hourly sketches if the store has them."""
    build_daily_summary(spark, layers, window)
    build_hourly_analysis(spark, layers, window)
    if has_sketches(spark, layers):
        build_hourly_sketches(spark, layers)


def set_fare_errors_apart(spark: SparkSession, layers: Layers) -> DataFrame:
    """Stores trips whose total cannot be right in a table of their own; returns revenue per day with and without them.

    Silver and gold stay as they are. What trips usually cost is stored first, so
    that Spark knows its size when it chooses how to join it.
    """
    trips = read_silver_trips(spark, layers)
    usual = layers.path("quarantine", "typical_totals")
    overwrite(fare_errors.typical_totals(trips), usual)
    judged = fare_errors.with_fare_errors(trips, spark.read.parquet(usual))
    overwrite(judged.where("fare_error").drop("fare_error"), layers.path("quarantine", "fare_errors"))
    return fare_errors.revenue_by_day(judged)


def has_sketches(spark: SparkSession, layers: Layers) -> bool:
    return bool(Ledger(spark, layers).items("hourly sketches", "begun"))


def check_layers(spark: SparkSession, layers: Layers, fail_on_violation: bool = True) -> DataFrame:
    """Runs the seven checks on stored silver and gold; raises on a violation unless told not to."""
    trips, weather_days = read_silver(spark, layers)
    daily = read_daily_gold(spark, layers)
    report = quality.run_checks({"silver_trips": trips, "silver_weather": weather_days,
                                 "daily_summary": daily}).checkpoint(eager=True)
    failed = quality.failed_checks(report)
    if failed and fail_on_violation:
        raise quality.QualityCheckFailed(failed)
    return report


@dataclass
class RunResult:
    daily: DataFrame
    checks: DataFrame
    trips_loaded: bool = False
    backfill: BackfillResult | None = None
    coverage: DataFrame | None = None


def historical_load(spark: SparkSession, sources: SourceTables, layers: Layers,
                    window: AnalysisWindow = DEFAULT_WINDOW, station: str = DEFAULT_STATION,
                    now: dt.datetime | None = None, fail_on_violation: bool = True) -> RunResult:
    """First full load: raw trips if empty, weather backfill, coverage report, silver, gold, checks.

    Every step is safe to repeat, so a stopped run is finished by running it again.
    """
    trips_loaded = load_raw_trips(spark, sources, layers, window)
    backfill = backfill_weather(spark, sources, layers, window, station, now)
    coverage = weather.weather_coverage(spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather),
                                        window, MIN_WEATHER_DAYS).checkpoint(eager=True)
    build_silver(spark, layers, window)
    build_gold(spark, layers, window)
    checks = check_layers(spark, layers, fail_on_violation)
    return RunResult(read_daily_gold(spark, layers), checks, trips_loaded, backfill, coverage)


def daily_refresh(spark: SparkSession, sources: SourceTables, layers: Layers,
                  day: str | dt.date | None = None, window: AnalysisWindow = DEFAULT_WINDOW,
                  station: str = DEFAULT_STATION, now: dt.datetime | None = None,
                  fail_on_violation: bool = True) -> RunResult:
    """Daily run: the day's weather unless stored (yesterday by default), then silver, gold, checks.

    No trips are loaded. A day outside the window changes raw weather only.
    """
    ingest_weather_day(spark, sources, layers, day, station, now)
    build_silver(spark, layers, window)
    build_gold(spark, layers, window)
    checks = check_layers(spark, layers, fail_on_violation)
    return RunResult(read_daily_gold(spark, layers), checks)


def seed_raw_weather(spark: SparkSession, sources: SourceTables, layers: Layers) -> None:
    """Copies the raw weather of earlier loads into a layer store."""
    overwrite(sources.weather_loaded(), layers.raw_weather)


def stale_gold_days(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily gold days whose raw weather was loaded after the day's gold was last built.

    Such a day's gold row still shows the weather it had at build time, so the
    next refresh must recompute it. A refresh of single days counts for these.
    """
    builds = (read_or_empty(spark, layers.path("meta", "builds"), T.StructType.fromDDL(BUILD_LOG_SCHEMA))
              .where(F.col("table_name") == "daily_summary"))
    whole = builds.where("trip_date is null").agg(F.max("built_at").alias("whole_built_at"))
    by_day = builds.where("trip_date is not null").groupBy("trip_date").agg(F.max("built_at").alias("day_built_at"))
    loads_per_day = (weather.stored_dates_with_load_time(
        spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather), window)
        .withColumnRenamed("date", "trip_date"))
    return (read_daily_gold(spark, layers).select("trip_date").join(loads_per_day, "trip_date")
            .join(F.broadcast(whole)).join(by_day, "trip_date", "left")
            .withColumn("gold_built_at", F.greatest("whole_built_at", "day_built_at"))
            .where(F.col("weather_loaded_at") > F.col("gold_built_at"))
            .select("trip_date", "weather_loaded_at", "gold_built_at"))
