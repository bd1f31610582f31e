"""Incremental maintenance of silver trips and gold, rewriting only the dates that change.

Silver trips are upserted by unique_key: for the keys of an increment, the
stored rows and the new rows compete under the same order as a full rebuild,
so the table always equals a rebuild over everything received. Only the
trip_date partitions that lose or gain a row are rewritten; a partition left
without rows is cleared. Daily and hourly gold are then recomputed for those
dates, and for dates whose weather was loaded since, in the tables that full
builds write. The increment itself is added to raw trips first, so a later
rebuild of silver from raw holds it too.

The dates a merge changes are logged in the store before silver is rewritten
and signed off after gold is, so a run that stops in between is made good by
the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare import schemas
from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators import gold, silver, sketches
from skyfare.plans import loads
from skyfare.plans.ledger import Ledger
from skyfare.sources.layers import Layers, append, overwrite, overwrite_partitions, read_or_empty, read_table

CHANGES_SCHEMA = "change_id string, trip_date date, refreshed boolean"


def _on_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of a date-partitioned table on the given days.

    The days, at most one per partition, become a literal list, which prunes
    the table's partitions at planning time.
    """
    wanted = [r[0] for r in days.collect()]
    return table.where(F.col("trip_date").isin(wanted)) if wanted else table.limit(0)


def clear_partitions(spark: SparkSession, path: str, column: str, values: Iterable, schema) -> None:
    """Empties the given date partitions of a path-based table (a static-partition overwrite with no rows)."""
    values = list(values)
    if not values:
        return
    name = f"skyfare_partitions_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                          for f in schema.fields if f.name != column)
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = DATE'{value.isoformat()}') "
                      f"SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_silver_trips(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_table(spark, path, schemas.SILVER_TRIPS)
    return None if table is None else table.select(*schemas.SILVER_TRIP_COLUMNS)


def merge_silver_trips(spark: SparkSession, increment_raw: DataFrame, silver_path: str,
                       before_write: Callable[[DataFrame], None] = lambda dates: None,
                       by_day: bool = False) -> DataFrame:
    """Upserts an increment of raw trips into silver trips; returns the trip dates it rewrote.

    before_write gets these dates before anything is written. by_day says that the increment
    is read from day folders, so that its rows need not be gathered by day again.

    Only trips of which the table holds another version compete. They are found from
    hashes, so that neither the table nor the increment is shuffled as a whole.
    """
    # An increment may be a small part of a large export, and is gone through three times: it is read once and stored.
    incoming = silver.silver_trips_in_place(increment_raw.checkpoint(eager=True)).checkpoint(eager=True)
    current = read_silver_trips(spark, silver_path)
    if current is None:
        dates = incoming.select("trip_date").distinct().checkpoint(eager=True)
        before_write(dates)
        overwrite_partitions(incoming, silver_path, ["trip_date"], by_day)
        return dates
    # Find the days holding stored versions of the incoming keys from two columns only, then read
    # whole rows from just those day partitions.
    key = silver.key_hash().alias("_hash")
    versions = incoming.select(key, silver.version_hash(incoming).alias("_new"))
    old_days = current.select(key, "trip_date").join(versions, "_hash", "left_semi").select("trip_date").distinct()
    old = _on_days(current, old_days)
    known = (versions.join(old.select(key, silver.version_hash(old).alias("_old")), "_hash")
             .groupBy("_hash").agg(F.bool_and(F.col("_new") == F.col("_old")).alias("_same")).checkpoint(eager=True))
    rivals = silver.copied(known.where("not _same").select("_hash").checkpoint(eager=True))

    def rows(trips: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
        return trips.withColumn("_hash", silver.key_hash()).join(hashes, "_hash", how).drop("_hash")

    fresh = (rows(incoming, silver.copied(known.select("_hash")), "left_anti") if incoming.count() > known.count()
             else incoming.limit(0))
    stored = rows(old, rivals, "left_semi").checkpoint(eager=True)
    tie_break = [c for c in schemas.RAW_TRIP_COLUMNS
                 if c not in ("unique_key", "trip_start_timestamp", "payment_type")]
    winners = silver.keep_latest(stored.unionByName(rows(incoming, rivals, "left_semi")), "unique_key",
                                 "trip_start_timestamp", tie_break).checkpoint(eager=True)
    # A key whose stored row wins again changes nothing.
    changed = winners.subtract(stored).union(stored.subtract(winners))
    fresh_days = fresh.select("trip_date").distinct().checkpoint(eager=True)
    affected = fresh_days.union(changed.select("trip_date")).distinct().checkpoint(eager=True)
    if affected.isEmpty():
        return affected
    before_write(affected)
    # Spark cannot overwrite what the same plan reads, so the table's own rows are stored first.
    kept = rows(_on_days(current, affected), rivals, "left_anti").checkpoint(eager=True)
    won = _on_days(winners, affected)
    content = (kept.unionByName(fresh if by_day else fresh.hint("rebalance", "trip_date"))
               .unionByName(won.hint("rebalance", "trip_date")))
    overwrite_partitions(content, silver_path, ["trip_date"], True)
    filled = fresh_days.union(kept.select("trip_date")).union(won.select("trip_date")).distinct()
    emptied = affected.join(filled, "trip_date", "left_anti")
    clear_partitions(spark, silver_path, "trip_date", [r[0] for r in emptied.collect()], schemas.SILVER_TRIPS)
    return affected


def refresh_gold(spark: SparkSession, layers: Layers, dates: DataFrame,
                 window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Recomputes stored daily and hourly gold for the given dates only; dates and hours without trips lose their row.

    The rows of other dates are kept as they are. Both tables are small, so they are written anew as a whole.
    """
    started = loads.start_time(spark)
    dates = dates.select("trip_date").distinct().checkpoint(eager=True)
    if dates.isEmpty():
        return
    trips, weather_days = loads.read_silver(spark, layers)
    trips = _on_days(trips, dates)
    tables = [("daily gold", layers.daily_summary, gold.daily_summary),
              ("hourly gold", layers.hourly_analysis, gold.hourly_analysis)]
    if loads.has_sketches(spark, layers):
        tables.append(("hourly sketches", layers.hourly_sketches, sketches.hourly_sketches))
    for subject, path, build in tables:
        rows = build(trips, weather_days, window)
        rows = rows.unionByName(spark.read.parquet(path).join(dates, "trip_date", "left_anti")).checkpoint(eager=True)
        with Ledger(spark, layers).rewriting(subject):
            loads.write_gold(rows, path)
    loads.log_build(spark, layers, "daily_summary", started, dates)


def _changes(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_or_empty(spark, layers.path("meta", "changes"), T.StructType.fromDDL(CHANGES_SCHEMA))


def pending_dates(spark: SparkSession, layers: Layers) -> DataFrame:
    """change_id and trip_date of silver changes that daily gold does not show yet."""
    changes = _changes(spark, layers)
    return (changes.where("not refreshed").select("change_id", "trip_date")
            .join(changes.where("refreshed").select("change_id"), "change_id", "left_anti"))


def _name_of(increment_raw: DataFrame) -> str:
    """A name that the same rows always get, in any order."""
    digest = F.sum(F.xxhash64(*sorted(increment_raw.columns)).cast("decimal(38,0)"))
    return "{}-{}".format(*increment_raw.agg(F.count("*"), F.coalesce(F.abs(digest), F.lit(0))).first())


def merge_trips(spark: SparkSession, increment_raw: DataFrame, layers: Layers, load_id: str | None = None) -> DataFrame:
    """Adds an increment to raw trips and merges it into silver trips; returns the trip dates that changed.

    load_id names the increment; one that is stored already is not stored again. Without it
    the rows themselves give the name, so repeating a stopped merge adds nothing twice.
    The dates stay pending until update_gold has run.
    """
    ledger, load_id = Ledger(spark, layers), load_id or _name_of(increment_raw)
    if load_id not in ledger.items("trip load", "stored"):
        overwrite(increment_raw.select(*schemas.RAW_TRIPS.names), loads.trip_load_path(layers, load_id), ["trip_date"])
        ledger.note("trip load", [load_id], "stored")
    return merge_new_loads(spark, layers)


def merge_new_loads(spark: SparkSession, layers: Layers) -> DataFrame:
    """Merges all stored loads of trips that silver trips does not hold yet; returns the trip dates that changed.

    Where silver trips are missing, or an earlier rewrite was cut off, they are built anew from raw trips.
    """
    ledger, change = Ledger(spark, layers), uuid.uuid4().hex
    if ledger.cut_off("silver trips") or read_table(spark, layers.silver_trips, schemas.SILVER_TRIPS) is None:
        _log_change(spark.createDataFrame([(None,)], "trip_date date"), layers, change)
        loads.build_silver_trips(spark, layers)
        return loads.read_silver_trips(spark, layers).select("trip_date").distinct()
    new = ledger.items("trip load", "stored", but_not="merged")
    if not new:
        return spark.createDataFrame([], "trip_date date")
    with_load = T.StructType([*schemas.RAW_TRIPS.fields, T.StructField("load_id", T.StringType())])
    increment = read_or_empty(spark, layers.raw_trips, with_load).where(F.col("load_id").isin(new))
    with ledger.rewriting("silver trips"):
        dates = merge_silver_trips(spark, increment.select(*schemas.RAW_TRIPS.names), layers.silver_trips,
                                   lambda dates: _log_change(dates, layers, change), by_day=len(new) == 1)
    ledger.note("trip load", new, "merged")
    return dates


def _log_change(dates: DataFrame, layers: Layers, change: str) -> None:
    """Logs dates whose gold rows are to be computed anew; a null date stands for all."""
    append(dates.select(F.lit(change).alias("change_id"), "trip_date", F.lit(False).alias("refreshed")),
           layers.path("meta", "changes"))


def update_gold(spark: SparkSession, layers: Layers, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Brings daily and hourly gold up to date with merged trips and with weather loaded since they were built.

    A table that is missing, or whose rewrite was cut off, is built as a whole.
    """
    loads.build_silver_weather(spark, layers, window)
    pending = pending_dates(spark, layers).checkpoint(eager=True)
    ledger = Ledger(spark, layers)
    broken = ledger.cut_off("hourly sketches") or any(
        read_table(spark, path) is None or ledger.cut_off(subject) for subject, path in (
            ("daily gold", layers.daily_summary), ("hourly gold", layers.hourly_analysis)))
    if broken or not pending.where("trip_date is null").isEmpty():
        loads.build_gold(spark, layers, window)
    else:
        dates = pending.select("trip_date").union(loads.stale_gold_days(spark, layers, window).select("trip_date"))
        refresh_gold(spark, layers, dates, window)
    signed_off = pending.select("change_id").distinct().select(
        "change_id", F.lit(None).cast("date").alias("trip_date"), F.lit(True).alias("refreshed"))
    if not pending.isEmpty():
        append(signed_off, layers.path("meta", "changes"))
