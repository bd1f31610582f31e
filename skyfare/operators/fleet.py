"""How many cabs carry passengers at any time, by a sweep over the starts and ends of their trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.running import running_totals
from skyfare.operators.silver import SILVER_TRIPS_SQL
from skyfare.operators.raw import RAW_TRIPS_SQL

SLOT = 15 * 60 * 1_000_000  # microseconds


def _micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


def busy_changes(trips: DataFrame, until: int) -> DataFrame:
    """When each cab starts (+1) and stops (-1) being busy: taxi_id, at (microseconds) and change.

    Trips of a cab that overlap, or follow each other without a gap, are one busy time.
    """
    start = F.unix_micros("trip_start_timestamp")
    # Nothing after `until` matters, and a duration beyond years could not be added.
    end = F.least(start + F.least("trip_seconds", F.lit(1_000_000_000)) * 1_000_000, F.lit(until))
    ends = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))
    # At most one row for a cab and a moment, so a trip that ends as the next starts changes nothing.
    steps = (trips.where("taxi_id is not null").select("taxi_id", F.explode(ends).alias("e")).select("taxi_id", "e.*")
             .groupBy("taxi_id", "at").agg(F.sum("step").alias("step")).where("step <> 0").checkpoint())
    under_way = running_totals(steps, ["taxi_id"], ["at"], {"trips": ("sum", F.col("step"))})
    before = F.col("trips") - F.col("step")
    change = (F.col("trips") > 0).cast("int") - (before > 0).cast("int")
    return under_way.select("taxi_id", "at", change.alias("change")).where("change <> 0")


def cabs_in_use(silver_trips: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Busy cabs for each quarter hour of the window: slot_start, busy_cabs and peak_cabs.

    busy_cabs counts cabs that are busy at any moment of the slot, peak_cabs the
    most that are busy at one moment. A trip's end no longer counts.
    """
    first, until = _micros(window.start), _micros(window.end) + 86_400_000_000
    changes = busy_changes(silver_trips, until).withColumn("slot", F.col("at") - F.pmod("at", F.lit(SLOT))).checkpoint()

    # A cab that is free as the slot begins adds to it if its first change there makes it busy.
    inside = changes.where("at > slot")
    joined = (inside.groupBy("slot", "taxi_id").agg(F.min(F.struct("at", "change")).alias("first"))
              .groupBy("slot").agg(F.sum((F.col("first.change") > 0).cast("long")).alias("joined")))
    # One row for each moment with a change: their number is bounded by the window's seconds.
    moments = inside.groupBy("slot", "at").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("slot").orderBy("at"))
    highest = moments.withColumn("so_far", so_far).groupBy("slot").agg(F.max("so_far").alias("rise"))
    net = changes.groupBy("slot").agg(F.sum("change").alias("net"),
                                      F.sum(F.when(F.col("at") == F.col("slot"), F.col("change"))).alias("at_start"))
    slots = silver_trips.sparkSession.range(first, until, SLOT).withColumnRenamed("id", "slot")
    zero = F.lit(0).cast("long")
    every = (slots.join(net, "slot", "left").join(joined, "slot", "left").join(highest, "slot", "left")
             .select("slot", *[F.coalesce(c, zero).alias(c) for c in ("net", "at_start", "joined", "rise")]))
    # One row per slot, at most 96 a day, so a window over all of them is small.
    earlier = F.coalesce(F.sum("net").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), zero)
    return every.withColumn("busy", earlier + F.col("at_start")).select(
        F.timestamp_micros("slot").alias("slot_start"), (F.col("busy") + F.col("joined")).alias("busy_cabs"),
        (F.col("busy") + F.greatest("rise", zero)).alias("peak_cabs"))


# --- Reference SQL (DuckDB): every slot, and every start of a trip in it, against all trips. ---

CABS_IN_USE_SQL = "WITH " + RAW_TRIPS_SQL + "," + SILVER_TRIPS_SQL + """,
trips AS (
  SELECT taxi_id, timezone('UTC', trip_start_timestamp) AS low,
         timezone('UTC', trip_start_timestamp) + to_seconds(trip_seconds) AS high
  FROM silver_trips WHERE taxi_id IS NOT NULL
), slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-06-01', TIMESTAMP '2023-12-31 23:45', INTERVAL 15 MINUTE)) AS slot
), busy AS (
  SELECT slot, count(DISTINCT taxi_id) AS cabs FROM slots JOIN trips ON low < slot + INTERVAL 15 MINUTE AND high > slot
  GROUP BY slot
), moments AS (
  SELECT slot AS moment FROM slots UNION SELECT low FROM trips
), levels AS (
  SELECT moment, count(DISTINCT taxi_id) AS cabs FROM moments JOIN trips ON low <= moment AND high > moment GROUP BY moment
), peaks AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, moment) AS slot, max(cabs) AS cabs FROM levels GROUP BY 1
)
SELECT slot AS slot_start, coalesce(busy.cabs, 0) AS busy_cabs, coalesce(peaks.cabs, 0) AS peak_cabs
FROM slots LEFT JOIN busy USING (slot) LEFT JOIN peaks USING (slot)
"""
