"""Working shifts of cabs: runs of trips without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.operators.raw import RAW_TRIPS_SQL
from skyfare.operators.silver import SILVER_TRIPS_SQL

SHIFT_BREAK_HOURS = 8
MICROS = 1_000_000


def cab_shifts(silver_trips: DataFrame, break_hours: int = SHIFT_BREAK_HOURS) -> DataFrame:
    """One row per cab and shift, with the time driven, the time idle and the revenue.

    A shift ends when the next trip starts more than break_hours after the
    latest end so far. Overlapping trips count once as occupied time.

    Trips are first merged per cab and start time. A cab's rows are then
    bounded by the start times in the window, however many trips it has.
    """
    start = F.unix_micros("trip_start_timestamp")
    starts = (silver_trips.where("taxi_id is not null")
              .select("taxi_id", "trip_total", start.alias("start"), (start + F.col("trip_seconds") * MICROS).alias("end"))
              .groupBy("taxi_id", "start")
              .agg(F.max("end").alias("end"), F.count("*").alias("trips"), F.sum("trip_total").alias("revenue")))
    in_order = Window.partitionBy("taxi_id").orderBy("start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    new_shift = F.col("earlier_end").isNull() | (F.col("start") - F.col("earlier_end") > break_hours * 3600 * MICROS)
    newly_occupied = F.greatest(F.col("end") - F.greatest("start", "earlier_end"), F.lit(0))
    shifts = (starts.withColumn("earlier_end", F.max("end").over(earlier))
              .withColumn("shift", F.sum(new_shift.cast("int")).over(in_order))
              .groupBy("taxi_id", "shift")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"),
                   F.sum(newly_occupied).alias("occupied"), F.sum("revenue").alias("revenue")))
    return shifts.select(
        "taxi_id", F.timestamp_micros("start").alias("shift_start"), F.timestamp_micros("end").alias("shift_end"),
        "trips", F.expr(f"occupied div {MICROS}").alias("occupied_seconds"),
        F.expr(f"(end - start - occupied) div {MICROS}").alias("idle_seconds"), "revenue")


# Reference SQL (DuckDB): a second is occupied if it lies in one of the islands of overlapping trips.
CAB_SHIFTS_SQL = "WITH " + RAW_TRIPS_SQL + "," + SILVER_TRIPS_SQL + """,
trips AS (
  SELECT taxi_id, trip_total, trip_start_timestamp AS s, trip_start_timestamp + to_seconds(trip_seconds) AS e
  FROM silver_trips WHERE taxi_id IS NOT NULL
),
gaps AS (
  SELECT *, max(e) OVER (PARTITION BY taxi_id ORDER BY s GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM trips
),
numbered AS (
  SELECT *, count(DISTINCT s) FILTER (WHERE before IS NULL OR s > before + INTERVAL 8 HOUR) OVER earlier AS shift,
         count(DISTINCT s) FILTER (WHERE before IS NULL OR s > before) OVER earlier AS island
  FROM gaps WINDOW earlier AS (PARTITION BY taxi_id ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
islands AS (
  SELECT taxi_id, shift, island, min(s) AS s, max(e) AS e, count(*) AS trips, sum(trip_total) AS revenue
  FROM numbered GROUP BY ALL
)
SELECT taxi_id, min(s) AS shift_start, max(e) AS shift_end, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(epoch(e) - epoch(s)) AS BIGINT) AS occupied_seconds,
       CAST(epoch(max(e)) - epoch(min(s)) - sum(epoch(e) - epoch(s)) AS BIGINT) AS idle_seconds,
       sum(revenue) AS revenue
FROM islands GROUP BY taxi_id, shift
"""
