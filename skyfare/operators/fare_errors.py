"""Trips whose charged total cannot be right, judged by what trips of their length usually cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.operators.raw import RAW_TRIPS_SQL
from skyfare.operators.silver import SILVER_TRIPS_SQL
from skyfare.operators.stats import exact_medians, histogram

TIMES_TYPICAL = 10.0


def _total() -> Column:
    return F.when(~F.isnan("trip_total"), F.col("trip_total"))


def typical_totals(silver_trips: DataFrame) -> DataFrame:
    """The median total of the trips of each whole number of miles: whole_miles and typical_total."""
    totals = silver_trips.select(F.floor("trip_miles").alias("whole_miles"), _total().alias("total"))
    return exact_medians(histogram(totals, ["whole_miles"], "total"), ["whole_miles"], "total", "typical_total")


def with_fare_errors(silver_trips: DataFrame, typical: DataFrame, times: float = TIMES_TYPICAL) -> DataFrame:
    """Silver trips with typical_total and fare_error, true for a total of more than `times` the typical one.

    A trip without a total, or whose typical total is not above 0, is no error.
    """
    wrong = (F.col("typical_total") > 0) & (_total() > times * F.col("typical_total"))
    return (silver_trips.withColumn("whole_miles", F.floor("trip_miles")).join(typical, "whole_miles", "left")
            .drop("whole_miles").withColumn("fare_error", F.coalesce(wrong, F.lit(False))))


def revenue_by_day(judged_trips: DataFrame) -> DataFrame:
    """Revenue of each date with all trips, of the errors alone, and without them."""
    wrong = F.when(F.col("fare_error"), _total())
    return judged_trips.groupBy("trip_date").agg(
        F.sum(_total()).alias("total_revenue"), F.count_if("fare_error").alias("error_trips"),
        F.coalesce(F.sum(wrong), F.lit(0.0)).alias("error_revenue"),
        F.sum(F.when(~F.col("fare_error"), _total())).alias("corrected_revenue"))


# --- Reference SQL (DuckDB) ---

REVENUE_WITHOUT_FARE_ERRORS_SQL = "WITH " + RAW_TRIPS_SQL + "," + SILVER_TRIPS_SQL + """,
charged AS (
  SELECT trip_date, floor(trip_miles) AS miles, CASE WHEN NOT isnan(trip_total) THEN trip_total END AS total FROM silver_trips
), judged AS (
  SELECT *, median(total) OVER (PARTITION BY miles) AS typical FROM charged
), flagged AS (
  SELECT *, coalesce(typical > 0 AND total > 10 * typical, false) AS wrong FROM judged
)
SELECT trip_date, sum(total) AS total_revenue, count(*) FILTER (wrong) AS error_trips,
       coalesce(sum(total) FILTER (wrong), 0) AS error_revenue, sum(total) FILTER (NOT wrong) AS corrected_revenue
FROM flagged GROUP BY trip_date
"""
