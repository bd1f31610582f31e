"""Distinct cabs and median duration of any set of gold rows, from summaries that can be merged.

Neither figure adds up from hourly ones. Each hour therefore keeps a sketch of
its cabs and one of its durations; merged, they answer for any weeks, months or
rainy evenings without a look at the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_WINDOW, AnalysisWindow

# 2^13 slots: distinct counts are off by about 1.2 % (one standard deviation), so 5 % is out of reach.
CAB_SKETCH_BITS = 13
# Ranks are off by about 0.3 %.
DURATION_SKETCH_SIZE = 1000


def hourly_sketches(silver_trips: DataFrame, silver_weather: DataFrame | None = None,
                    window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """For each row of hourly gold (trip_date, trip_hour): total_trips, and sketches of its cabs and durations.

    Weather and window are taken, and not needed, so that all gold tables are built alike.
    """
    return silver_trips.groupBy("trip_date", "trip_hour").agg(
        F.count("*").alias("total_trips"), F.hll_sketch_agg("taxi_id", CAB_SKETCH_BITS).alias("cabs"),
        F.kll_sketch_agg_bigint("trip_seconds", DURATION_SKETCH_SIZE).alias("durations"))


def merged_figures(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """total_trips, unique_taxis and median_trip_duration_seconds of each group of hourly sketches."""
    merged = sketches.groupBy(*by).agg(F.sum("total_trips").alias("total_trips"), F.hll_union_agg("cabs").alias("_cabs"),
                                       F.kll_merge_agg_bigint("durations").alias("_durations"))
    return (merged.withColumn("unique_taxis", F.coalesce(F.hll_sketch_estimate("_cabs"), F.lit(0)))
            .withColumn("median_trip_duration_seconds", F.kll_sketch_get_quantile_bigint("_durations", F.lit(0.5)))
            .drop("_cabs", "_durations"))


def calendar_figures(sketches: DataFrame) -> DataFrame:
    """The figures of each calendar week (from Monday) and month with trips."""
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("trip_date", p).alias("period_start")) for p in ("week", "month")]
    rows = sketches.withColumn("_in", F.explode(F.array(*periods))).select("*", "_in.*")
    return merged_figures(rows, "period", "period_start")
