"""Days held against like days: unusual days, what rain does, and how fast the city ran.

The first two work on daily gold, one row per day. Like days are found by
equi-joins on shifted dates, so no step gathers a whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.gold import attach_weather
from skyfare.operators.reports import HISTORICAL_LOAD_SQL

# Days beyond these hold a station's codes for missing values, not weather.
MOST_CELSIUS, MOST_MM = 60, 1_000


def _size(value: str | F.Column) -> F.Column:
    return F.abs(F.col(value) if isinstance(value, str) else value)


def unusual_days(daily: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, times: float = 5.0,
                 weeks: int = 4) -> DataFrame:
    """Trips and mean minutes of every date of the window, and whether they break their usual course.

    What is expected is the median of the same weekday up to `weeks` weeks earlier
    and later, so neither seasons nor weekly rhythm count. A date is unusual if it
    deviates more than `times` the median deviation of its measure. Dates without
    trips have 0 trips and no duration.
    """
    measures = F.array(
        F.struct(F.lit("trips").alias("measure"), F.coalesce("total_trips", F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit("duration").alias("measure"), fx.seconds_to_minutes(F.col("avg_trip_duration_seconds")).alias("value")))
    days = fx.date_spine(daily.sparkSession, window.start, window.end, "trip_date").join(daily, "trip_date", "left")
    values = days.select("trip_date", "weather_category", F.explode(measures).alias("m")).select(
        "trip_date", "weather_category", "m.*").checkpoint()

    shifts = F.array(*[F.lit(7 * week) for week in range(-weeks, weeks + 1) if week])
    expected = (values.withColumn("shift", F.explode(shifts))
                .groupBy(F.expr("date_add(trip_date, shift)").alias("trip_date"), "measure")
                .agg(F.median("value").alias("expected")))
    compared = values.join(expected, ["trip_date", "measure"], "left").withColumn(
        "deviation", F.col("value") - F.col("expected"))
    usual = compared.groupBy("measure").agg(F.median(_size("deviation")).alias("usual"))
    # The small allowance keeps rounding errors from counting where most days deviate by nothing.
    unusual = _size("deviation") > times * F.col("usual") + 1e-9
    return compared.join(usual, "measure").select(
        "trip_date", "measure", "value", "expected", "deviation",
        F.coalesce(unusual, F.lit(False)).alias("unusual"), "weather_category")


def matched_rainy_days(daily: DataFrame, most_days: int = 28) -> DataFrame:
    """Each rainy day next to the dry day most like it, with what rain added to trips and minutes.

    A match has the same weekday, lies at most most_days away and has the nearest
    temperature (to one decimal); ties go to the nearer, then the earlier day. The
    mean effects over all matched days stand in every row. Days without
    temperature or precipitation, or with codes in their place, take no part.
    """
    days = (daily.where((F.col("temperature") <= MOST_CELSIUS) & (F.col("precipitation") <= MOST_MM))
            .select("trip_date", "temperature", "precipitation", "total_trips", "avg_trip_duration_seconds").checkpoint())
    rainy, dry = days.where("precipitation > 0"), days.where("precipitation = 0")
    shifts = F.array(*[F.lit(d) for d in range(-(most_days // 7) * 7, most_days + 1, 7)])
    near = (dry.withColumn("shift", F.explode(shifts))
            .select(F.expr("date_add(trip_date, shift)").alias("trip_date"), "shift", F.col("trip_date").alias("matched_date"),
                    F.col("temperature").alias("dry_temperature"), F.col("total_trips").alias("dry_trips"),
                    F.col("avg_trip_duration_seconds").alias("dry_seconds")))
    likeness = F.struct(F.round(_size(F.col("temperature") - F.col("dry_temperature")), 1), _size("shift"), "matched_date")
    best = (rainy.join(near, "trip_date").groupBy("trip_date")
            .agg(F.min_by(F.struct("matched_date", "dry_trips", "dry_seconds"), likeness).alias("match")))
    everyone = Window.partitionBy(F.lit(0))  # one row per day
    return (rainy.join(best, "trip_date", "left").select(
        "trip_date", "match.matched_date", (F.col("total_trips") - F.col("match.dry_trips")).alias("extra_trips"),
        fx.seconds_to_minutes(F.col("avg_trip_duration_seconds") - F.col("match.dry_seconds")).alias("extra_minutes"))
        .withColumn("mean_extra_trips", F.avg("extra_trips").over(everyone))
        .withColumn("mean_extra_minutes", F.avg("extra_minutes").over(everyone)))


def daily_slowdown(silver_trips: DataFrame, silver_weather: DataFrame,
                   window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """How much longer each day's trips took than trips of other days on the same route and hour, in percent.

    Workdays are held against workdays, weekends against weekends. Trips without
    both areas are left out; those that no other day can be held against count as
    trips only.
    """
    route = ["pickup_community_area", "dropoff_community_area", "trip_hour", "weekend"]
    # One row for each route, hour and date: a window over a route then holds at most the dates.
    cells = (silver_trips.where("pickup_community_area is not null and dropoff_community_area is not null")
             .withColumn("weekend", F.dayofweek("trip_date").isin(1, 7))
             .groupBy(*route, "trip_date").agg(F.count("*").alias("n"), F.sum("trip_seconds").alias("seconds")))
    every = Window.partitionBy(*route)
    others = cells.withColumns({"peers": F.sum("n").over(every) - F.col("n"),
                                "peer_seconds": F.sum("seconds").over(every) - F.col("seconds")})
    compared = F.col("peers") > 0
    usual = F.when(compared, F.col("n") * (F.col("peer_seconds") / F.col("peers")))
    per_day = others.groupBy("trip_date").agg(
        F.sum("n").alias("trips"), F.sum(F.when(compared, F.col("n")).otherwise(0)).alias("compared_trips"),
        (100 * (F.sum(F.when(compared, F.col("seconds"))) / F.sum(usual) - 1)).alias("slowdown_percent"))
    return attach_weather(per_day, silver_weather, window, ["precipitation", "weather_category"])


# --- Reference SQL (DuckDB): every day against all others. ---

_FULL_LOAD = HISTORICAL_LOAD_SQL.rpartition("\nSELECT")[0]

UNUSUAL_DAYS_SQL = _FULL_LOAD + """,
measured AS (
  SELECT CAST(day AS DATE) AS trip_date, weather_category, coalesce(total_trips, 0) AS trips,
         avg_trip_duration_seconds / 60 AS duration
  FROM range(DATE '2023-06-01', DATE '2024-01-01', INTERVAL 1 DAY) AS r(day) LEFT JOIN daily_summary ON trip_date = day
), valued AS (
  SELECT trip_date, 'trips' AS measure, CAST(trips AS DOUBLE) AS value, weather_category FROM measured
  UNION ALL SELECT trip_date, 'duration', duration, weather_category FROM measured
), deviations AS (
  SELECT *, value - expected AS deviation
  FROM (SELECT *, (SELECT median(o.value) FROM valued o WHERE o.measure = v.measure
                   AND abs(o.trip_date - v.trip_date) IN (7, 14, 21, 28)) AS expected FROM valued v)
)
SELECT trip_date, measure, value, expected, deviation,
       coalesce(abs(deviation) > 5 * median(abs(deviation)) OVER (PARTITION BY measure), false) AS unusual, weather_category
FROM deviations
"""

MATCHED_RAINY_DAYS_SQL = _FULL_LOAD + """,
known AS (
  SELECT * FROM daily_summary WHERE temperature <= 60 AND precipitation <= 1000
), pairs AS (
  SELECT r.trip_date, d.trip_date AS matched_date, r.total_trips - d.total_trips AS extra_trips,
         (r.avg_trip_duration_seconds - d.avg_trip_duration_seconds) / 60 AS extra_minutes,
         row_number() OVER (PARTITION BY r.trip_date ORDER BY round(abs(r.temperature - d.temperature), 1),
                            abs(r.trip_date - d.trip_date), d.trip_date) AS place
  FROM known r LEFT JOIN known d
    ON d.precipitation = 0 AND dayofweek(d.trip_date) = dayofweek(r.trip_date) AND abs(r.trip_date - d.trip_date) <= 28
  WHERE r.precipitation > 0
)
SELECT trip_date, matched_date, extra_trips, extra_minutes,
       avg(extra_trips) OVER () AS mean_extra_trips, avg(extra_minutes) OVER () AS mean_extra_minutes
FROM pairs WHERE place = 1
"""

DAILY_SLOWDOWN_SQL = _FULL_LOAD + """,
routed AS (
  SELECT unique_key, trip_date, trip_seconds, trip_hour AS h, pickup_community_area AS a, dropoff_community_area AS b,
         isodow(trip_date) > 5 AS weekend
  FROM silver_trips WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
), peered AS (
  SELECT t.unique_key, any_value(t.trip_date) AS trip_date, any_value(t.trip_seconds) AS own, avg(p.trip_seconds) AS usual
  FROM routed t LEFT JOIN routed p
    ON p.a = t.a AND p.b = t.b AND p.h = t.h AND p.weekend = t.weekend AND p.trip_date <> t.trip_date
  GROUP BY t.unique_key
), per_day AS (
  SELECT trip_date, count(*) AS trips, count(usual) AS compared_trips,
         100 * (sum(own) FILTER (usual IS NOT NULL) / sum(usual) - 1) AS slowdown_percent
  FROM peered GROUP BY trip_date
)
SELECT per_day.*, precipitation, weather_category FROM per_day LEFT JOIN daily_summary USING (trip_date)
"""
