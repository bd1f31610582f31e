"""Analyses of weather and demand beyond the dashboard's fixed reports.

Trip-level inputs are first reduced per day (or per day and area, per value)
and only then joined to the day's weather, so the weather join never touches
individual trips and no group is gathered into one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare import functions as fx
from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.gold import attach_weather, day_weather
from skyfare.operators.raw import RAW_TRIPS_SQL
from skyfare.operators.reports import DAILY_CHAIN_SQL
from skyfare.operators.silver import SILVER_TRIPS_SQL, SILVER_WEATHER_SQL
from skyfare.operators.stats import exact_quantiles, histogram, least_squares

WEATHER_MEASURES = ["temperature", "precipitation", "wind_speed"]
TRIP_MEASURES = ["total_trips", "avg_trip_duration_seconds"]
RUSH_HOURS = [7, 8, 9, 16, 17, 18]


def weather_trip_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation of each daily weather measure with daily trips and mean duration.

    NULL when fewer than two days have both values or either side is constant.
    """
    pairs = [(w, t) for w in WEATHER_MEASURES for t in TRIP_MEASURES]
    stacked = daily.select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("weather_measure"), F.lit(t).alias("trip_measure"),
                 F.col(w).cast("double").alias("x"), F.col(t).cast("double").alias("y"))
        for w, t in pairs])).alias("p")).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = stacked.groupBy("weather_measure", "trip_measure").agg(
        F.count(F.lit(1)).alias("days"), F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    r = F.when((F.col("days") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    every_pair = daily.sparkSession.createDataFrame(pairs, "weather_measure string, trip_measure string")
    return (every_pair.join(stats, ["weather_measure", "trip_measure"], "left")
            .select("weather_measure", "trip_measure", F.coalesce("days", F.lit(0)).cast("long").alias("days"),
                    r.alias("correlation")))


def _per_day(silver_trips: DataFrame) -> DataFrame:
    return silver_trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"),
                                                 F.sum("trip_seconds").alias("seconds"))


def trip_weighted_rain_duration(silver_trips: DataFrame, silver_weather: DataFrame,
                                window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per rain band: trips, trip-weighted mean minutes, and the unweighted mean of daily means."""
    days = attach_weather(_per_day(silver_trips), silver_weather, window, ["precipitation"])
    return (days.groupBy(fx.rain_category(F.col("precipitation")).alias("rain_category")).agg(
        F.sum("trips").alias("trips"),
        (F.sum("seconds") / F.sum("trips") / F.lit(60.0)).alias("weighted_minutes"),
        (F.avg(F.col("seconds") / F.col("trips")) / F.lit(60.0)).alias("unweighted_minutes")))


def speed_by_rain_and_hour(silver_trips: DataFrame, silver_weather: DataFrame,
                           window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Trips, mean speed, duration and distance per rain band and start hour.

    Sums are taken per date and hour first, then the day's rain band is
    attached, so the weather join sees at most 24 rows per day.
    """
    cells = silver_trips.groupBy("trip_date", "trip_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("avg_speed_mph").alias("speed_sum"), F.count("avg_speed_mph").alias("speed_n"),
        F.sum("trip_seconds").alias("seconds_sum"),
        F.sum("trip_miles").alias("miles_sum"), F.count("trip_miles").alias("miles_n"))
    banded = attach_weather(cells, silver_weather, window, ["precipitation"]) \
        .withColumn("rain_category", fx.rain_category(F.col("precipitation")))
    return banded.groupBy("rain_category", "trip_hour").agg(
        F.sum("trips").alias("trips"),
        (F.sum("speed_sum") / F.sum("speed_n")).alias("avg_speed_mph"),
        (F.sum("seconds_sum") / F.sum("trips")).alias("avg_duration_seconds"),
        (F.sum("miles_sum") / F.sum("miles_n")).alias("avg_miles"))


def weather_after_rain_effect(daily: DataFrame, silver_weather: DataFrame,
                              window: AnalysisWindow = DEFAULT_WINDOW, heavy_mm: float = 15.0) -> DataFrame:
    """Trips and duration on days after a heavy-rain day against other days of the same weekday.

    A day counts when the previous calendar day has a weather row with a known
    rainfall; it is "after heavy rain" when that rainfall is at least heavy_mm.
    Means are over days (daily means unweighted).
    """
    previous = (day_weather(silver_weather, window, ["precipitation"])
                .where(F.col("precipitation").isNotNull())
                .select(F.date_add("date", 1).alias("trip_date"), F.col("precipitation").alias("_prev_mm")))
    days = daily.select("trip_date", "total_trips", "avg_trip_duration_seconds").join(previous, "trip_date")
    return (days.groupBy(F.dayofweek("trip_date").cast("long").alias("day_of_week"),
                         (F.col("_prev_mm") >= heavy_mm).alias("after_heavy_rain"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("total_trips").alias("avg_trips"),
                 (F.avg("avg_trip_duration_seconds") / F.lit(60.0)).alias("avg_duration_minutes")))


def active_cab_share_by_weather(silver_trips: DataFrame, silver_weather: DataFrame,
                                window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per weather category: days, mean active cabs, mean share of all the window's cabs, trips per cab.

    Trips are reduced once to one row per day and cab; that table gives both
    the cabs of each day and the number of cabs in all.
    """
    cab_days = silver_trips.groupBy("trip_date", "taxi_id").agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    all_cabs = cab_days.agg(F.count_distinct("taxi_id")).first()[0]
    per_day = cab_days.groupBy("trip_date").agg(F.sum("trips").alias("total_trips"),
                                                F.count("taxi_id").alias("unique_taxis"))
    share = F.try_divide(F.col("unique_taxis"), F.lit(float(all_cabs)))
    return (attach_weather(per_day, silver_weather, window, ["weather_category"]).groupBy("weather_category")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("unique_taxis").alias("avg_active_cabs"),
                 F.avg(share).alias("avg_active_share"),
                 F.avg(F.try_divide("total_trips", "unique_taxis")).alias("avg_trips_per_cab")))


def fare_per_mile_by_weather(silver_trips: DataFrame, silver_weather: DataFrame,
                             window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per weather category and rain band: trips, fare per mile and tip share of fares.

    fare_per_mile is total fare over total miles of trips with both known and
    positive miles; tip_share is total tips over total fares where both are
    known. Sums are taken per day first, then the day's weather is attached.
    """
    paid = F.col("fare").isNotNull() & F.col("trip_miles").isNotNull() & (F.col("trip_miles") > 0)
    tipped = F.col("fare").isNotNull() & F.col("tips").isNotNull()
    per_day = silver_trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(paid, F.col("fare"))).alias("fare_sum"), F.sum(F.when(paid, F.col("trip_miles"))).alias("miles"),
        F.sum(F.when(tipped, F.col("tips"))).alias("tips_sum"), F.sum(F.when(tipped, F.col("fare"))).alias("tip_base"))
    days = attach_weather(per_day, silver_weather, window, ["weather_category", "precipitation"])
    return (days.groupBy("weather_category", fx.rain_category(F.col("precipitation")).alias("rain_category"))
            .agg(F.sum("trips").alias("trips"),
                 F.try_divide(F.sum("fare_sum"), F.sum("miles")).alias("fare_per_mile"),
                 F.try_divide(F.sum("tips_sum"), F.sum("tip_base")).alias("tip_share")))


def hourly_demand_profile(silver_trips: DataFrame) -> DataFrame:
    """Trips per weekday and hour, and per date of that weekday."""
    cells = silver_trips.groupBy("trip_day_of_week", "trip_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_seconds").alias("avg_duration_seconds"))
    dates = (silver_trips.select("trip_day_of_week", "trip_date").distinct()
             .groupBy("trip_day_of_week").agg(F.count(F.lit(1)).alias("dates")))
    return (cells.join(F.broadcast(dates), "trip_day_of_week")
            .select("trip_day_of_week", "trip_hour", "trips", "dates",
                    (F.col("trips") / F.col("dates")).alias("avg_trips_per_date"), "avg_duration_seconds"))


def community_area_flows(silver_trips: DataFrame) -> DataFrame:
    """Origin-destination counts between community areas with mean duration and distance."""
    return silver_trips.groupBy("pickup_community_area", "dropoff_community_area").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_seconds").alias("avg_duration_seconds"),
        F.avg("trip_miles").alias("avg_miles"), F.sum("trip_total").alias("total_revenue"))


def top_pickup_areas_by_weather(silver_trips: DataFrame, silver_weather: DataFrame,
                                window: AnalysisWindow = DEFAULT_WINDOW, k: int = 5) -> DataFrame:
    """The k busiest pickup areas per weather category (ties to the smaller area number)."""
    per_day_area = (silver_trips.where(F.col("pickup_community_area").isNotNull())
                    .groupBy("trip_date", "pickup_community_area").agg(F.count(F.lit(1)).alias("n")))
    counts = (attach_weather(per_day_area, silver_weather, window, ["weather_category"])
              .groupBy("weather_category", "pickup_community_area").agg(F.sum("n").alias("trips")))
    order = Window.partitionBy("weather_category").orderBy(F.desc("trips"), F.asc("pickup_community_area"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
            .select("weather_category", "rank", "pickup_community_area", "trips"))


def duration_quartiles_by_weather(silver_trips: DataFrame, silver_weather: DataFrame,
                                  window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Exact quartiles of trip duration per weather category (days without weather: NULL)."""
    per_day = histogram(silver_trips, ["trip_date"], "trip_seconds")
    hist = (attach_weather(per_day, silver_weather, window, ["weather_category"])
            .groupBy("weather_category", "trip_seconds").agg(F.sum("_count").alias("_count")))
    q = exact_quantiles(hist, ["weather_category"], "trip_seconds", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return q.select("weather_category", F.col("_n").cast("long").alias("trips"),
                    *[F.col(c).cast("long").alias(c) for c in ("p25", "p50", "p75")])


def daily_median_duration_exact(silver_trips: DataFrame) -> DataFrame:
    """Exact lower median of trip duration per trip date."""
    q = exact_quantiles(histogram(silver_trips, ["trip_date"], "trip_seconds"), ["trip_date"], "trip_seconds",
                        {"median_trip_duration_seconds": 0.5})
    return q.select("trip_date", F.col("_n").cast("long").alias("trips"),
                    F.col("median_trip_duration_seconds").cast("long"))


def company_trip_share(silver_trips: DataFrame) -> DataFrame:
    """Trips, revenue and share of all trips per company (exact text; NULL is a group).

    The per-company totals are checkpointed, so the overall trip count is read
    from them rather than from a second pass over the trips.
    """
    per_company = (silver_trips.groupBy("company")
                   .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("total_revenue"))
                   .checkpoint(eager=True))
    total = per_company.agg(F.sum("trips")).first()[0]
    share = F.col("trips") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_company.withColumn("trip_share", share)


def taxi_activity(silver_trips: DataFrame) -> DataFrame:
    """Per cab: trips, active days, seconds driven, revenue, first and last start."""
    return (silver_trips.where(F.col("taxi_id").isNotNull()).groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("trip_date").alias("active_days"),
        F.sum("trip_seconds").alias("total_seconds"), F.sum("trip_total").alias("total_revenue"),
        F.min("trip_start_timestamp").alias("first_start"), F.max("trip_start_timestamp").alias("last_start")))


def rolling_7day_trips(daily: DataFrame) -> DataFrame:
    """Each date's trips with the mean over gold rows of the seven days ending on it.

    Every row is copied forward to the six following dates and regrouped by
    date: equi-joins and aggregates only, with no window over all dates.
    """
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "trip_date", "total_trips") \
        .select(F.date_add("trip_date", F.col("k")).alias("trip_date"), F.col("total_trips").alias("t"))
    windowed = spread.groupBy("trip_date").agg(F.count(F.lit(1)).alias("days_in_window"),
                                               F.avg("t").alias("trips_7day_avg"))
    return (daily.select("trip_date", "total_trips").join(windowed, "trip_date", "inner")
            .select("trip_date", "total_trips", "days_in_window", "trips_7day_avg"))


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Trips against the previous day and the same weekday a week earlier."""
    base = daily.select("trip_date", "total_trips")

    def shifted(days: int, name: str) -> DataFrame:
        return base.select(F.date_add("trip_date", days).alias("trip_date"), F.col("total_trips").alias(name))

    joined = (base.join(shifted(1, "prev_day_trips"), "trip_date", "left")
              .join(shifted(7, "prev_week_trips"), "trip_date", "left"))
    return joined.select("trip_date", "total_trips", "prev_day_trips", "prev_week_trips",
                         (F.col("total_trips") - F.col("prev_day_trips")).alias("change_vs_prev_day"),
                         (F.col("total_trips") - F.col("prev_week_trips")).alias("change_vs_prev_week"))


def approx_daily_unique_taxis(silver_trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and a HyperLogLog++ estimate of distinct cabs per trip date."""
    return silver_trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("taxi_id", rsd).alias("approx_unique_taxis"))


def approx_duration_quantiles_by_hour(silver_trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate 10th, 50th and 90th duration percentiles per start hour."""
    q = F.percentile_approx("trip_seconds", [0.1, 0.5, 0.9], accuracy)
    return (silver_trips.groupBy("trip_hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("trip_hour", "trips", *[F.col("q")[i].cast("long").alias(n)
                                             for i, n in enumerate(["p10", "p50", "p90"])]))


def trip_duration_regression(spark: SparkSession, silver_trips: DataFrame, silver_weather: DataFrame,
                             window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """OLS of trip seconds on miles, rainfall, temperature and rush hour, one row per term."""
    trips = attach_weather(silver_trips.select("trip_date", "trip_hour", "trip_seconds", "trip_miles"),
                           silver_weather, window, ["precipitation", "temperature"])
    rows = (trips.where(F.col("trip_miles").isNotNull() & F.col("precipitation").isNotNull()
                        & F.col("temperature").isNotNull())
            .withColumn("rush", F.col("trip_hour").isin(*RUSH_HOURS).cast("double")))
    features = ["trip_miles", "precipitation", "temperature", "rush"]
    return least_squares(spark, rows, features, "trip_seconds", ["intercept"] + features, "rows")


def daily_demand_regression(spark: SparkSession, daily: DataFrame) -> DataFrame:
    """OLS of daily trips on temperature, rainfall and weekend, with R squared."""
    rows = (daily.where(F.col("temperature").isNotNull() & F.col("precipitation").isNotNull())
            .withColumn("weekend", F.dayofweek("trip_date").isin(1, 7).cast("double")))
    features = ["temperature", "precipitation", "weekend"]
    return least_squares(spark, rows, features, "total_trips", ["intercept"] + features, "days",
                         with_r_squared=True)


def rush_hour_delay_by_rain(silver_trips: DataFrame, silver_weather: DataFrame,
                            window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Minutes per rush-hour trip on rainy and on dry days, per start hour and distance band.

    overall_extra_minutes is the extra time weighted by rainy trips, the same in
    every row. Days of unknown rainfall count as neither rainy nor dry.
    """
    miles = F.col("trip_miles")
    band = (F.when(miles == 0, "0").when(miles < 2, "0-2").when(miles < 5, "2-5").when(miles < 10, "5-10")
            .otherwise("10+"))
    per_day = (silver_trips.where(F.col("trip_hour").isin(*RUSH_HOURS))
               .groupBy("trip_date", "trip_hour", band.alias("distance_band"))
               .agg(F.count("*").alias("trips"), F.sum("trip_seconds").alias("seconds")))
    days = attach_weather(per_day, silver_weather, window, ["precipitation"]).where("precipitation is not null")

    def total(column: str, rainy: bool) -> Column:
        return F.sum(F.when((F.col("precipitation") > 0) == rainy, F.col(column)))

    bands = days.groupBy("trip_hour", "distance_band").agg(
        F.coalesce(total("trips", True), F.lit(0)).alias("rainy_trips"),
        F.coalesce(total("trips", False), F.lit(0)).alias("dry_trips"),
        (total("seconds", True) / total("trips", True) / 60).alias("rainy_minutes"),
        (total("seconds", False) / total("trips", False) / 60).alias("dry_minutes"),
    ).withColumn("extra_minutes", F.col("rainy_minutes") - F.col("dry_minutes"))
    # One row per hour and band, 30 at most, so a window over all of them is safe.
    everything = Window.partitionBy(F.lit(0))
    weight = F.when(F.col("extra_minutes").isNotNull(), F.col("rainy_trips"))
    overall = F.sum(F.col("extra_minutes") * weight).over(everything) / F.sum(weight).over(everything)
    return bands.withColumn("overall_extra_minutes", overall)


# --- Reference SQL (DuckDB), over the silver and gold fragments. ---

def _daily_chain() -> str:
    return DAILY_CHAIN_SQL


def _silver_chain() -> str:
    return "WITH " + ",".join([RAW_TRIPS_SQL, SILVER_TRIPS_SQL, SILVER_WEATHER_SQL])


_PAIR_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{w}' AS weather_measure, '{t}' AS trip_measure, CAST({w} AS DOUBLE) AS x, CAST({t} AS DOUBLE) AS y "
    f"FROM daily_summary" for w in WEATHER_MEASURES for t in TRIP_MEASURES)

WEATHER_TRIP_CORRELATION_SQL = _daily_chain() + f""",
pairs AS ({_PAIR_ROWS}),
stats AS (
  SELECT weather_measure, trip_measure, count(*) AS days, corr(y, x) AS r, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
SELECT p.weather_measure, p.trip_measure, coalesce(s.days, 0) AS days,
       CASE WHEN s.days >= 2 AND s.vx > 0 AND s.vy > 0 THEN greatest(-1.0, least(1.0, s.r)) END AS correlation
FROM (SELECT DISTINCT weather_measure, trip_measure FROM pairs) p
LEFT JOIN stats s USING (weather_measure, trip_measure)
"""

TRIP_WEIGHTED_RAIN_DURATION_SQL = _silver_chain() + """,
per_day AS (
  SELECT t.trip_date, count(*) AS trips, sum(t.trip_seconds) AS seconds, any_value(w.precipitation) AS precipitation
  FROM silver_trips t LEFT JOIN silver_weather w ON t.trip_date = w.date GROUP BY t.trip_date
)
SELECT CASE WHEN precipitation = 0 THEN 'Sin lluvia' WHEN precipitation < 5 THEN 'Lluvia ligera'
            WHEN precipitation < 15 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category,
       CAST(sum(trips) AS BIGINT) AS trips, sum(seconds) / sum(trips) / 60 AS weighted_minutes,
       avg(seconds / trips) / 60 AS unweighted_minutes
FROM per_day GROUP BY 1
"""

HOURLY_DEMAND_PROFILE_SQL = _silver_chain() + """,
dates AS (SELECT trip_day_of_week, count(DISTINCT trip_date) AS dates FROM silver_trips GROUP BY 1)
SELECT c.trip_day_of_week, c.trip_hour, c.trips, d.dates, c.trips / d.dates AS avg_trips_per_date,
       c.avg_duration_seconds
FROM (SELECT trip_day_of_week, trip_hour, count(*) AS trips, avg(trip_seconds) AS avg_duration_seconds
      FROM silver_trips GROUP BY 1, 2) c JOIN dates d USING (trip_day_of_week)
"""

COMMUNITY_AREA_FLOWS_SQL = _silver_chain() + """
SELECT pickup_community_area, dropoff_community_area, count(*) AS trips, avg(trip_seconds) AS avg_duration_seconds,
       avg(trip_miles) AS avg_miles, sum(trip_total) AS total_revenue
FROM silver_trips GROUP BY 1, 2
"""

TOP_PICKUP_AREAS_BY_WEATHER_SQL = _silver_chain() + """,
counts AS (
  SELECT w.weather_category, t.pickup_community_area, count(*) AS trips
  FROM silver_trips t LEFT JOIN silver_weather w ON t.trip_date = w.date
  WHERE t.pickup_community_area IS NOT NULL GROUP BY 1, 2
)
SELECT weather_category, rank, pickup_community_area, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY weather_category
                                    ORDER BY trips DESC, pickup_community_area ASC) AS BIGINT) AS rank
  FROM counts) WHERE rank <= 5
"""

DURATION_QUARTILES_BY_WEATHER_SQL = _silver_chain() + """,
v AS (
  SELECT w.weather_category, t.trip_seconds,
         count(*) OVER (PARTITION BY w.weather_category ORDER BY t.trip_seconds
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY w.weather_category) AS n
  FROM silver_trips t LEFT JOIN silver_weather w ON t.trip_date = w.date
)
SELECT weather_category, max(n) AS trips,
       min(trip_seconds) FILTER (WHERE cum >= 0.25 * n) AS p25,
       min(trip_seconds) FILTER (WHERE cum >= 0.5 * n) AS p50,
       min(trip_seconds) FILTER (WHERE cum >= 0.75 * n) AS p75
FROM v GROUP BY weather_category
"""

DAILY_MEDIAN_DURATION_EXACT_SQL = _silver_chain() + """,
v AS (
  SELECT trip_date, trip_seconds,
         count(*) OVER (PARTITION BY trip_date ORDER BY trip_seconds
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY trip_date) AS n
  FROM silver_trips
)
SELECT trip_date, max(n) AS trips, min(trip_seconds) FILTER (WHERE cum >= 0.5 * n) AS median_trip_duration_seconds
FROM v GROUP BY trip_date
"""

COMPANY_TRIP_SHARE_SQL = _silver_chain() + """
SELECT company, count(*) AS trips, sum(trip_total) AS total_revenue,
       count(*) / (SELECT count(*) FROM silver_trips) AS trip_share
FROM silver_trips GROUP BY company
"""

TAXI_ACTIVITY_SQL = _silver_chain() + """
SELECT taxi_id, count(*) AS trips, count(DISTINCT trip_date) AS active_days,
       CAST(sum(trip_seconds) AS BIGINT) AS total_seconds, sum(trip_total) AS total_revenue,
       min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start
FROM silver_trips WHERE taxi_id IS NOT NULL GROUP BY taxi_id
"""

ROLLING_7DAY_TRIPS_SQL = _daily_chain() + """
SELECT a.trip_date, a.total_trips, count(*) AS days_in_window, avg(b.total_trips) AS trips_7day_avg
FROM daily_summary a JOIN daily_summary b
  ON b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date
GROUP BY a.trip_date, a.total_trips
"""

DAY_OVER_DAY_CHANGE_SQL = _daily_chain() + """
SELECT a.trip_date, a.total_trips, d.total_trips AS prev_day_trips, w.total_trips AS prev_week_trips,
       a.total_trips - d.total_trips AS change_vs_prev_day, a.total_trips - w.total_trips AS change_vs_prev_week
FROM daily_summary a
LEFT JOIN daily_summary d ON d.trip_date = a.trip_date - INTERVAL 1 DAY
LEFT JOIN daily_summary w ON w.trip_date = a.trip_date - INTERVAL 7 DAY
"""

SPEED_BY_RAIN_AND_HOUR_SQL = _silver_chain() + """
SELECT CASE WHEN w.precipitation = 0 THEN 'Sin lluvia' WHEN w.precipitation < 5 THEN 'Lluvia ligera'
            WHEN w.precipitation < 15 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category,
       t.trip_hour, count(*) AS trips, avg(t.avg_speed_mph) AS avg_speed_mph,
       avg(t.trip_seconds) AS avg_duration_seconds, avg(t.trip_miles) AS avg_miles
FROM silver_trips t LEFT JOIN silver_weather w ON t.trip_date = w.date
GROUP BY 1, 2
"""

WEATHER_AFTER_RAIN_EFFECT_SQL = _daily_chain() + """
SELECT CAST(dayofweek(d.trip_date) + 1 AS BIGINT) AS day_of_week, w.precipitation >= 15 AS after_heavy_rain,
       count(*) AS days, avg(d.total_trips) AS avg_trips, avg(d.avg_trip_duration_seconds) / 60 AS avg_duration_minutes
FROM daily_summary d JOIN silver_weather w ON w.date = d.trip_date - INTERVAL 1 DAY
WHERE w.precipitation IS NOT NULL
GROUP BY 1, 2
"""

ACTIVE_CAB_SHARE_BY_WEATHER_SQL = _daily_chain() + """
SELECT weather_category, count(*) AS days, avg(unique_taxis) AS avg_active_cabs,
       avg(unique_taxis / (SELECT count(DISTINCT taxi_id) FROM silver_trips)) AS avg_active_share,
       avg(CASE WHEN unique_taxis > 0 THEN total_trips / unique_taxis END) AS avg_trips_per_cab
FROM daily_summary GROUP BY weather_category
"""

FARE_PER_MILE_BY_WEATHER_SQL = _silver_chain() + """
SELECT w.weather_category,
       CASE WHEN w.precipitation = 0 THEN 'Sin lluvia' WHEN w.precipitation < 5 THEN 'Lluvia ligera'
            WHEN w.precipitation < 15 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category,
       count(*) AS trips,
       sum(t.fare) FILTER (WHERE t.fare IS NOT NULL AND t.trip_miles > 0)
         / sum(t.trip_miles) FILTER (WHERE t.fare IS NOT NULL AND t.trip_miles > 0) AS fare_per_mile,
       sum(t.tips) FILTER (WHERE t.fare IS NOT NULL AND t.tips IS NOT NULL)
         / sum(t.fare) FILTER (WHERE t.fare IS NOT NULL AND t.tips IS NOT NULL) AS tip_share
FROM silver_trips t LEFT JOIN silver_weather w ON t.trip_date = w.date
GROUP BY 1, 2
"""

RUSH_HOUR_DELAY_BY_RAIN_SQL = _silver_chain() + """,
trips AS (
  SELECT t.trip_hour, t.trip_seconds / 60 AS minutes, w.precipitation > 0 AS rainy,
         CASE WHEN t.trip_miles = 0 THEN '0' WHEN t.trip_miles < 2 THEN '0-2' WHEN t.trip_miles < 5 THEN '2-5'
              WHEN t.trip_miles < 10 THEN '5-10' ELSE '10+' END AS distance_band
  FROM silver_trips t JOIN silver_weather w ON t.trip_date = w.date
  WHERE t.trip_hour IN (7, 8, 9, 16, 17, 18) AND w.precipitation IS NOT NULL
),
bands AS (
  SELECT trip_hour, distance_band, count(*) FILTER (WHERE rainy) AS rainy_trips,
         count(*) FILTER (WHERE NOT rainy) AS dry_trips, avg(minutes) FILTER (WHERE rainy) AS rainy_minutes,
         avg(minutes) FILTER (WHERE NOT rainy) AS dry_minutes
  FROM trips GROUP BY 1, 2
)
SELECT *, rainy_minutes - dry_minutes AS extra_minutes,
       (SELECT sum((rainy_minutes - dry_minutes) * rainy_trips) / sum(rainy_trips) FROM bands
        WHERE rainy_minutes - dry_minutes IS NOT NULL) AS overall_extra_minutes
FROM bands
"""
