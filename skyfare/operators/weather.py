"""Weather ingestion as set operations over all requested dates at once.

Station readings are aggregated per date, converted to metric raw weather
records, and completed with landed fallback responses for dates the station
lacks. Stored dates are found with an anti-join against raw weather, so a
backfill over any range is a single plan and a single append.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare import functions as fx
from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.silver import SILVER_WEATHER_SQL, dedup_weather
from skyfare.schemas import PAYLOAD_DAY_KEYS, PAYLOAD_DAYS, RAW_WEATHER, RAW_WEATHER_COLUMNS

# Station readings averaged per day, with their output names; precipitation is summed instead.
STATION_MEANS = [
    ("temp", "avg_temp"), ("dewp", "avg_dewpoint"), ("slp", "avg_pressure"), ("wdsp", "avg_wind_speed"),
]
STATION_EXTREMES = [("max", "max_temp"), ("min", "min_temp")]
AGGREGATE_COLUMNS = ["date", "avg_temp", "avg_dewpoint", "avg_pressure", "avg_wind_speed",
                     "total_precipitation", "max_temp", "min_temp"]

PRIMARY, FALLBACK = "primary", "fallback"


def load_time(now: dt.datetime | None) -> Column:
    """The ingestion time stamped on new rows: a given clock, or the query's start time."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def filter_station_days(readings: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                        station: str = DEFAULT_STATION, dates: DataFrame | None = None) -> DataFrame:
    """One station's readings on the requested dates with a temperature present (tested before parsing).

    The year test prunes the yearly shards; `dates` narrows the window to a set.
    """
    rows = (readings
            .where(F.col("year").isin(*window.years))
            .where(F.col("wban") == station)
            .where(F.col("date").between(F.lit(window.start), F.lit(window.end)))
            .where(F.col("temp").isNotNull()))
    if dates is not None:
        rows = rows.join(F.broadcast(dates.select("date")), "date", "left_semi")
    return rows


def station_day_aggregates(readings: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                           station: str = DEFAULT_STATION, dates: DataFrame | None = None) -> DataFrame:
    """Per requested date, one station's readings in source units.

    Only the yearly shards touching the window are read (a filter on the shard
    column prunes them), rows with a NULL temperature are dropped before any
    parsing, and text that is not a decimal number counts as NULL. `dates`, when
    given, narrows the window to a set of dates (for example the missing ones).
    """
    rows = filter_station_days(readings, window, station, dates)
    measures = ([F.avg(fx.safe_double(F.col(c))).alias(a) for c, a in STATION_MEANS]
                + [F.sum(fx.safe_double(F.col("prcp"))).alias("total_precipitation")]
                + [F.avg(fx.safe_double(F.col(c))).alias(a) for c, a in STATION_EXTREMES])
    return rows.groupBy("date").agg(*measures).select(*AGGREGATE_COLUMNS)


def normalize_weather(aggregates: DataFrame, now: dt.datetime | None = None,
                      zero_is_null: bool = True) -> DataFrame:
    """Station aggregates as raw weather records: metric units, one decimal, a derived condition."""
    celsius = fx.fahrenheit_to_celsius(F.col("avg_temp"), zero_is_null)
    mm = fx.inches_to_mm(F.col("total_precipitation"))
    mps = fx.knots_to_mps(F.col("avg_wind_speed"), zero_is_null)
    return aggregates.select(
        "date",
        fx.round_measure(celsius, zero_is_null).alias("temperature"),
        F.lit(None).cast("long").alias("humidity"),
        fx.round_measure(mps, zero_is_null).alias("wind_speed"),
        fx.round_measure(mm).alias("precipitation"),
        fx.weather_condition(mm, celsius).alias("weather_condition"),
        load_time(now).alias("ingestion_timestamp"),
    )


def latest_successful_fetch(payloads: DataFrame) -> DataFrame:
    """Per requested date, the latest fetch answered with status 200 (ties: higher fetch_id)."""
    order = Window.partitionBy("requested_date").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return (payloads.where(F.col("status_code") == 200)
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank"))


def payload_days(payloads: DataFrame) -> DataFrame:
    """The first day of each date's latest successful response: date, day, day_keys (its fields as text), precipitation.

    Precipitation is 0.0 when its key is absent and NULL when it is an explicit
    null. A date is missing when its payload is NULL, not JSON, or holds no day.
    """
    # Read as the one element of an array: text after the document then makes it invalid or adds elements.
    wrapped = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    documents = F.from_json(wrapped, T.ArrayType(PAYLOAD_DAYS))
    typed = F.when(F.size(documents) == 1, F.get(documents, 0))
    as_text = F.get(F.from_json(wrapped, T.ArrayType(PAYLOAD_DAY_KEYS)), 0)
    parsed = latest_successful_fetch(payloads).select(
        F.col("requested_date").alias("date"),
        F.get(typed["days"], 0).alias("day"),
        F.get(as_text["days"], 0).alias("day_keys"),
    )
    known = F.map_contains_key(F.col("day_keys"), "precip")
    return (parsed.where(F.col("day").isNotNull())
            .withColumn("precipitation", F.when(known, F.col("day")["precip"]).otherwise(F.lit(0.0))))


def parse_weather_payloads(payloads: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Raw weather records from landed fallback responses, one per requested date.

    The first element of `days` gives the record: the day's maximum as
    temperature, humidity rounded half away from zero, wind speed unconverted,
    precipitation and the condition text unchanged. Dates without a usable
    response (see payload_days) give no row.
    """
    day = F.col("day")
    return payload_days(payloads).select(
        "date",
        day["tempmax"].alias("temperature"),
        F.round(day["humidity"]).cast("long").alias("humidity"),
        day["windspeed"].alias("wind_speed"),
        "precipitation",
        day["conditions"].alias("weather_condition"),
        load_time(now).alias("ingestion_timestamp"),
    )


def stored_dates(raw_weather: DataFrame, window: AnalysisWindow | None = None) -> DataFrame:
    """Distinct dates raw weather holds, within a window when one is given (at most its day count)."""
    if window is not None:
        raw_weather = raw_weather.where(F.col("date").between(F.lit(window.start), F.lit(window.end)))
    return raw_weather.select("date").distinct()


def stored_dates_with_load_time(raw_weather: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Window dates raw weather holds, with the latest load time of each."""
    return (raw_weather.where(F.col("date").between(F.lit(window.start), F.lit(window.end)))
            .groupBy("date").agg(F.max("ingestion_timestamp").alias("weather_loaded_at")))


def missing_dates(spark: SparkSession, raw_weather: DataFrame | None, window: AnalysisWindow) -> DataFrame:
    """Dates of the window with no stored raw weather row; a missing table counts as empty."""
    spine = fx.date_spine(spark, window.start, window.end)
    if raw_weather is None:
        return spine
    stored = stored_dates(raw_weather, window)
    return spine.join(F.broadcast(stored), "date", "left_anti")


def weather_with_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary record of each date, else the fallback record; whole rows, never mixed."""
    first = primary.select(*RAW_WEATHER_COLUMNS).withColumn("source", F.lit(PRIMARY))
    rest = (fallback.select(*RAW_WEATHER_COLUMNS)
            .join(primary.select("date"), "date", "left_anti")
            .withColumn("source", F.lit(FALLBACK)))
    return first.unionByName(rest)


def weather_records(readings: DataFrame, payloads: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                    station: str = DEFAULT_STATION, dates: DataFrame | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Station record or fallback record for each requested date that has one (with `source`)."""
    primary = normalize_weather(station_day_aggregates(readings, window, station, dates), now)
    fallback = parse_weather_payloads(payloads, now).where(
        F.col("date").between(F.lit(window.start), F.lit(window.end)))
    if dates is not None:
        fallback = fallback.join(F.broadcast(dates.select("date")), "date", "left_semi")
    return weather_with_fallback(primary, fallback)


def backfill_rows(spark: SparkSession, raw_weather: DataFrame | None, readings: DataFrame,
                  payloads: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                  station: str = DEFAULT_STATION, now: dt.datetime | None = None) -> DataFrame:
    """The raw weather rows a backfill appends: a record for each missing date that has one."""
    missing = missing_dates(spark, raw_weather, window)
    return weather_records(readings, payloads, window, station, missing, now).select(*RAW_WEATHER_COLUMNS)


def revised_rows(raw_weather: DataFrame, readings: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                 station: str = DEFAULT_STATION, now: dt.datetime | None = None) -> DataFrame:
    """Station records that differ from the latest stored row of their date, stamped later than it."""
    in_window = raw_weather.where(F.col("date").between(F.lit(window.start), F.lit(window.end)))
    latest = dedup_weather(in_window).select("date", F.struct(*RAW_WEATHER_COLUMNS).alias("stored"))
    records = normalize_weather(station_day_aggregates(readings, window, station), now)
    values = [c for c in RAW_WEATHER_COLUMNS if c not in ("date", "ingestion_timestamp")]
    same = reduce(and_, [F.col(c).eqNullSafe(F.col("stored")[c]) for c in values])
    after_stored = F.col("stored.ingestion_timestamp") + F.expr("INTERVAL 1 MICROSECOND")
    return (records.join(latest, "date").where(~same)
            .withColumn("ingestion_timestamp", F.greatest("ingestion_timestamp", after_stored))
            .select(*RAW_WEATHER_COLUMNS))


def backfill_report(spark: SparkSession, raw_weather: DataFrame | None, new_rows: DataFrame,
                    window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Days of the range: total, inserted, already stored and failed (the remainder).

    Must be evaluated against raw weather as it was before the append.
    """
    spine = fx.date_spine(spark, window.start, window.end)
    stored = (stored_dates(raw_weather, window) if raw_weather is not None
              else spark.createDataFrame([], "date date")).withColumn("_stored", F.lit(True))
    inserted = new_rows.select("date").distinct().withColumn("_inserted", F.lit(True))
    days = (spine.join(F.broadcast(stored), "date", "left")
            .join(F.broadcast(inserted), "date", "left"))
    counts = days.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("_inserted").isNotNull() & F.col("_stored").isNull()).alias("inserted_days"),
        F.count_if(F.col("_stored").isNotNull()).alias("skipped_days"),
    )
    return counts.select(
        "total_days", "inserted_days", "skipped_days",
        (F.col("total_days") - F.col("skipped_days") - F.col("inserted_days")).alias("failed_days"),
    )


def weather_source_audit(spark: SparkSession, raw_weather: DataFrame | None, readings: DataFrame,
                         payloads: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                         station: str = DEFAULT_STATION) -> DataFrame:
    """Per window date: whether it is stored, what each source offers, and where a backfill takes it from.

    fallback_status is 'parsed' (a usable day), 'no_day' (the latest successful
    response holds none), 'error' (only failed fetches) or 'none' (never fetched).
    source is 'stored', 'primary', 'fallback', or NULL when the date would fail.
    """
    spine = fx.date_spine(spark, window.start, window.end)
    stored = (stored_dates(raw_weather, window) if raw_weather is not None
              else spark.createDataFrame([], "date date")).withColumn("_stored", F.lit(True))
    primary = station_day_aggregates(readings, window, station).select("date").withColumn("_primary", F.lit(True))
    in_window = F.col("date").between(F.lit(window.start), F.lit(window.end))
    parsed = (parse_weather_payloads(payloads).select("date").where(in_window)
              .withColumn("_parsed", F.lit(True)))
    fetched = (payloads.select(F.col("requested_date").alias("date"), "status_code").where(in_window)
               .groupBy("date").agg(F.max((F.col("status_code") == 200).cast("int")).alias("_ok")))
    days = spine
    for part in (stored, primary, parsed, fetched):
        days = days.join(F.broadcast(part), "date", "left")
    status = (F.when(F.col("_parsed").isNotNull(), "parsed").when(F.col("_ok") == 1, "no_day")
              .when(F.col("_ok") == 0, "error").otherwise("none"))
    source = (F.when(F.col("_stored").isNotNull(), "stored").when(F.col("_primary").isNotNull(), PRIMARY)
              .when(F.col("_parsed").isNotNull(), FALLBACK))
    return days.select("date", F.col("_stored").isNotNull().alias("stored"),
                       F.col("_primary").isNotNull().alias("station_record"),
                       status.alias("fallback_status"), source.alias("source"))


def weather_coverage(raw_weather: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                     min_days: int = 180) -> DataFrame:
    """Distinct window dates with weather against a threshold; a report only, never a gate."""
    days = (raw_weather.where(F.col("date").between(F.lit(window.start), F.lit(window.end)))
            .agg(F.count_distinct("date").alias("days_with_weather")))
    return days.select("days_with_weather", F.lit(min_days).cast("long").alias("min_days"),
                       (F.col("days_with_weather") >= min_days).alias("meets_threshold"))


def rejected_weather_rows(rows: DataFrame) -> DataFrame:
    """Rows an append to raw weather would reject for a missing required value."""
    reason = (F.when(F.col("date").isNull(), "null_date")
              .when(F.col("ingestion_timestamp").isNull(), "null_ingestion_timestamp"))
    return (rows.select("date", "ingestion_timestamp", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def schema_mismatches(rows: DataFrame, schema=RAW_WEATHER) -> list[str]:
    """Column names whose type differs from a declared schema (or that are absent)."""
    actual = dict((f.name, f.dataType) for f in rows.schema.fields)
    return [f.name for f in schema.fields if actual.get(f.name) != f.dataType]


def enforce_schema(rows: DataFrame, schema, table: str = "table") -> DataFrame:
    """Refuses a write whose columns differ in type from the schema, or that has a NULL in a
    required (non-nullable) column; returns the rows in schema order otherwise."""
    wrong = schema_mismatches(rows, schema)
    if wrong:
        raise ValueError(f"{table} append refused: wrong or missing columns {wrong}")
    required = [f.name for f in schema.fields if not f.nullable]
    if required:
        counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        missing = [c for c in required if counts[c]]
        if missing:
            raise ValueError(f"{table} append refused: NULL in required column(s) {missing}")
    return rows.select(*[f.name for f in schema.fields])


def enforce_raw_weather(rows: DataFrame) -> DataFrame:
    """Raises when rows cannot be appended to raw weather: wrong types or a NULL date or load time."""
    return enforce_schema(rows, RAW_WEATHER, "raw weather")


# --- Reference SQL (DuckDB). ---

_DECIMAL = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _num(column: str) -> str:
    return f"CASE WHEN regexp_matches({column}, {_DECIMAL}) THEN TRY_CAST(trim({column}) AS DOUBLE) END"


STATION_DAY_AGGREGATES_CTE = f"""
station_day_aggregates AS (
  SELECT date, avg({_num('temp')}) AS avg_temp, avg({_num('dewp')}) AS avg_dewpoint,
         avg({_num('slp')}) AS avg_pressure, avg({_num('wdsp')}) AS avg_wind_speed,
         sum({_num('prcp')}) AS total_precipitation, avg({_num('max')}) AS max_temp,
         avg({_num('min')}) AS min_temp
  FROM station_readings
  WHERE wban = '94846' AND date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31' AND temp IS NOT NULL
  GROUP BY date
)"""

PRIMARY_ROWS_CTE = """
primary_rows AS (
  SELECT date,
         CASE WHEN c <> 0 THEN CAST(printf('%.1f', c) AS DOUBLE) END AS temperature,
         CAST(NULL AS BIGINT) AS humidity,
         CASE WHEN w <> 0 THEN CAST(printf('%.1f', w) AS DOUBLE) END AS wind_speed,
         CAST(printf('%.1f', m) AS DOUBLE) AS precipitation,
         CASE WHEN m > 5 THEN 'Rain' WHEN m > 0 THEN 'Drizzle' WHEN c < 0 THEN 'Cold' ELSE 'Clear' END
           AS weather_condition
  FROM (SELECT date,
               (nullif(avg_temp, 0) - 32) * 5 / 9 AS c,
               coalesce(total_precipitation * 25.4, 0.0) AS m,
               nullif(avg_wind_speed, 0) * 0.514 AS w
        FROM station_day_aggregates)
)"""

FALLBACK_ROWS_CTE = """
latest_fetch AS (
  SELECT requested_date, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY requested_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM forecast_payloads WHERE status_code = 200) WHERE rn = 1
),
first_day AS (
  SELECT requested_date AS date,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.days[0]') END AS d
  FROM latest_fetch
),
fallback_rows AS (
  SELECT date,
         CAST(d->>'tempmax' AS DOUBLE) AS temperature,
         CAST(round(CAST(d->>'humidity' AS DOUBLE)) AS BIGINT) AS humidity,
         CAST(d->>'windspeed' AS DOUBLE) AS wind_speed,
         CASE WHEN json_exists(d, '$.precip') THEN CAST(d->>'precip' AS DOUBLE) ELSE 0.0 END AS precipitation,
         d->>'conditions' AS weather_condition
  FROM first_day WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)"""

WINDOW_DATES_CTE = """
window_dates AS (
  SELECT CAST(range AS DATE) AS date
  FROM range(DATE '2023-06-01', DATE '2023-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY)
)"""

MISSING_DATES_CTE = WINDOW_DATES_CTE + """,
missing_dates AS (
  SELECT date FROM window_dates WHERE date NOT IN (SELECT date FROM weather_loaded)
)"""

RECORDS_CTE = """
weather_records AS (
  SELECT *, 'primary' AS source FROM primary_rows
  UNION ALL
  SELECT *, 'fallback' AS source FROM fallback_rows
  WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
    AND date NOT IN (SELECT date FROM primary_rows)
)"""

STATION_DAY_AGGREGATES_SQL = "WITH " + STATION_DAY_AGGREGATES_CTE + "\nSELECT * FROM station_day_aggregates"
NORMALIZE_WEATHER_SQL = ("WITH " + STATION_DAY_AGGREGATES_CTE + "," + PRIMARY_ROWS_CTE
                         + "\nSELECT * FROM primary_rows")
PARSE_WEATHER_PAYLOADS_SQL = "WITH " + FALLBACK_ROWS_CTE + "\nSELECT * FROM fallback_rows"
MISSING_WEATHER_DATES_SQL = "WITH " + MISSING_DATES_CTE + "\nSELECT date FROM missing_dates"
WEATHER_WITH_FALLBACK_SQL = ("WITH " + ",".join([STATION_DAY_AGGREGATES_CTE, PRIMARY_ROWS_CTE, FALLBACK_ROWS_CTE,
                                                 RECORDS_CTE]) + "\nSELECT * FROM weather_records")
BACKFILL_WEATHER_SQL = ("WITH " + ",".join([STATION_DAY_AGGREGATES_CTE, PRIMARY_ROWS_CTE, FALLBACK_ROWS_CTE,
                                            RECORDS_CTE, MISSING_DATES_CTE])
                        + "\nSELECT * EXCLUDE (source) FROM weather_records WHERE date IN (SELECT date FROM missing_dates)")
BACKFILL_REPORT_SQL = ("WITH " + ",".join([STATION_DAY_AGGREGATES_CTE, PRIMARY_ROWS_CTE, FALLBACK_ROWS_CTE,
                                           RECORDS_CTE, MISSING_DATES_CTE]) + """
SELECT total_days, inserted_days, skipped_days, total_days - skipped_days - inserted_days AS failed_days
FROM (SELECT count(*) AS total_days,
             count(*) FILTER (WHERE date IN (SELECT date FROM missing_dates)
                              AND date IN (SELECT date FROM weather_records)) AS inserted_days,
             count(*) FILTER (WHERE date IN (SELECT date FROM weather_loaded)) AS skipped_days
      FROM window_dates)
""")
WEATHER_COVERAGE_SQL = """
SELECT days_with_weather, CAST(180 AS BIGINT) AS min_days, days_with_weather >= 180 AS meets_threshold
FROM (SELECT count(DISTINCT date) AS days_with_weather FROM weather_loaded
      WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-12-31')
"""
VALIDATE_WEATHER_ROWS_SQL = """
SELECT date, ingestion_timestamp,
       CASE WHEN date IS NULL THEN 'null_date' ELSE 'null_ingestion_timestamp' END AS reason
FROM weather_loaded WHERE date IS NULL OR ingestion_timestamp IS NULL
"""


def raw_weather_after_backfill_ctes(first: str, last: str) -> str:
    """CTEs ending in `raw_weather`: the stored weather plus what a backfill of [first, last] appends.

    Appended rows carry a NULL load time here; their dates are never among the
    stored ones, so no deduplication depends on it.
    """
    return ",".join([STATION_DAY_AGGREGATES_CTE, PRIMARY_ROWS_CTE, FALLBACK_ROWS_CTE, RECORDS_CTE]) + f""",
backfill_dates AS (
  SELECT CAST(range AS DATE) AS date
  FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY)
  WHERE CAST(range AS DATE) NOT IN (SELECT date FROM weather_loaded)
),
raw_weather AS (
  SELECT date, temperature, humidity, wind_speed, precipitation, weather_condition, ingestion_timestamp
  FROM weather_loaded
  UNION ALL
  SELECT date, temperature, humidity, wind_speed, precipitation, weather_condition,
         CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp
  FROM weather_records WHERE date IN (SELECT date FROM backfill_dates)
)"""

WEATHER_SOURCE_AUDIT_SQL = ("WITH " + ",".join([STATION_DAY_AGGREGATES_CTE, FALLBACK_ROWS_CTE, WINDOW_DATES_CTE]) + """
SELECT d.date,
       d.date IN (SELECT date FROM weather_loaded) AS stored,
       d.date IN (SELECT date FROM station_day_aggregates) AS station_record,
       CASE WHEN d.date IN (SELECT date FROM fallback_rows) THEN 'parsed'
            WHEN f.ok = 1 THEN 'no_day' WHEN f.ok = 0 THEN 'error' ELSE 'none' END AS fallback_status,
       CASE WHEN d.date IN (SELECT date FROM weather_loaded) THEN 'stored'
            WHEN d.date IN (SELECT date FROM station_day_aggregates) THEN 'primary'
            WHEN d.date IN (SELECT date FROM fallback_rows) THEN 'fallback' END AS source
FROM window_dates d
LEFT JOIN (SELECT requested_date, max(CAST(status_code = 200 AS INTEGER)) AS ok FROM forecast_payloads
           GROUP BY 1) f ON f.requested_date = d.date
""")

RELOAD_WEATHER_SQL = ("WITH " + ",".join([STATION_DAY_AGGREGATES_CTE, PRIMARY_ROWS_CTE, FALLBACK_ROWS_CTE, RECORDS_CTE,
                                          MISSING_DATES_CTE, SILVER_WEATHER_SQL]) + """
SELECT * EXCLUDE (source), 'missing' AS reason FROM weather_records WHERE date IN (SELECT date FROM missing_dates)
UNION ALL
SELECT p.*, 'revised' AS reason FROM primary_rows p JOIN silver_weather s USING (date)
WHERE (p.temperature, p.humidity, p.wind_speed, p.precipitation, p.weather_condition)
      IS DISTINCT FROM (s.temperature, s.humidity, s.wind_speed, s.precipitation, s.weather_condition)
""")
