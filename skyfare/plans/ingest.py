"""Weather ingestion into the raw weather table: range backfills and one-day loads.

The new rows are checkpointed to the shared folder before anything is
appended, which fixes their load time and keeps the report honest: counted
against the table as it was before the write, and never recomputed from a
plan that would now see the appended rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, AnalysisWindow
from skyfare.functions.calendar import target_date
from skyfare.operators import weather
from skyfare.schemas import RAW_WEATHER
from skyfare.sources.layers import Layers, append, read_or_empty, read_table
from skyfare.sources.tables import SourceTables


@dataclass
class BackfillResult:
    rows: DataFrame      # the rows appended to raw weather
    report: DataFrame    # one row: total, inserted, skipped and failed days


def backfill_weather(spark: SparkSession, sources: SourceTables, layers: Layers,
                     window: AnalysisWindow = DEFAULT_WINDOW, station: str = DEFAULT_STATION,
                     now: dt.datetime | None = None) -> BackfillResult:
    """Adds a record for every date of the window that raw weather lacks; stored dates are untouched.

    A date with neither a station nor a fallback record fails and is skipped;
    the others still load. Running it again appends nothing.
    """
    stored = read_table(spark, layers.raw_weather, RAW_WEATHER)
    rows = weather.backfill_rows(spark, stored, sources.station_readings(), sources.forecast_payloads(),
                                 window, station, now).checkpoint(eager=True)
    report = weather.backfill_report(spark, stored, rows, window).checkpoint(eager=True)
    append(weather.enforce_raw_weather(rows), layers.raw_weather)
    return BackfillResult(rows, report)


def ingest_weather_day(spark: SparkSession, sources: SourceTables, layers: Layers,
                       day: str | dt.date | None = None, station: str = DEFAULT_STATION,
                       now: dt.datetime | None = None) -> DataFrame:
    """Adds one day's record unless the day is stored; fails when no source has the day.

    `day` is a date or YYYY-MM-DD text; the default is yesterday in UTC.
    """
    if not isinstance(day, dt.date):
        day = target_date(day, now)
    one_day = AnalysisWindow(day, day)
    stored = read_table(spark, layers.raw_weather, RAW_WEATHER)
    rows = weather.backfill_rows(spark, stored, sources.station_readings(), sources.forecast_payloads(),
                                 one_day, station, now).checkpoint(eager=True)
    if rows.isEmpty():
        already = stored is not None and not weather.missing_dates(spark, stored, one_day).count()
        if already:
            return rows
        raise RuntimeError(f"no weather record for {day.isoformat()} from the station or the fallback")
    append(weather.enforce_raw_weather(rows), layers.raw_weather)
    return rows


def reload_weather(spark: SparkSession, sources: SourceTables, layers: Layers,
                   window: AnalysisWindow = DEFAULT_WINDOW, station: str = DEFAULT_STATION,
                   now: dt.datetime | None = None) -> DataFrame:
    """Adds missing days and corrects stored ones for which the station now reports other values.

    Returns the appended rows with a reason, missing or revised. Stored rows stay;
    silver weather takes the newer one. The fallback never corrects a stored day.
    Running it again on the same sources appends nothing. A window of one day
    fails when that day is neither stored nor available.
    """
    stored = read_or_empty(spark, layers.raw_weather, RAW_WEATHER)
    added = weather.backfill_rows(spark, stored, sources.station_readings(), sources.forecast_payloads(),
                                  window, station, now).withColumn("reason", F.lit("missing"))
    revised = (weather.revised_rows(stored, sources.station_readings(), window, station, now)
               .withColumn("reason", F.lit("revised")))
    rows = added.unionByName(revised).checkpoint()
    if window.start == window.end and rows.isEmpty() and not weather.missing_dates(spark, stored, window).isEmpty():
        raise RuntimeError(f"no weather record for {window.start.isoformat()} from the station or the fallback")
    append(weather.enforce_raw_weather(rows.drop("reason")), layers.raw_weather)
    return rows
