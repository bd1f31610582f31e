"""Incremental weather: landed station readings and fallback responses flow into raw weather.

Both sources are read as file streams and merged into one stream of
(kind, date, body) envelopes, so one query and one checkpoint cover both and
a date's station readings and fallback responses that land together are
judged together. Batches are only staged, each under its batch id (a retried
batch overwrites its own folder). Once a run has consumed all that has landed,
the dates that raw weather lacks are backfilled from everything staged, so the
order in which files landed does not matter. A stored date is left alone, unless
the caller says that this stream added it: then a later landing may revise it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.config import DEFAULT_STATION, DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators import silver, weather
from skyfare.sources.layers import append, read_or_empty, read_table
from skyfare.sources.tables import landed_file_stream

STATION, PAYLOAD = "station", "payload"


def landed_weather_stream(spark: SparkSession, landing_dir: str, station: str = DEFAULT_STATION,
                          readings_pattern: str = "station_readings*.parquet",
                          payloads_pattern: str = "forecast_payloads*.parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Station readings (of one station) and fallback responses landing in a folder, as one envelope stream."""
    readings = landed_file_stream(spark, landing_dir, readings_pattern, schemas.STATION_READINGS,
                                  files_per_batch).where(F.col("wban") == station)
    payloads = landed_file_stream(spark, landing_dir, payloads_pattern, schemas.FORECAST_PAYLOADS, files_per_batch)
    return (readings.select(F.lit(STATION).alias("kind"), "date",
                            F.to_json(F.struct(*readings.columns)).alias("body"))
            .unionByName(payloads.select(F.lit(PAYLOAD).alias("kind"), F.col("requested_date").alias("date"),
                                         F.to_json(F.struct(*payloads.columns)).alias("body"))))


def _unpack(staged: DataFrame, kind: str, schema) -> DataFrame:
    return (staged.where(F.col("kind") == kind)
            .select(F.from_json("body", schema).alias("r")).select("r.*"))


def append_staged_weather(spark: SparkSession, staging: str, raw_weather: str, window: AnalysisWindow = DEFAULT_WINDOW,
                          station: str = DEFAULT_STATION, now: dt.datetime | None = None,
                          revisable: Collection[dt.date] = (),
                          before_append: Callable[[list[dt.date]], None] = lambda dates: None) -> None:
    """Appends a record for each staged date of the window that raw weather lacks.

    For stored dates in `revisable`, a record is appended if what has landed now gives
    other values than the latest stored row. before_append gets the dates that were missing.
    """
    staged = read_table(spark, staging)
    if staged is None:
        return
    stored = read_or_empty(spark, raw_weather, schemas.RAW_WEATHER)
    # Dates are partitions of the staging folder; the list is at most the window's days.
    missing = [r["date"] for r in staged.select("date").distinct()
               .join(weather.stored_dates(stored, window), "date", "left_anti").collect()]
    wanted = [*missing, *revisable]
    if not wanted:
        return
    staged = staged.where(F.col("date").isin(wanted))
    records = (weather.weather_records(_unpack(staged, STATION, schemas.STATION_READINGS),
                                       _unpack(staged, PAYLOAD, schemas.FORECAST_PAYLOADS), window, station,
                                       spark.createDataFrame([(d,) for d in wanted], "date date"), now)
               .select(*schemas.RAW_WEATHER_COLUMNS))
    values = [c for c in schemas.RAW_WEATHER_COLUMNS if c != "ingestion_timestamp"]
    latest = silver.dedup_weather(stored).select(*[F.col(c).alias(f"_{c}") for c in values])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values])
    rows = records.join(latest, same, "left_anti").checkpoint(eager=True)
    before_append(missing)
    if not rows.isEmpty():
        append(weather.enforce_raw_weather(rows), raw_weather)


def stage_landed_weather(stream: DataFrame, staging: str, checkpoint: str, window: AnalysisWindow = DEFAULT_WINDOW) -> None:
    """Copies all weather rows of the window that have landed since the checkpoint, by date and batch."""
    in_window = F.col("date").between(F.lit(window.start), F.lit(window.end))

    def stage(batch: DataFrame, batch_id: int) -> None:
        (batch.where(in_window).repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("date").parquet(f"{staging}/batch_id={batch_id}"))

    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(stage).trigger(
        availableNow=True).start().awaitTermination()


def run_incremental_weather(spark: SparkSession, stream: DataFrame, raw_weather: str, staging: str, checkpoint: str,
                            window: AnalysisWindow = DEFAULT_WINDOW, station: str = DEFAULT_STATION) -> None:
    """Consumes all files that have landed since the checkpoint, then appends the new dates' weather."""
    stage_landed_weather(stream, staging, checkpoint, window)
    append_staged_weather(spark, staging, raw_weather, window, station)
