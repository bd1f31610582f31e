"""Streaming trip loads.

The raw load gives every batch its own folder in the raw trips table, next to
those of other loads, so each row lands exactly once even when a batch is
retried after a failure, and rows loaded earlier stay readable. Late trips are judged by the window rule
alone, so no watermark is set: nothing is ever dropped for arriving late.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfare import schemas
from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators import raw
from skyfare.sources.layers import overwrite
from skyfare.sources.tables import landed_file_stream


def trip_file_stream(spark: SparkSession, landing_dir: str, pattern: str = "trip_records*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Trip export files landing in a folder, read with the declared source schema."""
    return landed_file_stream(spark, landing_dir, pattern, schemas.TRIP_RECORDS, files_per_batch)


def start_raw_trip_load(stream: DataFrame, table_path: str, checkpoint: str,
                        window: AnalysisWindow = DEFAULT_WINDOW, available_now: bool = True,
                        after_load: Callable[[str], None] = lambda load_id: None) -> StreamingQuery:
    """Adds the loadable rows of each batch to raw trips as a load of its own.

    A load is named by the stream's checkpoint and the batch, so a batch that is
    retried replaces what its first try left. after_load gets its name once it is stored.
    """
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def store(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_id}-{batch_id}"
        overwrite(raw.raw_trip_rows(batch, window), f"{table_path}/load_id={load_id}", ["trip_date"])
        after_load(load_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_trip_counts(stream: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Running count of loadable trips per start hour. The state holds one row per hour of the
    window, so it stays bounded without a watermark."""
    return (raw.loadable(stream, window)
            .groupBy(F.date_trunc("hour", "trip_start_timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips")))


def start_hourly_trip_counts(stream: DataFrame, table_path: str, checkpoint: str,
                             window: AnalysisWindow = DEFAULT_WINDOW,
                             available_now: bool = True) -> StreamingQuery:
    """Keeps a table of hourly counts up to date: each batch rewrites it with the full current result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (hourly_trip_counts(stream, window).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- Reference SQL (DuckDB): the counts once every landed row is consumed. ---

STREAMING_HOURLY_TRIP_COUNTS_SQL = "WITH " + raw.RAW_TRIPS_SQL + """
SELECT date_trunc('hour', timezone('UTC', trip_start_timestamp)) AS hour_start, count(*) AS trips
FROM raw_trips GROUP BY 1
"""
