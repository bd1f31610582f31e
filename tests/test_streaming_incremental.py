"""Streams resume without loss or repeats; incremental merges equal a full rebuild in any order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import raw, silver
from skyfare.plans import incremental, ingest, loads, streams
from skyfare.session import new_workspace
from skyfare.sources.layers import Layers
from skyfare.sources.tables import SourceTables, table_path
from skyfare.streaming import trips as trip_streams
from skyfare.streaming import weather as weather_streams


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _local(path: str) -> str:
    """The local file system path of a file: URI (tests run Spark in local mode)."""
    return path[len("file:"):] if path.startswith("file:") else path


def _land(source_file: str, landing: str, parts: int) -> list[str]:
    """Splits one Parquet table into `parts` files named like the source, to land one at a time."""
    table = pq.read_table(source_file)
    name = os.path.basename(source_file).removesuffix(".parquet")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"{name}_{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


def test_raw_trip_stream_resumes_without_repeats(spark, small_dir):
    root = _local(new_workspace(spark, "test-stream"))
    landing, staged = os.path.join(root, "landing"), os.path.join(root, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    files = _land(table_path(small_dir, "trip_records"), staged, 3)
    table, checkpoint = os.path.join(root, "raw_trips"), os.path.join(root, "checkpoint")
    for i, path in enumerate(files):
        os.rename(path, os.path.join(landing, os.path.basename(path)))
        query = trip_streams.start_raw_trip_load(trip_streams.trip_file_stream(spark, landing), table, checkpoint)
        query.awaitTermination()
        loaded = spark.read.schema(schemas.RAW_TRIPS).parquet(table).count()
        assert loaded > 0 if i == 0 else loaded >= 0
    # a restart with nothing new reads nothing again
    trip_streams.start_raw_trip_load(trip_streams.trip_file_stream(spark, landing), table, checkpoint) \
        .awaitTermination()
    expected = raw.raw_trip_rows(SourceTables(spark, small_dir).trip_records())
    got = spark.read.schema(schemas.RAW_TRIPS).parquet(table).select(expected.columns)  # without the load
    assert _rows(got) == _rows(expected)


def test_hourly_counts_stream_counts_every_loadable_row(spark, small_dir):
    root = new_workspace(spark, "test-hourly")
    table, checkpoint = os.path.join(root, "counts"), os.path.join(root, "checkpoint")
    stream = trip_streams.trip_file_stream(spark, small_dir, files_per_batch=1)
    trip_streams.start_hourly_trip_counts(stream, table, checkpoint).awaitTermination()
    counts = spark.read.parquet(table)
    loadable = raw.loadable(SourceTables(spark, small_dir).trip_records())
    assert counts.agg(F.sum("trips")).first()[0] == loadable.count()


def test_streams_read_tables_that_land_as_folders_of_part_files(spark, small_dir):
    sources, landing = SourceTables(spark, small_dir), new_workspace(spark, "test-folders")
    for name in ("trip_records", "station_readings", "forecast_payloads"):
        getattr(sources, name)().repartition(3).write.parquet(table_path(landing, name))
    counts = streams.streaming_hourly_trip_counts(spark, landing)
    assert _rows(counts) == _rows(streams.streaming_hourly_trip_counts(spark, small_dir))
    assert counts.agg(F.sum("trips")).first()[0] == raw.loadable(sources.trip_records()).count()
    staging = os.path.join(landing, "staged")
    weather_streams.stage_landed_weather(weather_streams.landed_weather_stream(spark, landing), staging,
                                         os.path.join(landing, "checkpoint"))
    assert {r["kind"] for r in spark.read.parquet(staging).select("kind").distinct().collect()} == {
        weather_streams.STATION, weather_streams.PAYLOAD}


def test_a_missing_landing_folder_is_an_error(spark):
    with pytest.raises(AnalysisException):
        trip_streams.trip_file_stream(spark, os.path.join(new_workspace(spark, "test-missing"), "none"))


def _new_weather(spark, sources, layers):
    stored = spark.read.schema(schemas.RAW_WEATHER).parquet(layers.raw_weather)
    return _rows(stored.join(sources.weather_loaded().select("date").distinct(), "date", "left_anti")
                 .drop("ingestion_timestamp"))


@pytest.mark.parametrize("first", ["station_readings", "forecast_payloads"])
def test_incremental_weather_equals_backfill_in_any_landing_order(spark, small_dir, first):
    sources = SourceTables(spark, small_dir)
    streamed = Layers(_local(new_workspace(spark, "test-weather-stream")))
    loads.seed_raw_weather(spark, sources, streamed)
    landing = os.path.join(streamed.root, "landing")
    os.makedirs(landing)
    for age, table in enumerate(sorted(["station_readings", "forecast_payloads"], key=lambda t: t != first)):
        for path in _land(table_path(small_dir, table), landing, 2):
            os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))

    def run():
        weather_streams.run_incremental_weather(
            spark, weather_streams.landed_weather_stream(spark, landing, files_per_batch=1), streamed.raw_weather,
            streamed.path("staging", "w"), streamed.path("checkpoints", "w"))
        return _new_weather(spark, sources, streamed)

    batch = Layers(new_workspace(spark, "test-weather-batch"))
    loads.seed_raw_weather(spark, sources, batch)
    appended = ingest.backfill_weather(spark, sources, batch).rows
    assert run() == _rows(appended.drop("ingestion_timestamp"))
    # a second run over the same checkpoint appends nothing
    assert run() == _rows(appended.drop("ingestion_timestamp"))


@pytest.fixture(scope="module")
def raw_trips(spark, small_dir):
    return raw.raw_trip_rows(SourceTables(spark, small_dir).trip_records()).checkpoint(eager=True)


def _increments(raw_trips):
    cuts = [dt.date(2023, 6, 1), dt.date(2023, 8, 1), dt.date(2023, 10, 1), dt.date(2024, 1, 1)]
    return [raw_trips.where((F.col("trip_date") >= lo) & (F.col("trip_date") < hi)) for lo, hi in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_merged_increments_equal_a_rebuild(spark, raw_trips, order):
    path = Layers(new_workspace(spark, "test-merge")).silver_trips
    parts = _increments(raw_trips)
    if order == "backward":
        parts = parts[::-1]
    for part in parts:
        incremental.merge_silver_trips(spark, part, path)
    expected = _rows(silver.silver_trips(raw_trips))
    assert _rows(incremental.read_silver_trips(spark, path)) == expected
    incremental.merge_silver_trips(spark, parts[0], path)
    assert _rows(incremental.read_silver_trips(spark, path)) == expected


def test_a_trip_moving_dates_empties_its_old_partition(spark):
    # made-up trips: key "m" first starts on June 3 alone, then a later version moves it to June 4
    base = {c.name: None for c in schemas.RAW_TRIPS.fields}

    def trip(key, start, seconds):
        values = dict(base, unique_key=key, trip_start_timestamp=start, trip_seconds=seconds, trip_miles=1.0,
                      trip_date=start.date())
        return tuple(values[c.name] for c in schemas.RAW_TRIPS.fields)

    first = spark.createDataFrame([trip("m", dt.datetime(2023, 6, 3, 9), 60),
                                   trip("n", dt.datetime(2023, 6, 4, 9), 60)], schemas.RAW_TRIPS)
    later = spark.createDataFrame([trip("m", dt.datetime(2023, 6, 4, 10), 90)], schemas.RAW_TRIPS)
    path = Layers(new_workspace(spark, "test-move")).silver_trips
    incremental.merge_silver_trips(spark, first, path)
    touched = incremental.merge_silver_trips(spark, later, path)
    assert {r.trip_date for r in touched.collect()} == {dt.date(2023, 6, 3), dt.date(2023, 6, 4)}
    result = incremental.read_silver_trips(spark, path)
    assert {(r.unique_key, r.trip_date) for r in result.collect()} == {("m", dt.date(2023, 6, 4)),
                                                                       ("n", dt.date(2023, 6, 4))}
    assert not os.path.exists(os.path.join(_local(path), "trip_date=2023-06-03"))


def _store_with_a_moved_trip(spark, small_dir, raw_trips):
    """A fully loaded store, and an increment that moves one of its trips to the next day."""
    sources, layers = SourceTables(spark, small_dir), Layers(new_workspace(spark, "test-upkeep"))
    loads.seed_raw_weather(spark, sources, layers)
    loads.historical_load(spark, sources, layers, fail_on_violation=False)
    moved = (raw_trips.where("unique_key is not null and trip_date = DATE'2023-07-04'").orderBy("unique_key").limit(1)
             .withColumn("trip_start_timestamp", F.col("trip_start_timestamp") + F.expr("INTERVAL 1 DAY"))
             .withColumn("trip_date", F.date_add("trip_date", 1))).checkpoint()
    return layers, moved


def _rounded(df):
    """Rows with sums rounded, as the order of additions may differ."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def test_an_interrupted_trip_load_is_done_again(spark, small_dir, raw_trips, monkeypatch):
    sources, layers = SourceTables(spark, small_dir), Layers(new_workspace(spark, "test-restart"))
    write = loads.overwrite

    def stop_half_way(rows, path, partition_by=()):
        write(rows.where("trip_date < DATE'2023-06-05'"), path, partition_by)
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "overwrite", stop_half_way)
    with pytest.raises(KeyboardInterrupt):
        loads.load_raw_trips(spark, sources, layers)
    monkeypatch.undo()
    assert loads.load_raw_trips(spark, sources, layers)
    assert _rows(loads.read_raw_trips(spark, layers)) == _rows(raw_trips)
    assert not loads.load_raw_trips(spark, sources, layers)


@pytest.fixture(scope="module")
def repeated_trips(spark, raw_trips):
    """Trips of five days in day order, some made up: other versions, on other days too, and trips without a key."""
    trips = raw_trips.where("trip_date < '2023-06-06'").dropDuplicates(["unique_key"])
    some = trips.where(F.crc32("unique_key") % 5 == 0)
    later = some.withColumns({"trip_start_timestamp": F.expr("trip_start_timestamp + interval 1 day"),
                              "trip_date": F.date_add("trip_date", 1)})
    keyless = some.withColumn("unique_key", F.lit(None).cast("string"))
    # Same numbers, but in another column.
    moved = some.withColumns({"fare": F.lit(None).cast("double"), "extras": F.col("fare")})
    return (trips.unionByName(later).unionByName(keyless).unionByName(moved)
            .repartitionByRange(5, "trip_date").checkpoint(eager=True))


@pytest.mark.parametrize("copied_keys", [silver.MAX_COPIED_KEYS, 0])
def test_comparing_only_repeated_keys_gives_the_same_silver_trips(spark, repeated_trips, monkeypatch, copied_keys):
    monkeypatch.setattr(silver, "MAX_COPIED_KEYS", copied_keys)
    want = _rows(silver.silver_trips(repeated_trips))
    assert _rows(silver.silver_trips_in_place(repeated_trips)) == want
    path = Layers(new_workspace(spark, "test-repeated")).silver_trips
    for part in (F.crc32("taxi_id") % 2 == 0, F.crc32("taxi_id") % 2 == 1, F.col("fare").isNull()):
        incremental.merge_silver_trips(spark, repeated_trips.where(part), path)
    assert _rows(incremental.read_silver_trips(spark, path)) == want


def test_trips_with_a_key_of_their_own_are_not_shuffled(spark, repeated_trips):
    once = repeated_trips.groupBy("unique_key").count().where("count = 1").select("unique_key")
    before = repeated_trips.select("unique_key", F.spark_partition_id().alias("task"))
    after = silver.silver_trips_in_place(repeated_trips).select("unique_key", F.spark_partition_id().alias("task"))
    assert _rows(after.checkpoint().join(once, "unique_key")) == _rows(before.checkpoint().join(once, "unique_key"))


def test_only_trips_with_another_stored_version_compete_in_a_merge(spark, repeated_trips, monkeypatch):
    path = Layers(new_workspace(spark, "test-rivals")).silver_trips
    trips = repeated_trips.where("unique_key is not null").dropDuplicates(["unique_key"]).checkpoint(eager=True)
    incremental.merge_silver_trips(spark, trips, path)
    competing, keep_latest = [], silver.keep_latest

    def counted(rows, *args):
        competing.append(rows.count())
        return keep_latest(rows, *args)

    monkeypatch.setattr(silver, "keep_latest", counted)
    assert incremental.merge_silver_trips(spark, trips, path).isEmpty()
    assert sum(competing) == 0


def test_a_merge_reads_its_increment_once(spark, repeated_trips):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(key):
        read.add(1)
        return True

    path = Layers(new_workspace(spark, "test-read-once")).silver_trips
    first, second = repeated_trips.where("trip_date < '2023-06-04'"), repeated_trips.where("trip_date >= '2023-06-03'")
    for part in (first, second):
        read.value = 0
        incremental.merge_silver_trips(spark, part.where(counted.asNondeterministic()("unique_key")), path)
        assert read.value == part.count()
    assert _rows(incremental.read_silver_trips(spark, path)) == _rows(silver.silver_trips(repeated_trips))
