"""A store kept current from landed files ends where a full rebuild does, in any order and after any stop."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from skyfare.plans import continuous, incremental, loads
from skyfare.session import new_workspace
from skyfare.sources import Layers, SourceTables
from skyfare.sources.tables import table_path


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _rounded(df):
    """Rows with doubles rounded, as the order of additions may differ."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def pieces(spark, small_dir):
    """The source tables cut into files that have not landed yet, and the gold of a full load."""
    folder = _local(new_workspace(spark, "test-pieces"))
    os.makedirs(folder)
    for table in ("trip_records", "station_readings", "forecast_payloads"):
        rows = pq.read_table(table_path(small_dir, table))
        size = -(-rows.num_rows // 3)
        for i in range(3):
            pq.write_table(rows.slice(i * size, size), f"{folder}/{table}_{i}.parquet")
    sources, layers = SourceTables(spark, small_dir), Layers(new_workspace(spark, "test-full"))
    loads.seed_raw_weather(spark, sources, layers)
    daily = _rounded(loads.historical_load(spark, sources, layers, fail_on_violation=False).daily)
    return folder, sources, daily, _rounded(spark.read.parquet(layers.hourly_analysis))


def _gold(spark, layers):
    return _rounded(loads.read_daily_gold(spark, layers)), _rounded(spark.read.parquet(layers.hourly_analysis))


@pytest.mark.parametrize("first", ["trip_records", "forecast_payloads"])
def test_landing_order_does_not_matter(spark, pieces, first):
    folder, sources, daily, hourly = pieces
    layers = Layers(_local(new_workspace(spark, "test-landing")))
    loads.seed_raw_weather(spark, sources, layers)
    landing = f"{layers.root}/landing"
    os.makedirs(landing)
    # One kind of file lands first; the station's records come after the fallback's were stored.
    files = sorted(os.listdir(folder), key=lambda name: (not name.startswith(first), name))
    for part in (files[:3], files[3:]):
        for name in part:
            shutil.copy(f"{folder}/{name}", landing)
        continuous.update(spark, landing, layers)
    assert _gold(spark, layers) == (daily, hourly)
    before = spark.read.parquet(layers.raw_weather).count(), loads.read_raw_trips(spark, layers).count()
    continuous.update(spark, landing, layers)
    assert (spark.read.parquet(layers.raw_weather).count(), loads.read_raw_trips(spark, layers).count()) == before
    assert _gold(spark, layers) == (daily, hourly)


def test_runs_stopped_at_any_write_are_made_good(spark, pieces, monkeypatch):
    folder, sources, daily, hourly = pieces
    layers = Layers(_local(new_workspace(spark, "test-stops")))
    loads.seed_raw_weather(spark, sources, layers)
    landing = f"{layers.root}/landing"
    os.makedirs(landing)
    shutil.copy(f"{folder}/trip_records_0.parquet", landing)

    def stop(module, name, half):
        """The next call of a writer writes only some rows, then the run stops."""
        write = getattr(module, name)

        def stopped(rows, path, *partition_by):
            write(rows.where(half), path, *partition_by)
            raise KeyboardInterrupt

        monkeypatch.setattr(module, name, stopped)
        with pytest.raises(KeyboardInterrupt):
            continuous.update(spark, landing, layers)
        monkeypatch.undo()

    stop(loads, "overwrite", "trip_hour < 12")
    continuous.update(spark, landing, layers)
    for name in os.listdir(folder):
        shutil.copy(f"{folder}/{name}", landing)
    stop(incremental, "overwrite_partitions", "trip_hour < 12")
    stop(loads, "write_gold", "total_trips > 5")
    continuous.update(spark, landing, layers)
    assert _gold(spark, layers) == (daily, hourly)
