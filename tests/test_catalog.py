"""Named views of a layer store, and weather loads from the command line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.__main__ import main
from skyfare.operators import reports
from skyfare.plans import catalog, loads
from skyfare.plans.data import StoredLayers
from skyfare.session import new_workspace
from skyfare.sources import Layers, SourceTables
from skyfare.sources.layers import overwrite


def test_new_sessions_read_published_layers(spark, small_dir):
    sources, layers = SourceTables(spark, small_dir), Layers(new_workspace(spark, "test-catalog"))
    loads.load_raw_trips(spark, sources, layers)
    assert main(["load-weather", "--data", small_dir, "--store", layers.root,
                 "--from", "2023-06-01", "--to", "2023-12-01"]) == 0
    loads.build_silver(spark, layers)
    loads.build_gold(spark, layers)
    names = catalog.publish_layers(spark, layers, prefix="test_")
    other = spark.newSession()
    assert all(not other.table(name).isEmpty() for name in names)

    view, want = other.table("test_gold.dashboard_view"), reports.dashboard_view(StoredLayers(spark, layers).overview)
    assert view.columns == want.columns and view.dtypes == want.dtypes
    assert sorted(view.collect(), key=lambda row: row.date) == want.collect()

    found = {(r.layer, r.name): r for r in catalog.published_objects(spark, names).collect()}
    assert [r.kind for r in found.values()] == ["table"] * 6 + ["view"]
    assert found["test_raw", "trips"].row_count == loads.read_raw_trips(spark, layers).count()
    assert found["test_raw", "trips"].column_count == len(schemas.RAW_TRIPS.names)
    trips = other.table("test_silver.trips")
    assert trips.exceptAll(loads.read_silver_trips(spark, layers).select(trips.columns)).isEmpty()
    # Publishing again adds nothing, and never takes the place of a table that holds its own rows.
    assert catalog.publish_layers(spark, layers, prefix="test_") == names
    assert catalog.published_objects(spark, names).exceptAll(spark.createDataFrame(list(found.values()))).isEmpty()
    spark.sql("CREATE DATABASE own_raw")
    spark.range(3).write.saveAsTable("own_raw.trips")
    with pytest.raises(ValueError, match="own_raw.trips"):
        catalog.publish_layers(spark, layers, prefix="own_")
    assert spark.table("own_raw.trips").count() == 3

    # Days added after publishing show up in new sessions without publishing again.
    before = other.table("test_gold.daily_summary").count()
    day = (spark.read.parquet(layers.daily_summary).limit(1)
           .withColumn("trip_date", F.lit("2024-01-01").cast("date")).checkpoint())
    day.write.mode("append").parquet(layers.daily_summary)
    assert spark.newSession().table("test_gold.dashboard_view").count() == before + 1
    assert spark.newSession().table("test_gold.daily_summary").count() == before + 1


def test_weather_loads_from_the_command_line(spark, small_dir):
    store = new_workspace(spark, "test-weather-load")
    arguments = ["load-weather", "--data", small_dir, "--store", store]
    assert main([*arguments, "--day", "2023-12-31"]) == 0
    assert main([*arguments, "--day", "2023-12-31"]) == 0
    stored = spark.read.parquet(Layers(store).raw_weather)
    assert [str(row.date) for row in stored.collect()] == ["2023-12-31"]
    with pytest.raises(SystemExit):
        main([*arguments, "--from", "2023-12-01"])


def test_a_single_load_is_published_without_a_copy(spark, small_dir):
    def published() -> list[str]:
        catalog.publish_layers(spark, layers, prefix="single_")
        trips = spark.newSession().table("single_raw.trips")
        stored = loads.read_raw_trips(spark, layers)
        assert trips.columns == stored.columns and trips.count() == stored.count()
        assert trips.exceptAll(stored).isEmpty()
        return trips.inputFiles()

    sources, layers = SourceTables(spark, small_dir), Layers(new_workspace(spark, "test-single"))
    loads.load_raw_trips(spark, sources, layers)
    loads.seed_raw_weather(spark, sources, layers)
    loads.build_silver(spark, layers)
    loads.build_gold(spark, layers)
    assert all("/raw/trips/load_id=first/" in file for file in published())
    # A second load, here of trips that the store has already, needs a copy to stand in one table.
    overwrite(loads.read_raw_trips(spark, layers).limit(5), loads.trip_load_path(layers, "second"), ["trip_date"])
    assert all("/published/raw_trips/" in file for file in published())
