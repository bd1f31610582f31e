"""How trips travel between tasks on their way to a table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyfare.operators import quality, silver
from skyfare.session import new_workspace
from skyfare.sources.layers import overwrite, pack_ids, unpack_ids


def test_ids_travel_as_bytes_and_arrive_as_they_were(spark):
    # made-up ids: two hexadecimal ones, then forms that bytes alone would not give back
    ids = ["00ff" * 32, "0a", "0A", "abc", "cab 7", "", " 0a", None, "é"]
    trips = spark.createDataFrame([(c, c, "2023-06-01", i) for i, c in enumerate(ids)],
                                  "taxi_id string, unique_key string, trip_date string, n int")
    packed = pack_ids(trips)
    assert packed.where("n = 0").select(F.length("_taxi_id_bytes"), "taxi_id").first() == (64, None)
    assert unpack_ids(packed).columns == trips.columns
    assert [r.taxi_id for r in unpack_ids(packed).orderBy("n").collect()] == ids
    path = f"{new_workspace(spark, 'test-ids')}/trips"
    overwrite(trips, path, ["trip_date"])
    assert [(r.taxi_id, r.unique_key) for r in spark.read.parquet(path).orderBy("n").collect()] == [(c, c) for c in ids]


@pytest.mark.parametrize("copied_keys", [silver.MAX_COPIED_KEYS, 0])
def test_only_rows_whose_key_may_occur_again_are_compared(spark, monkeypatch, copied_keys):
    monkeypatch.setattr(silver, "MAX_COPIED_KEYS", copied_keys)
    rows = spark.createDataFrame([(k, n) for n, k in enumerate(["a", "b", None, "a", None, "c"])], "unique_key string, n int")
    again = silver.with_repeated_hash(rows, silver.key_hash())
    assert again.columns == rows.columns
    assert sorted(r.n for r in again.collect()) == [0, 2, 3, 4]


def test_a_file_lists_each_cab_once_however_many_there_are(spark):
    cabs, path = 10_000, f"{new_workspace(spark, 'test-cabs')}/trips"
    cab = F.crc32(F.col("id").cast("string")) % cabs
    trips = spark.range(0, 4 * cabs, numPartitions=1).select(  # made-up cabs
        F.sha2(cab.cast("string"), 512).alias("taxi_id"), F.lit("2023-06-01").alias("trip_date"))
    overwrite(trips, path, ["trip_date"])
    stored = sum(f.stat().st_size for f in Path(path.removeprefix("file:")).rglob("*.parquet"))
    assert stored < cabs * 128
    assert spark.read.parquet(path).select(*trips.columns).exceptAll(trips.withColumn("trip_date", F.to_date("trip_date"))).isEmpty()


def test_unique_check_compares_only_values_that_may_be_repeated(spark, monkeypatch):
    compared, with_repeated_hash = [], quality.with_repeated_hash

    def counted(rows, key):
        found = with_repeated_hash(rows, key)
        compared.append(found.count())
        return found

    monkeypatch.setattr(quality, "with_repeated_hash", counted)
    rows = spark.createDataFrame([(k,) for k in ["a", "b", "c", "b", None, None]], "k string")
    assert [tuple(r) for r in quality.check_unique(rows, "k").collect()] == [("b", 2)]
    assert compared == [2]
