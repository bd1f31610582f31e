"""Follows trip rows from the source through the stored layers, date by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.operators.raw import LOADED, RAW_TRIPS_SQL, loadable, rejection_reason
from skyfare.operators.silver import SILVER_TRIPS_SQL, key_hash, with_repeated_hash

COUNTS = ["source_rows", "rejected_rows", "raw_rows", "superseded_rows", "silver_rows", "daily_trips", "hourly_trips"]


def reconcile_layers(source: DataFrame, raw_trips: DataFrame, silver_trips: DataFrame, daily: DataFrame,
                     hourly: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Rows per start date in the source and each stored table, and whether they add up.

    What the layers should hold is told from the source alone: rows that fail a
    load rule, and loadable rows that a later start of the same key replaces.
    """
    start_date = F.to_date("trip_start_timestamp")

    def per_date(rows: DataFrame, date: Column, **counts: Column) -> DataFrame:
        return rows.groupBy(date.alias("trip_date")).agg(*[F.sum(c).alias(name) for name, c in counts.items()])

    one = F.lit(1)
    can_load = rejection_reason(window) == LOADED
    # Only rows whose key may occur again can be superseded. All but one are, and the one that
    # stays is on the key's last date. Their counts are stored: a key has a row for each date at most.
    starts = loadable(source, window).select("unique_key", "trip_start_timestamp")
    rivals = with_repeated_hash(starts, key_hash())
    key_days = (rivals.groupBy("unique_key", start_date.alias("trip_date")).agg(F.count(one).alias("rows"))
                .checkpoint(eager=True))
    winners = key_days.groupBy("unique_key").agg(F.max("trip_date").alias("trip_date"))
    parts = [
        per_date(source, start_date, source_rows=one, rejected_rows=(~can_load).cast("int")),
        per_date(key_days, F.col("trip_date"), superseded_rows=F.col("rows")),
        per_date(winners, F.col("trip_date"), superseded_rows=F.lit(-1)),
        per_date(raw_trips, start_date, raw_rows=one),
        per_date(silver_trips, start_date, silver_rows=one),
        per_date(daily, F.col("trip_date"), daily_trips=F.col("total_trips")),
        per_date(hourly, F.col("trip_date"), hourly_trips=F.col("total_trips")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    balanced = ((F.col("source_rows") - F.col("rejected_rows") == F.col("raw_rows"))
                & (F.col("raw_rows") - F.col("superseded_rows") == F.col("silver_rows"))
                & (F.col("silver_rows") == F.col("daily_trips")) & (F.col("silver_rows") == F.col("hourly_trips")))
    return (stacked.groupBy("trip_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
            .withColumn("balanced", balanced))


# Reference SQL (DuckDB) for a clean build, in which every stored table holds what the source says it should.
RECONCILE_LAYERS_SQL = "WITH " + RAW_TRIPS_SQL + "," + SILVER_TRIPS_SQL + """,
source AS (SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, count(*) AS n
           FROM trip_records GROUP BY 1),
loaded AS (SELECT trip_date, count(*) AS n FROM raw_trips GROUP BY 1),
kept AS (SELECT trip_date, count(*) AS n FROM silver_trips GROUP BY 1)
SELECT source.trip_date, source.n AS source_rows, source.n - coalesce(loaded.n, 0) AS rejected_rows,
       coalesce(loaded.n, 0) AS raw_rows, coalesce(loaded.n, 0) - coalesce(kept.n, 0) AS superseded_rows,
       coalesce(kept.n, 0) AS silver_rows, coalesce(kept.n, 0) AS daily_trips, coalesce(kept.n, 0) AS hourly_trips,
       true AS balanced
FROM source LEFT JOIN loaded USING (trip_date) LEFT JOIN kept USING (trip_date)
"""
