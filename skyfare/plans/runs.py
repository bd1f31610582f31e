"""Jobs over the input folder that ingest weather, load and build layer tables, and check them.

Jobs that write start from a fresh layer store under the session's shared
folder: raw weather begins as the stored weather of earlier loads and raw
trips begin empty, exactly as a first run would find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import schemas
from skyfare.config import DEFAULT_WINDOW, MIN_WEATHER_DAYS
from skyfare.operators import backup_station, corrected_weather as corrections, durations, fare_errors, quality, raw, reconcile, reports, sketches, weather
from skyfare.plans import catalog, ingest, loads
from skyfare.plans.data import StoredLayers, TripWeatherData
from skyfare.session import new_workspace, prepare
from skyfare.sources.export import export_parquet, external_table
from skyfare.sources.layers import Layers, overwrite
from skyfare.sources.tables import SourceTables, table_path


def fresh_store(spark: SparkSession, data_dir: str, name: str) -> tuple[SourceTables, Layers]:
    """The input tables of a folder and an empty layer store for one run."""
    prepare(spark)
    return SourceTables(spark, data_dir), Layers(new_workspace(spark, name))


def seeded_store(spark: SparkSession, data_dir: str, name: str, trips: bool = False,
                 weather_days: bool = True) -> tuple[SourceTables, Layers]:
    """A fresh layer store holding the earlier loads' weather and, if asked, the first trip load."""
    sources, layers = fresh_store(spark, data_dir, name)
    if weather_days:
        loads.seed_raw_weather(spark, sources, layers)
    if trips:
        loads.load_raw_trips(spark, sources, layers)
    return sources, layers


# --- Weather ingestion ---

def station_day_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return weather.station_day_aggregates(SourceTables(spark, data_dir).station_readings())


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    readings = SourceTables(spark, data_dir).station_readings()
    return weather.normalize_weather(weather.station_day_aggregates(readings))


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return weather.parse_weather_payloads(SourceTables(spark, data_dir).forecast_payloads())


def missing_weather_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return weather.missing_dates(spark, SourceTables(spark, data_dir).weather_loaded(), DEFAULT_WINDOW)


def weather_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    sources = SourceTables(spark, data_dir)
    return weather.weather_records(sources.station_readings(), sources.forecast_payloads())


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return weather.weather_coverage(SourceTables(spark, data_dir).weather_loaded(), DEFAULT_WINDOW,
                                    MIN_WEATHER_DAYS)


def weather_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each window date's weather is stored or would come from."""
    prepare(spark)
    sources = SourceTables(spark, data_dir)
    return weather.weather_source_audit(spark, sources.weather_loaded(), sources.station_readings(),
                                        sources.forecast_payloads())


def validate_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored weather an append would reject; raises when a column type differs."""
    prepare(spark)
    rows = spark.read.parquet(table_path(data_dir, "weather_loaded"))
    wrong = weather.schema_mismatches(rows)
    if wrong:
        raise ValueError(f"raw weather append refused: wrong or missing columns {wrong}")
    return weather.rejected_weather_rows(rows)


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a window backfill appends to the stored weather."""
    sources, layers = seeded_store(spark, data_dir, "backfill")
    return ingest.backfill_weather(spark, sources, layers).rows


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sources, layers = seeded_store(spark, data_dir, "backfill")
    return ingest.backfill_weather(spark, sources, layers).report


def ingest_last_window_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day load of the window's last day into the stored weather."""
    sources, layers = seeded_store(spark, data_dir, "ingest-day")
    return ingest.ingest_weather_day(spark, sources, layers, DEFAULT_WINDOW.end)


def reload_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a reload of the window appends to the stored weather: missing days and corrected ones."""
    sources, layers = seeded_store(spark, data_dir, "reload")
    return ingest.reload_weather(spark, sources, layers)


def weather_from_backup_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in weather for the window days on which the usual station has no temperature."""
    return backup_station.weather_from_backup_station(
        prepare(spark), SourceTables(spark, data_dir).station_readings())


def corrected_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's weather without the load's known errors, from a table of its own."""
    sources, layers = fresh_store(spark, data_dir, "corrected")
    table = layers.path("silver", "corrected_weather")
    overwrite(corrections.corrected_weather(sources.station_readings(), sources.forecast_payloads(),
                                            TripWeatherData(spark, data_dir).silver_trips), table)
    return spark.read.parquet(table)


# --- Trip loads and layer builds ---

def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips table after a first load, read back from storage."""
    sources, layers = seeded_store(spark, data_dir, "raw-trips", trips=True, weather_days=False)
    return loads.read_raw_trips(spark, layers)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    sources, layers = seeded_store(spark, data_dir, "raw-trips", trips=True, weather_days=False)
    return raw.load_audit(loads.read_raw_trips(spark, layers))


def trip_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a trip load would still be needed after the guarded first load has run."""
    sources, layers = seeded_store(spark, data_dir, "raw-trips", trips=True, weather_days=False)
    needed = quality.needs_load(loads.read_raw_trips(spark, layers))
    return spark.createDataFrame([(needed,)], "needs_load boolean")


def export_trip_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip source written as gzip shards and read back; also registered as `trip_source_export`."""
    sources, layers = fresh_store(spark, data_dir, "export")
    path = layers.path("export", "trip_records")
    export_parquet(sources.trip_records(), path)
    external_table(spark, "trip_source_export", path)
    return spark.read.schema(schemas.TRIP_RECORDS).parquet(path)


def build_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips built from a first raw load, read back from the store."""
    sources, layers = seeded_store(spark, data_dir, "silver-trips", trips=True, weather_days=False)
    loads.build_silver_trips(spark, layers)
    return loads.read_silver_trips(spark, layers)


def build_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver weather built from the stored raw weather, read back from the store."""
    sources, layers = seeded_store(spark, data_dir, "silver-weather")
    loads.build_silver_weather(spark, layers)
    return spark.read.schema(schemas.SILVER_WEATHER).parquet(layers.silver_weather)


def _built_silver(spark: SparkSession, data_dir: str, name: str) -> Layers:
    sources, layers = seeded_store(spark, data_dir, name, trips=True)
    loads.build_silver(spark, layers)
    return layers


def build_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold built after silver (both silver tables first), read back from the store."""
    layers = _built_silver(spark, data_dir, "daily")
    loads.build_daily_summary(spark, layers)
    return loads.read_daily_gold(spark, layers)


def build_hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gold built after silver, read back from the store."""
    layers = _built_silver(spark, data_dir, "hourly")
    loads.build_hourly_analysis(spark, layers)
    return spark.read.parquet(layers.hourly_analysis)


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-check report after a full build (the report is returned even when checks fail)."""
    layers = _built_silver(spark, data_dir, "checks")
    loads.build_gold(spark, layers)
    return loads.check_layers(spark, layers, fail_on_violation=False)


def accepted_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_category_values(TripWeatherData(spark, data_dir).silver_weather)


def restricted_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any table of a fresh build, as stored, holds the payment column where it may not."""
    layers = _built_silver(spark, data_dir, "audit")
    loads.build_gold(spark, layers)
    return quality.restricted_column_audit(spark, stored_tables(spark, layers))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows per date from the source to stored gold after a full build, and whether they add up."""
    sources, layers = seeded_store(spark, data_dir, "reconcile", trips=True)
    loads.build_silver(spark, layers)
    loads.build_gold(spark, layers)
    stored = StoredLayers(spark, layers)
    return reconcile.reconcile_layers(sources.trip_records(), loads.read_raw_trips(spark, layers),
                                      stored.silver_trips, stored.daily, stored.hourly)


def stored_tables(spark: SparkSession, layers: Layers) -> dict[str, DataFrame]:
    """The tables of a layer store with the columns their files have, and the dashboard view over them."""
    paths = {"raw_trips": layers.raw_trips, "silver_trips": layers.silver_trips,
             "silver_weather": layers.silver_weather, "daily_summary": layers.daily_summary,
             "hourly_analysis": layers.hourly_analysis}
    tables = {name: spark.read.option("mergeSchema", "true").parquet(path).drop("load_id")
              for name, path in paths.items()}
    return tables | {"dashboard_view": reports.dashboard_view(StoredLayers(spark, layers).overview)}


def stale_gold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold days left stale when a weather backfill lands after daily gold was built."""
    sources, layers = seeded_store(spark, data_dir, "stale", trips=True)
    loads.build_silver(spark, layers)
    loads.build_daily_summary(spark, layers)
    ingest.backfill_weather(spark, sources, layers)
    return loads.stale_gold_days(spark, layers)


def publish_layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables and the view that a full build publishes in the catalog, as a later session finds them."""
    layers = _built_silver(spark, data_dir, "published")
    loads.build_gold(spark, layers)
    return catalog.published_objects(spark, catalog.publish_layers(spark, layers))


def gold_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distinct cabs and median duration of each week and month, from stored gold alone."""
    layers = _built_silver(spark, data_dir, "sketches")
    loads.build_hourly_analysis(spark, layers)
    loads.build_hourly_sketches(spark, layers)
    return sketches.calendar_figures(spark.read.parquet(layers.hourly_sketches))


def predict_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted durations of December's trips, stored in gold next to their mean errors."""
    sources, layers = seeded_store(spark, data_dir, "durations", trips=True)
    ingest.backfill_weather(spark, sources, layers)
    loads.build_silver(spark, layers)
    table = layers.path("gold", "trip_durations")
    overwrite(durations.predict_durations(*loads.read_silver(spark, layers)), table, ["trip_date"])
    predictions = spark.read.parquet(table).select(
        "unique_key", "trip_date", "actual_seconds", "predicted_seconds", "predicted_without_weather")
    overwrite(durations.prediction_errors(predictions), layers.path("gold", "trip_duration_errors"))
    return predictions


def revenue_without_fare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue with and without trips whose total cannot be right; those are stored apart."""
    sources, layers = seeded_store(spark, data_dir, "fare-errors", trips=True, weather_days=False)
    loads.build_silver_trips(spark, layers)
    return loads.set_fare_errors_apart(spark, layers)


# --- Scheduled runs ---

def historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold after a first full load. Failed checks are kept in the run's report, not raised."""
    sources, layers = seeded_store(spark, data_dir, "historical")
    return loads.historical_load(spark, sources, layers, fail_on_violation=False).daily


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold after a refresh for the window's last day over loaded raw trips."""
    sources, layers = seeded_store(spark, data_dir, "refresh", trips=True)
    return loads.daily_refresh(spark, sources, layers, DEFAULT_WINDOW.end, fail_on_violation=False).daily
