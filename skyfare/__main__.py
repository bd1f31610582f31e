"""Command line: run a scheduled load or print a report.

    python -m skyfare historical-load --data DIR --store PATH
    python -m skyfare daily-refresh --data DIR --store PATH [--day YYYY-MM-DD]
    python -m skyfare load-weather --data DIR --store PATH [--day YYYY-MM-DD | --from YYYY-MM-DD --to YYYY-MM-DD]
    python -m skyfare reload-weather --data DIR --store PATH [--day YYYY-MM-DD | --day yesterday | --from ... --to ...]
    python -m skyfare publish --store PATH
    python -m skyfare report NAME (--data DIR | --store PATH) [--limit N]

--store is the layer store root (raw, silver and gold tables); it must be
reachable by every executor. reload-weather also corrects stored days for which the
station now reports other values; without a day it covers the analysis window. publish names its tables in the session's catalog
(raw.trips, gold.daily_summary, gold.dashboard_view and so on). A report with --store reads the stored gold
tables; with --data it is computed from the input folder.
"""

from __future__ import annotations

import argparse
import sys

from skyfare.config import DEFAULT_WINDOW, AnalysisWindow
from skyfare.functions.calendar import target_date
from skyfare.operators.quality import QualityCheckFailed
from skyfare.plans import analysis, catalog, continuous, dashboard, ingest, loads
from skyfare.session import build_session
from skyfare.sources.layers import Layers
from skyfare.sources.tables import SourceTables

REPORTS = {
    "daily_overview": dashboard.daily_overview,
    "weather_category_summary": dashboard.weather_category_summary,
    "busiest_days": dashboard.busiest_days,
    "hour_weather_summary": dashboard.hour_weather_summary,
    "precipitation_impact": dashboard.precipitation_impact,
    "temperature_category_summary": dashboard.temperature_category_summary,
    "daily_time_series": dashboard.daily_time_series,
    "rainy_vs_dry": dashboard.rainy_vs_dry,
    "day_of_week_summary": dashboard.day_of_week_summary,
    "dashboard_kpis": dashboard.dashboard_kpis,
    "dashboard_view": dashboard.publish_dashboard_view,
    "weather_trip_correlation": analysis.weather_trip_correlation,
    "trip_weighted_rain_duration": analysis.trip_weighted_rain_duration,
    "speed_by_rain_and_hour": analysis.speed_by_rain_and_hour,
    "rush_hour_delay_by_rain": analysis.rush_hour_delay_by_rain,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyfare")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("historical-load", "daily-refresh", "load-weather", "reload-weather"):
        cmd = commands.add_parser(name)
        cmd.add_argument("--data", required=True, help="folder of input Parquet tables")
        cmd.add_argument("--store", required=True, help="root of the layer store")
        if name == "reload-weather":
            cmd.add_argument("--day", help="YYYY-MM-DD or yesterday (in UTC); default the analysis window")
        elif name != "historical-load":
            cmd.add_argument("--day", help="YYYY-MM-DD; default yesterday in UTC")
        if name in ("load-weather", "reload-weather"):
            cmd.add_argument("--from", dest="first", help="first day of a range, YYYY-MM-DD; needs --to")
            cmd.add_argument("--to", dest="last", help="last day of the range")
    update = commands.add_parser("update")
    update.add_argument("--landing", required=True, help="folder where trip and weather files land")
    update.add_argument("--store", required=True, help="root of the layer store")
    publish = commands.add_parser("publish")
    publish.add_argument("--store", required=True, help="root of the layer store")
    report = commands.add_parser("report")
    report.add_argument("name", choices=sorted(REPORTS))
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--store")
    report.add_argument("--limit", type=int, help="rows to print; default all")
    args = parser.parse_args(argv)
    if args.command in ("load-weather", "reload-weather") and (bool(args.first) != bool(args.last) or (args.first and args.day)):
        parser.error("give either --day, or --from and --to together")

    spark = build_session("skyfare")
    if args.command == "report":
        if args.store:
            if args.name not in dashboard.STORED_REPORTS:
                parser.error(f"{args.name} is computed from the input tables; use --data")
            result = dashboard.stored_report(spark, args.store, args.name)
        else:
            result = REPORTS[args.name](spark, args.data)
        result.show(result.count() if args.limit is None else args.limit, truncate=False)
        return 0
    layers = Layers(args.store)
    if args.command == "publish":
        print("\n".join(catalog.publish_layers(spark, layers)))
        return 0
    if args.command == "update":
        continuous.update(spark, args.landing, layers)
        return 0
    sources = SourceTables(spark, args.data)
    if args.command == "load-weather":
        if args.first:
            window = AnalysisWindow.of(args.first, args.last)
            ingest.backfill_weather(spark, sources, layers, window).report.show(truncate=False)
        else:
            ingest.ingest_weather_day(spark, sources, layers, args.day).show(truncate=False)
        return 0
    if args.command == "reload-weather":
        window = DEFAULT_WINDOW
        if args.first:
            window = AnalysisWindow.of(args.first, args.last)
        elif args.day:
            day = target_date(None if args.day == "yesterday" else args.day)
            window = AnalysisWindow(day, day)
        rows = ingest.reload_weather(spark, sources, layers, window)
        rows.show(rows.count(), truncate=False)
        return 0
    try:
        if args.command == "historical-load":
            result = loads.historical_load(spark, sources, layers)
        else:
            result = loads.daily_refresh(spark, sources, layers, args.day)
    except QualityCheckFailed as failed:
        print(f"tables are written, but {failed}", file=sys.stderr)
        return 1
    result.checks.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
