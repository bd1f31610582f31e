"""Data checks run after every build, and audits of the layer tables.

Each check returns a count of failures computed by Spark; only the seven-row
report ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.config import RESTRICTED_COLUMNS
from skyfare.functions.weather import ALLOWED_TEMPERATURE_CATEGORIES, ALLOWED_WEATHER_CATEGORIES
from skyfare.operators.silver import with_repeated_hash

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"

# The checks run after a build: (table, column, check), in report order.
STANDARD_CHECKS = [
    ("silver_trips", "unique_key", "unique"),
    ("silver_trips", "unique_key", "not_null"),
    ("silver_trips", "trip_start_timestamp", "not_null"),
    ("silver_trips", "trip_seconds", "not_null"),
    ("silver_weather", "date", "unique"),
    ("silver_weather", "date", "not_null"),
    ("daily_summary", "trip_date", "not_null"),
]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values seen more than once, with their counts; NULLs are ignored.

    Short hashes tell which values may be repeated; only those are compared.
    """
    values = df.where(F.col(column).isNotNull()).select(column)
    return (with_repeated_hash(values, F.xxhash64(column)).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Non-NULL values outside an allowed list (exact, case-sensitive), with row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def run_checks(tables: Mapping[str, DataFrame],
               checks: Sequence[tuple[str, str, str]] = STANDARD_CHECKS) -> DataFrame:
    """One report row per check: failures and whether it passed.

    A table is read once for all of its not-null checks and once per unique check.
    """
    unknown = {check for _, _, check in checks} - {"unique", "not_null"}
    if unknown:
        raise ValueError(f"unknown check {', '.join(sorted(unknown))}")
    parts = []
    for table in dict.fromkeys(table for table, _, _ in checks):
        required = [column for name, column, check in checks if (name, check) == (table, "not_null")]
        if required:
            counts = tables[table].agg(*(F.count_if(F.col(column).isNull()).alias(column) for column in required))
            parts.append(counts.select(F.explode(F.array(*(
                F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit("not_null").alias("check_name"), F.col(column).cast("long").alias("failures"))
                for column in required))).alias("row")).select("row.*"))
        parts += [check_unique(tables[table], column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                  .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.lit("unique").alias("check_name"), "failures")
                  for name, column, check in checks if (name, check) == (table, "unique")]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


class QualityCheckFailed(RuntimeError):
    """Raised when a build's data checks find violations; carries the report rows."""

    def __init__(self, failed: list):
        self.failed = failed
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']} ({r['failures']})"
                          for r in failed)
        super().__init__(f"data checks failed: {names}")


def failed_checks(report: DataFrame) -> list:
    """The failed rows of a check report (at most one per check)."""
    return report.where(~F.col("passed")).collect()


def accepted_category_values(silver_weather: DataFrame) -> DataFrame:
    """Category values in silver weather outside their allowed lists."""
    weather = check_accepted_values(silver_weather, "weather_category", ALLOWED_WEATHER_CATEGORIES)
    temperature = check_accepted_values(silver_weather, "temperature_category", ALLOWED_TEMPERATURE_CATEGORIES)
    return (weather.select(F.lit("weather_category").alias("column_name"), "value", "rows")
            .unionByName(temperature.select(F.lit("temperature_category").alias("column_name"), "value", "rows")))


def restricted_column_audit(spark: SparkSession, tables: Mapping[str, DataFrame],
                            allowed_tables: Sequence[str] = ("raw_trips",),
                            restricted: Sequence[str] = RESTRICTED_COLUMNS) -> DataFrame:
    """For each table, whether it holds a restricted column (case-insensitive) and may do so."""
    lowered = {r.lower() for r in restricted}
    rows = []
    for name, df in tables.items():
        present = any(c.lower() in lowered for c in df.columns)
        allowed = name in allowed_tables
        rows.append((name, present, allowed, present and not allowed))
    return spark.createDataFrame(
        rows, "table_name string, has_payment_type boolean, allowed boolean, violation boolean")


def needs_load(table: DataFrame | None) -> bool:
    """True when a table is missing (None) or holds no rows."""
    return table is None or table.isEmpty()


# --- Reference SQL (DuckDB), over the silver and gold fragments. ---

def checks_sql(chain: str) -> str:
    """The seven checks over a WITH chain that defines silver_trips, silver_weather and daily_summary."""
    parts = []
    for table, column, check in STANDARD_CHECKS:
        if check == "unique":
            failures = (f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                        f"GROUP BY {column} HAVING count(*) > 1))")
        else:
            failures = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
                     f"CAST({failures} AS BIGINT) AS failures")
    return chain + "\nSELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL\n".join(parts) + ")"


ACCEPTED_CATEGORY_VALUES_TEMPLATE = """
SELECT 'weather_category' AS column_name, weather_category AS value, count(*) AS rows FROM silver_weather
WHERE weather_category NOT IN ('Rainy', 'Snowy', 'Clear', 'Cloudy', 'Other') GROUP BY weather_category
UNION ALL
SELECT 'temperature_category', temperature_category, count(*) FROM silver_weather
WHERE temperature_category NOT IN ('Freezing', 'Cold', 'Cool', 'Warm', 'Hot') GROUP BY temperature_category
"""

# Layer tables of the standard build and whether each holds the payment column.
RESTRICTED_COLUMN_AUDIT_SQL = """
SELECT * FROM (VALUES
  ('raw_trips', true, true, false), ('silver_trips', false, false, false),
  ('silver_weather', false, false, false), ('daily_summary', false, false, false),
  ('hourly_analysis', false, false, false), ('dashboard_view', false, false, false)
) AS t(table_name, has_payment_type, allowed, violation)
"""
