"""Calendar expressions. Date parts follow the session time zone, which jobs pin to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spanish weekday names used on the dashboard, Sunday (1) to Saturday (7).
DAY_NAMES = ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]


def calendar_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Start date, hour 0-23 and day of week with Sunday = 1, as date, long, long."""
    return F.to_date(ts), F.hour(ts).cast("long"), F.dayofweek(ts).cast("long")


def day_name(date: Column) -> Column:
    """Spanish weekday name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(date))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """Every date from start to end inclusive; empty when start is after end.

    The dates come from one seed row exploded over the range, so the spine is
    built by Spark rather than listed in Python.
    """
    if start > end:
        return spark.createDataFrame([], f"{name} date")
    seed = spark.range(1).select(F.lit(start).alias("s"), F.lit(end).alias("e"))
    return seed.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias(name))


def target_date(text: str | None, now: dt.datetime | None = None) -> dt.date:
    """The day a one-day load targets: a YYYY-MM-DD text, or yesterday in UTC."""
    if text:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now - dt.timedelta(days=1)).date()
