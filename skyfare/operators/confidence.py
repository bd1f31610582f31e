"""How far the means of the dashboard's groups can be trusted, by redrawing their days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare import functions as fx

# More redraws make the limits steadier; at this many they vary by about 1 % of the interval's width.
REDRAWS = 4_000


def _report_groups() -> Column:
    """Each report that averages days, with the group that a day belongs to there."""
    groups = {
        "weather_category_summary": F.col("weather_category"),
        "temperature_category_summary": F.col("temperature_category"),
        "precipitation_impact": fx.rain_category(F.col("precipitation"), with_ranges=True),
        "rainy_vs_dry": fx.rain_status(F.col("precipitation")),
        "day_of_week_summary": fx.day_name(F.col("trip_date")),
    }
    return F.array(*[F.struct(F.lit(report).alias("report"), label.alias("group_label")) for report, label in groups.items()])


def report_confidence(daily: DataFrame, min_days: int = 10, redraws: int = REDRAWS) -> DataFrame:
    """Mean daily trips and minutes of each dashboard group, each with its 95 % interval.

    An interval spans the middle 95 % of the means found when the group's days are
    drawn anew with replacement, as many as it has. Draws depend on nothing but the
    group and their number, so a rerun gives the same limits. Groups of fewer than
    min_days days get none. A group is held as one array, with an entry per day.
    """
    day = F.struct("trip_date", F.col("total_trips").cast("double").alias("trips"),
                   F.col("avg_trip_duration_seconds").alias("seconds"))
    groups = (daily.select(F.explode(_report_groups()).alias("g"), day.alias("day"))
              .groupBy("g.report", "g.group_label").agg(F.sort_array(F.collect_list("day")).alias("all_days"))
              .withColumn("days", F.size("all_days")).checkpoint())

    def means(days: Column, value: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("trips"), F.lit(0.0).alias("seconds"))
        total = F.aggregate(days, start, lambda sums, d: F.struct(
            (sums["trips"] + value(d)["trips"]).alias("trips"), (sums["seconds"] + value(d)["seconds"]).alias("seconds")))
        return F.transform(F.array(total), lambda t: F.struct(
            (t["trips"] / F.col("days")).alias("trips"),
            fx.seconds_to_minutes(t["seconds"] / F.col("days")).alias("minutes")))[0]

    def drawn(place: Column) -> Column:
        number = F.xxhash64("report", "group_label", "redraw", place)
        return F.get("all_days", F.pmod(number, F.col("days")).cast("int"))

    # Redraws are spread over tasks, and each is reduced to two means where it is made.
    redrawn = (groups.where(F.col("days") >= min_days)
               .withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws)))).repartition("redraw")
               .select("report", "group_label", means(F.sequence(F.lit(1), F.col("days")), drawn).alias("mean")))
    ends = F.array(F.lit(0.025), F.lit(0.975))
    limits = redrawn.groupBy(F.col("report").alias("_report"), F.col("group_label").alias("_label")).agg(
        F.percentile("mean.trips", ends).alias("trips"), F.percentile("mean.minutes", ends).alias("minutes"))
    same = (F.col("report") == F.col("_report")) & F.col("group_label").eqNullSafe(F.col("_label"))
    return (groups.withColumn("mean", means(F.col("all_days"), lambda d: d)).join(limits, same, "left").select(
        "report", "group_label", F.col("days").cast("long").alias("days"),
        F.col("mean.trips").alias("avg_trips"), F.col("trips")[0].alias("trips_low"), F.col("trips")[1].alias("trips_high"),
        F.col("mean.minutes").alias("avg_duration_minutes"),
        F.col("minutes")[0].alias("duration_low"), F.col("minutes")[1].alias("duration_high")))
